"""Jobs with DuckDB SQL give exactly the rows DuckDB gives over the same tables."""

import pytest

from eventflow.plans import inspect, landing, loading
from tests.oracle import assert_same_rows

CASES = [
    (inspect.table_shapes_report, inspect.TABLE_SHAPES_SQL),
    (inspect.preview_events, inspect.PREVIEW_EVENTS_SQL),
    (inspect.quantity_rule_report, inspect.QUANTITY_RULE_VIOLATIONS_SQL),
    (inspect.format_event_times, inspect.FORMAT_EVENT_TIMES_SQL),
    (inspect.conform_source_rows, inspect.CONFORM_SOURCE_ROWS_SQL),
    (inspect.topic_partition_offsets, inspect.TOPIC_PARTITION_OFFSETS_SQL),
    (inspect.capture_inserts_since, inspect.CAPTURE_INSERTS_SINCE_SQL),
    (inspect.load_counts_by_file, inspect.LOAD_COUNTS_BY_FILE_SQL),
    (landing.relay_notices_to_topic, landing.RELAY_NOTICES_TO_TOPIC_SQL),
    (loading.relay_inserts_to_topic, loading.RELAY_INSERTS_TO_TOPIC_SQL),
    (loading.csv_round_trip, loading.SOURCE_ROWS_SQL),
    (loading.json_round_trip, loading.SOURCE_ROWS_SQL),
    (inspect.duplicate_deliveries, inspect.DUPLICATE_DELIVERIES_SQL),
    (inspect.read_staged_csv, inspect.READ_STAGED_CSV_SQL),
    (loading.csv_to_warehouse, loading.CSV_TO_WAREHOUSE_SQL),
    (loading.shop_events_from_log, loading.SHOP_EVENTS_FROM_LOG_SQL),
    (loading.export_source_csv, loading.EXPORT_SOURCE_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_shop_events_match_published_counts(spark, sf0001):
    from pyspark.sql import functions as F

    df = loading.shop_events_from_log(spark, sf0001)
    counts = {r[0]: r[1] for r in df.groupBy("event_name").count().collect()}
    assert counts == {"Click_item": 210, "Click_item_description": 188, "Purchase_item": 202, "Review_item": 400}
    assert df.agg(F.sum("item_quantity")).first()[0] == 604


def test_shop_events_do_not_depend_on_partitioning(spark, sf001):
    from eventflow.plans.inputs import load
    from eventflow.sources.generate import shop_events_from_log

    log = load(spark, sf001, "events")
    one = sorted(map(tuple, shop_events_from_log(log.coalesce(1)).collect()))
    many = sorted(map(tuple, shop_events_from_log(log.repartition(13)).collect()))
    assert one == many


def test_time_reports_ignore_parquet_timestamp_inference(spark, odd):
    key = "spark.sql.parquet.inferTimestampNTZ.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        assert_same_rows(inspect.format_event_times(spark, odd), inspect.FORMAT_EVENT_TIMES_SQL, odd)
        assert_same_rows(inspect.conform_source_rows(spark, odd), inspect.CONFORM_SOURCE_ROWS_SQL, odd)
    finally:
        spark.conf.set(key, before)
