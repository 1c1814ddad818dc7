"""Jobs on the loading side: staged files into the operational table, the table out as CSV
and as messages, and the whole chain into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.csv import csv_fields, unquote_csv_field
from eventflow.functions.json import row_to_json_of
from eventflow.functions.text import decode_utf8
from eventflow.functions.times import parse_event_time
from eventflow.functions.json import parse_message
from eventflow.plans.inputs import FILES_PER_TRIGGER, Run, finish, load, source_table_of
from eventflow.plans.inspect import READ_STAGED_CSV_SQL
from eventflow.schemas import EVENT_COLUMNS, SEQ_COLUMN, SOURCE_MESSAGE_SCHEMA, SOURCE_SCHEMA
from eventflow.sources.generate import shop_events_from_log as derive_shop_events
from eventflow.sources.operational import OperationalTable
from eventflow.sources.staged_csv import (
    EXPORT_COLUMNS,
    export_lines,
    parse_staged_lines,
    read_csv_dataset,
    write_csv_dataset,
)
from eventflow.sources.topics import read_topic
from eventflow.sources.warehouse import read_table
from eventflow.streaming.pipeline import run_pipeline
from eventflow.streaming.relay import relay_inserts

log = logging.getLogger(__name__)

# Order in which staged rows are inserted: file by file, line by line.
LOAD_ORDER = ["file_name", "line_no"]


def load_staged_files(lines: DataFrame, table: OperationalTable, reset: bool = False) -> int:
    """Reset the operational table if ``reset`` is set, then append every data row of
    the staged files, bound by header name. Returns and logs the number of rows loaded."""
    if reset:
        table.reset()
    loaded = table.append(parse_staged_lines(lines), order_by=LOAD_ORDER)
    log.info("loaded %d rows into %s", loaded, table.path)
    return loaded


def load_staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a fresh operational table and load every staged CSV file into it."""
    run = Run.start(spark, "load_csv")
    table = OperationalTable(spark, run.path("operational"))
    load_staged_files(load(spark, folder, "csv_lines"), table, reset=True)
    return table.read()


def export_source_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the operational table as a CSV dataset; its data lines as written, read back."""
    run = Run.start(spark, "export_csv")
    path = run.path("csv")
    write_csv_dataset(export_lines(load(spark, folder, "source_rows")), path)
    records = read_csv_dataset(spark, path).where((F.col("line_no") > 1) & (F.col("line") != ""))
    first = unquote_csv_field(F.try_element_at(csv_fields("line"), F.lit(1)))
    return records.select(first.cast("bigint").alias(SEQ_COLUMN), "line")


def _csv_field_sql(expr: str) -> str:
    """DuckDB: a value as a CSV field, quoted exactly when empty or holding , " CR or LF."""
    return (
        f"CASE WHEN ({expr}) IS NULL THEN '' "
        f"WHEN ({expr}) = '' OR regexp_matches({expr}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE ({expr}) END"
    )


EXPORT_SOURCE_CSV_SQL = (
    "SELECT insert_seq, "
    + " || ',' || ".join(
        [
            _csv_field_sql("CAST(insert_seq AS VARCHAR)"),
            *[_csv_field_sql(c) for c in ["event_id", "name", "event_name", "category", "item_id"]],
            _csv_field_sql("CAST(item_quantity AS VARCHAR)"),
            _csv_field_sql("strftime(event_time, '%Y-%m-%d %H:%M:%S.%f')"),
        ]
    )
    + " AS line FROM source_rows"
)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The operational table written as CSV and read back by header name."""
    run = Run.start(spark, "csv_round_trip")
    path = run.path("csv")
    write_csv_dataset(export_lines(load(spark, folder, "source_rows")), path)
    parsed = parse_staged_lines(read_csv_dataset(spark, path), columns=EXPORT_COLUMNS)
    return parsed.select(*EXPORT_COLUMNS)


def json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Operational rows encoded as topic messages and parsed back with the source types."""
    rows = load(spark, folder, "source_rows")
    value = row_to_json_of(SOURCE_SCHEMA).cast("binary")
    parsed = rows.select(parse_message(decode_utf8(value), SOURCE_MESSAGE_SCHEMA).alias("m")).select("m.*")
    return parsed.select(
        SEQ_COLUMN,
        *[c for c in EVENT_COLUMNS if c != "event_time"],
        parse_event_time("event_time").alias("event_time"),
    )


SOURCE_ROWS_SQL = "SELECT * FROM source_rows"


def shop_events_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's generic event log as shop events, ready to stage or load."""
    return derive_shop_events(load(spark, folder, "events"))


SHOP_EVENTS_FROM_LOG_SQL = """
SELECT CAST(event_id AS VARCHAR) AS event_id,
       'User ' || CAST(user_id AS VARCHAR) AS name,
       CASE event_type WHEN 'click' THEN 'Click_item'
                       WHEN 'view' THEN 'Click_item_description'
                       WHEN 'purchase' THEN 'Purchase_item'
                       ELSE 'Review_item' END AS event_name,
       CASE user_id % 4 WHEN 0 THEN 'Food' WHEN 1 THEN 'Clothes'
                        WHEN 2 THEN 'Eletronic' ELSE 'Game' END AS category,
       sha1(props) AS item_id,
       CAST(CASE WHEN event_type = 'purchase' THEN 1 + event_id % 5 ELSE 0 END AS INTEGER) AS item_quantity,
       ts AS event_time
FROM events
"""


def relay_inserts_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Capture every operational row and publish it as one JSON message under the constant
    key ``key``; the topic's messages as text."""
    run = Run.start(spark, "relay_inserts")
    topic = run.topic()
    finish(relay_inserts(source_table_of(spark, folder), topic, run.checkpoint("relay"), key=F.lit("key"), max_files_per_trigger=FILES_PER_TRIGGER))
    records = read_topic(spark, topic)
    return records.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


RELAY_INSERTS_TO_TOPIC_SQL = """
SELECT 'key' AS key,
       '{"insert_seq":' || coalesce(insert_seq::VARCHAR, 'null')
    || ',"event_id":' || coalesce(to_json(event_id)::VARCHAR, 'null')
    || ',"name":' || coalesce(to_json(name)::VARCHAR, 'null')
    || ',"event_name":' || coalesce(to_json(event_name)::VARCHAR, 'null')
    || ',"category":' || coalesce(to_json(category)::VARCHAR, 'null')
    || ',"item_id":' || coalesce(to_json(item_id)::VARCHAR, 'null')
    || ',"item_quantity":' || coalesce(item_quantity::VARCHAR, 'null')
    || ',"event_time":' || coalesce('"' || rtrim(rtrim(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '0'), '.') || '"', 'null')
    || '}' AS value
FROM source_rows
"""


def source_rows_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Every operational row through capture, the topic and the stream into the warehouse."""
    run = Run.start(spark, "source_landing")
    topic, table = run.topic(), run.table()
    finish(relay_inserts(source_table_of(spark, folder), topic, run.checkpoint("relay"), key=F.lit("key"), max_files_per_trigger=FILES_PER_TRIGGER))
    finish(run_pipeline(spark, topic, table, run.checkpoint("landing"), max_per_trigger=FILES_PER_TRIGGER, location=run.warehouse_location))
    return read_table(spark, table)


CSV_TO_WAREHOUSE_SQL = f"""
SELECT event_id, name, replace(event_name, '_', ' ') AS event_name, category, item_id,
       item_quantity::BIGINT AS item_quantity, timezone('UTC', event_time) AS event_time
FROM ({READ_STAGED_CSV_SQL})
"""


def csv_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Staged CSV files -> operational table -> topic -> warehouse table."""
    run = Run.start(spark, "csv_landing")
    operational = OperationalTable(spark, run.path("operational"))
    load_staged_files(load(spark, folder, "csv_lines"), operational, reset=True)
    topic, table = run.topic(), run.table()
    finish(relay_inserts(operational, topic, run.checkpoint("relay"), key=F.lit("key"), max_files_per_trigger=FILES_PER_TRIGGER))
    finish(run_pipeline(spark, topic, table, run.checkpoint("landing"), max_per_trigger=FILES_PER_TRIGGER, location=run.warehouse_location))
    return read_table(spark, table)
