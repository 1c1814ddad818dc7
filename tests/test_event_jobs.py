"""Event history, hourly activity and the relay of committed inserts, against plain statements."""

import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from eventflow.operators.history import distinct_events, without_damaged
from eventflow.plans.history import rebuild_event_history
from eventflow.plans.inputs import Run, finish, load, topic_of
from eventflow.plans.landing import live_hourly_activity
from eventflow.schemas import SOURCE_SCHEMA, WAREHOUSE_SCHEMA
from eventflow.sources.operational import JdbcOperationalTable, OperationalTable
from eventflow.sources.topics import parquet_topic, read_topic
from eventflow.sources.warehouse import read_table
from eventflow.streaming.activity import keep_hourly_activity
from eventflow.streaming.committed_relay import open_ranges, relay_committed
from tests import plain_rules as rules
from tests.oracle import spark_rows

HOUR = 3_600_000_000


def rows_of(folder, table, columns="*", where="true"):
    return duckdb.connect().sql(f"SELECT {columns} FROM read_parquet('{os.path.join(folder, table)}.parquet') WHERE {where}").fetchall()


def topic_events(folder):
    return [rules.warehouse_row(v) for (v,) in rows_of(folder, "topic_records", "value", "topic = 'shop.events'")]


def activity_of(events):
    counts = defaultdict(lambda: [0, 0])
    for e in {e for e in events if any(v is not None for v in e)}:
        total = counts[None if e[6] is None else e[6] // HOUR * HOUR, e[3], e[2]]
        total[0] += 1
        total[1] += e[5] or 0
    return sorted(((*k, *v) for k, v in counts.items()), key=repr)


def test_hourly_activity(spark, odd):
    assert sorted(spark_rows(live_hourly_activity(spark, odd)), key=repr) == activity_of(topic_events(odd))


def test_hourly_activity_stays_current_over_batches_and_restarts(spark, odd):
    run = Run.start(spark, "activity")
    records = load(spark, odd, "topic_records").where("topic = 'shop.events'")
    table, seen = run.table("activity"), records.limit(0)
    for part in (*records.randomSplit([1.0, 1.0, 1.0], seed=3), records.limit(50)):
        part.repartition(2).write.mode("append").parquet(run.path("topic"))
        seen = seen.unionByName(part)
        finish(keep_hourly_activity(spark, run.topic(), table, run.checkpoint("a"), max_per_trigger=1, location=run.warehouse_location))
        expected = activity_of([rules.warehouse_row(bytes(r.value) if r.value is not None else None) for r in seen.collect()])
        assert sorted(spark_rows(read_table(spark, table)), key=repr) == expected


def test_event_history(spark, odd):
    conformed = lambda r: (*r[:2], None if r[2] is None else r[2].replace("_", " "), *r[3:6], rules.utc_micros(r[6]))
    landed = {tuple(r) for r in rows_of(odd, "landed_rows", "event_id, name, event_name, category, item_id, item_quantity, epoch_us(event_time)")}
    events = landed | {*topic_events(odd)}
    events |= {conformed(r[1:]) for r in rows_of(odd, "source_rows")}
    events |= {conformed(r[2:]) for r in rules.staged_rows(rows_of(odd, "csv_lines", "file_name, line_no, line"))}
    events |= {rules.warehouse_row(p.encode()) for (p,) in rows_of(odd, "notices", "payload", "channel = 'event_change'")}
    by_id = defaultdict(list)
    for e in events:
        by_id[e[0]].append(e)
    damaged = lambda e: any(o != e and all(a is None or a == b for a, b in zip(e, o)) for o in by_id[e[0]])
    expected = [(*e, e in landed) for e in events if any(v is not None for v in e) and not (e[0] is not None and damaged(e))]
    assert len(expected) < len(events) - 1
    assert Counter(spark_rows(rebuild_event_history(spark, odd))) == Counter(expected)


def test_damaged_events_of_one_id_are_not_compared_in_pairs(spark):
    """100,000 events share an id; pairs of them would take hours."""
    columns = ["'one' event_id", "concat('n', id) name", "'Click item' event_name", "'Food' category", "'i' item_id", "0L item_quantity"]
    whole = spark.range(100_000).selectExpr(*columns, "timestamp_seconds(id) event_time")
    damaged = whole.where("name < 'n2'").withColumn("event_time", F.lit(None).cast("timestamp")).withColumn("category", F.lit(None).cast("string"))
    other = damaged.limit(1).withColumn("name", F.lit("nobody"))
    events = distinct_events(whole.unionByName(damaged).unionByName(damaged).unionByName(other).withColumn("landed", F.lit(False)))
    left = without_damaged(events)
    assert left.count() == 100_001 and left.where("name = 'nobody'").count() == 1
    assert left.columns == [*WAREHOUSE_SCHEMA.names, "landed"]


def published(spark, topic):
    return sorted(int(r[0]) for r in read_topic(spark, topic).select(F.get_json_object(F.col("value").cast("string"), "$.insert_seq")).collect())


@pytest.mark.parametrize("jdbc", [False, True])
def test_rows_that_commit_late_are_relayed_once(spark, odd, monkeypatch, jdbc):
    run = Run.start(spark, "late_rows")
    path, topic, position = run.path("operational"), run.topic(), run.checkpoint("relay")
    table = OperationalTable(spark, path)
    if jdbc:  # a database table, with the read over its connection replaced
        monkeypatch.setattr(JdbcOperationalTable, "_load", lambda self, **_: spark.read.schema(SOURCE_SCHEMA).parquet(path))
        table = JdbcOperationalTable(spark, "jdbc:postgresql://db/shop", "public.events")
    row = load(spark, odd, "source_rows").drop("insert_seq").limit(1)

    def commit(*seqs):
        ids = spark.createDataFrame([(s,) for s in seqs], "insert_seq long")
        ids.crossJoin(row).select(*SOURCE_SCHEMA.names).write.mode("append").parquet(path)

    commit(5, 7, 10, 200_000)
    assert relay_committed(table, topic, position) == 4
    assert relay_committed(table, topic, position) == 0
    commit(3, 6, 9, 150_000, 200_002)
    with pytest.raises(Exception, match="unreachable"):
        relay_committed(table, parquet_topic("unreachable://topic"), position)
    commit(8)
    assert relay_committed(table, topic, position) == 6
    commit(1, 100_000, 200_001, 300_000)
    assert relay_committed(table, topic, position, settled=200_002) == 4
    assert published(spark, topic) == [1, 3, 5, 6, 7, 8, 9, 10, 100_000, 150_000, 200_000, 200_001, 200_002, 300_000]
    assert sorted(map(tuple, open_ranges(spark, position).collect()), key=repr) == [(200_002, 300_000), (300_000, None)]


def test_late_rows_are_found_in_gaps_of_any_width(spark, odd):
    """Identities can be far apart: the gaps between them hold more than could be listed."""
    run = Run.start(spark, "wide_gaps")
    table, topic, position = OperationalTable(spark, run.path("operational")), run.topic(), run.checkpoint("relay")
    row = load(spark, odd, "source_rows").drop("insert_seq").limit(1)
    early = [-(2**40), -3, 1, 3, 4, 70_000, 2**33, 2**33 + 2, 2**50, 2**61, 2**61 + 2]
    late = [-(2**40) - 1, -(2**40) + 1, -1, 0, 2, 65_535, 65_536, 2**33 - 1, 2**33 + 1, 2**49, 2**60, 2**61 + 1, 2**61 + 9]
    for seqs in (early, late):
        ids = spark.createDataFrame([(s,) for s in seqs], "insert_seq long")
        ids.crossJoin(row).select(*SOURCE_SCHEMA.names).write.mode("append").parquet(table.path)
        assert relay_committed(table, topic, position) == len(seqs)
        assert relay_committed(table, topic, position) == 0
    known = sorted(early + late)
    assert published(spark, topic) == known
    gaps = [(a, b) for a, b in zip([None, *known], [*known, None]) if a is None or b is None or b - a > 1]
    assert sorted(map(tuple, open_ranges(spark, position).collect()), key=repr) == sorted(gaps, key=repr)
