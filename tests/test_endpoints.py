"""Options built for the production connectors (no broker or database runs here). Host names,
table names and user names below are made up for the test."""

from datetime import datetime, timezone

import pytest

from eventflow.sources.operational import JdbcOperationalTable
from eventflow.sources.topics import (
    _epoch_ms,
    kafka_read_options,
    kafka_time_range_options,
    kafka_topic,
    kafka_write_options,
)


def test_kafka_reads_from_earliest_and_fails_on_gaps():
    ep = kafka_topic("broker:9092", "shop.events", minPartitions=64)
    batch = kafka_read_options(ep, streaming=False)
    assert batch["kafka.bootstrap.servers"] == "broker:9092"
    assert batch["subscribe"] == "shop.events"
    assert batch["startingOffsets"] == "earliest" and batch["endingOffsets"] == "latest"
    assert batch["failOnDataLoss"] == "true" and batch["minPartitions"] == "64"
    stream = kafka_read_options(ep, streaming=True, max_per_trigger=100000)
    assert stream["maxOffsetsPerTrigger"] == "100000" and "endingOffsets" not in stream


def test_time_bounds_are_epoch_milliseconds():
    t = datetime(2026, 3, 10, tzinfo=timezone.utc)
    assert _epoch_ms(t) == 1773100800000
    assert _epoch_ms("2026-03-10T00:00:00") == 1773100800000


def test_jdbc_options(spark):
    table = JdbcOperationalTable(spark, "jdbc:postgresql://db/shop", "public.events", {"user": "u"}, num_partitions=4)
    opts = table.options(batchsize=500)
    assert opts == {"url": "jdbc:postgresql://db/shop", "dbtable": "public.events", "user": "u", "batchsize": "500"}


def test_jdbc_reset_creates_the_identity(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(JdbcOperationalTable, "_execute", lambda self, statements: sent.extend(statements))
    JdbcOperationalTable(spark, "jdbc:postgresql://db/shop", "public.events").reset()
    assert sent == [
        "DROP TABLE IF EXISTS public.events",
        "CREATE TABLE public.events (insert_seq bigint GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, event_id text, "
        "name text, event_name text, category text, item_id text, item_quantity integer, event_time timestamp)",
    ]


def test_jdbc_statements_need_a_driver(spark):
    with pytest.raises(Exception, match="No suitable driver"):
        JdbcOperationalTable(spark, "jdbc:none://db/shop", "public.events", {"user": "u"}).reset()


def test_kafka_sink_gets_producer_settings_only():
    ep = kafka_topic("broker:9092", "shop.events", **{"kafka.acks": "all"})
    assert kafka_write_options(ep) == {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all", "topic": "shop.events"}


def test_kafka_time_range():
    ep = kafka_topic("broker:9092", "shop.events")
    opts = kafka_time_range_options(ep, datetime(2026, 3, 10, tzinfo=timezone.utc), "2026-03-17T00:00:00")
    assert opts["startingTimestamp"] == "1773100800000" and opts["endingTimestamp"] == "1773705600000"
    assert "startingOffsets" not in opts and "endingOffsets" not in opts
    assert opts["startingOffsetsByTimestampStrategy"] == "latest"


def test_jdbc_capture_bounds(spark, odd, monkeypatch):
    import os

    from pyspark.sql import functions as F

    rows = spark.read.parquet(os.path.join(odd, "source_rows.parquet"))
    seen = []

    def fake_load(self, **extra):
        seen.append(extra)
        return rows

    monkeypatch.setattr(JdbcOperationalTable, "_load", fake_load)
    table = JdbcOperationalTable(spark, "jdbc:postgresql://db/shop", "public.events", num_partitions=4)
    top = rows.agg(F.max("insert_seq")).first()[0]
    low = top - 10
    part, high = table.capture_since(low)
    assert high == top and part.count() == rows.where(F.col("insert_seq") > low).count()
    assert seen[0] == {"pushDownAggregate": "true"}
    assert seen[1]["partitionColumn"] == "insert_seq" and seen[1]["lowerBound"] == low and seen[1]["numPartitions"] == 4
    nothing, same = table.capture_since(top)
    assert same == top and nothing.count() == 0
