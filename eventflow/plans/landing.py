"""Jobs that land topic records in the warehouse, and the relays feeding the topic."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.rules import invalid_fields
from eventflow.functions.text import decode_utf8
from eventflow.operators.messages import clean_messages, parse_values, records_to_warehouse
from eventflow.plans.inputs import FILES_PER_TRIGGER, Run, finish, table_files, topic_of
from eventflow.schemas import NOTICES_SCHEMA, TOPIC_SCHEMA, WAREHOUSE_SCHEMA
from eventflow.sources.operational import FILE_STREAM_MAX_AGE
from eventflow.sources.topics import read_topic, read_topic_time_range
from eventflow.sources.warehouse import append_rows, ensure_warehouse, read_table
from eventflow.streaming.activity import keep_hourly_activity
from eventflow.streaming.pipeline import run_batch, run_pipeline
from eventflow.streaming.relay import relay_notices

# The week re-landed by backfill_time_range, by record timestamp.
BACKFILL_START = datetime(2026, 3, 10, tzinfo=timezone.utc)
BACKFILL_END = datetime(2026, 3, 17, tzinfo=timezone.utc)

# Where a record stands in its topic, and the names of its fields that break a rule.
PLACE = T.StructType([TOPIC_SCHEMA["partition"], TOPIC_SCHEMA["offset"]])
INVALID = T.StructField("invalid_fields", T.ArrayType(T.StringType()))


def stream_topic_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event topic from its earliest offset into a new warehouse table."""
    run = Run.start(spark, "stream_topic")
    table = run.table()
    finish(run_pipeline(spark, topic_of(folder), table, run.checkpoint("landing"), max_per_trigger=FILES_PER_TRIGGER, location=run.warehouse_location))
    return read_table(spark, table)


def batch_topic_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Land the whole event topic in one batch, with the stream's parsing and cleaning."""
    run = Run.start(spark, "batch_topic")
    table = run.table()
    run_batch(spark, topic_of(folder), table, location=run.warehouse_location)
    return read_table(spark, table)


def micro_batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each micro-batch of the topic-to-warehouse stream appended."""
    run = Run.start(spark, "micro_batches")
    counts: list[tuple[int, int]] = []
    finish(
        run_pipeline(
            spark,
            topic_of(folder),
            run.table(),
            run.checkpoint("landing"),
            max_per_trigger=FILES_PER_TRIGGER,
            location=run.warehouse_location,
            on_batch=lambda batch_id, rows: counts.append((batch_id, rows)),
        )
    )
    return spark.createDataFrame(sorted(counts), "batch_id long, rows_appended long")


def backfill_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Re-land one week of the event topic, chosen per partition by record timestamp; the rows
    as they landed, with the partition and offset each came from."""
    run = Run.start(spark, "backfill")
    table = run.table()
    in_range = read_topic_time_range(spark, topic_of(folder), BACKFILL_START, BACKFILL_END)
    rows = records_to_warehouse(in_range, topic=None, keep=["partition", "offset"])
    placed = T.StructType([TOPIC_SCHEMA["partition"], TOPIC_SCHEMA["offset"], *WAREHOUSE_SCHEMA])
    ensure_warehouse(spark, table, placed, run.warehouse_location)
    append_rows(rows, table)
    return read_table(spark, table)


def land_validated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's valid events in the warehouse and quarantine all other records; each
    record's partition, offset and invalid fields."""
    events, quarantine = land_or_quarantine(spark, Run.start(spark, "validated_events"), folder)
    landed = read_table(spark, events).select(*PLACE.names, F.array().cast(INVALID.dataType).alias(INVALID.name))
    return landed.unionByName(read_table(spark, quarantine).select(*PLACE.names, INVALID.name))


def land_or_quarantine(spark: SparkSession, run: Run, folder: str) -> tuple[str, str]:
    """Append the topic's valid events to a warehouse table and all other records, payload
    unchanged, to a quarantine table; the names of both.

    The checked records are written first. So each payload is parsed once, and both tables are
    filled from the same records even if more arrive meanwhile."""
    events, quarantine = run.table(), run.table("quarantine")
    records = read_topic(spark, topic_of(folder)).withColumn("payload", F.col("value"))
    parsed = parse_values(records, keep=[*PLACE.names, "payload"])
    parsed.withColumn(INVALID.name, invalid_fields()).write.parquet(run.path("checked"))
    checked = spark.read.parquet(run.path("checked"))
    is_valid = F.size(INVALID.name) == 0

    ensure_warehouse(spark, events, T.StructType([*PLACE, *WAREHOUSE_SCHEMA]), run.warehouse_location)
    append_rows(clean_messages(checked.where(is_valid), keep=PLACE.names), events)
    ensure_warehouse(spark, quarantine, T.StructType([*PLACE, T.StructField("payload", T.BinaryType()), INVALID]), run.warehouse_location)
    append_rows(checked.where(~is_valid), quarantine)
    return events, quarantine


def live_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Keep an hourly table of shop activity current from the topic's stream."""
    run = Run.start(spark, "hourly_activity")
    table = run.table("activity")
    finish(keep_hourly_activity(spark, topic_of(folder), table, run.checkpoint("activity"), max_per_trigger=FILES_PER_TRIGGER, location=run.warehouse_location))
    return read_table(spark, table)


def relay_notices_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Forward each event-channel notice to the topic, payload unchanged; the topic's
    messages with key and value as text."""
    run = Run.start(spark, "relay_notices")
    topic = run.topic()
    notices = _notice_stream(spark, folder)
    finish(relay_notices(notices, topic, run.checkpoint("relay")))
    return _topic_text(spark, topic)


def notices_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Relay event-channel notices to the topic and land them in the warehouse."""
    run = Run.start(spark, "notices_landing")
    topic, table = run.topic(), run.table()
    finish(relay_notices(_notice_stream(spark, folder), topic, run.checkpoint("relay")))
    finish(run_pipeline(spark, topic, table, run.checkpoint("landing"), max_per_trigger=FILES_PER_TRIGGER, location=run.warehouse_location))
    return read_table(spark, table)


def _notice_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Received notices as a stream (each notice is new once per checkpoint)."""
    return (
        spark.readStream.schema(NOTICES_SCHEMA)
        .option("maxFileAge", FILE_STREAM_MAX_AGE)
        .option("maxFilesPerTrigger", FILES_PER_TRIGGER)
        .parquet(table_files(folder, "notices"))
    )


def _topic_text(spark: SparkSession, topic) -> DataFrame:
    records = read_topic(spark, topic)
    return records.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


RELAY_NOTICES_TO_TOPIC_SQL = """
SELECT 'key' AS key, payload AS value FROM notices WHERE channel = 'event_change'
"""
