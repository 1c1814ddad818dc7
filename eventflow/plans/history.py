"""Rebuilding the event history from every hop that holds a part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.history import distinct_events, without_damaged
from eventflow.operators.messages import clean_messages, parse_values, records_to_warehouse, to_messages
from eventflow.plans.inputs import Run, load, topic_of
from eventflow.schemas import EVENT_COLUMNS, EVENT_SCHEMA, WAREHOUSE_SCHEMA
from eventflow.sources.staged_csv import parse_staged_lines
from eventflow.sources.topics import read_topic
from eventflow.sources.warehouse import append_rows, ensure_warehouse, read_table
from eventflow.streaming.relay import notices_to_messages


def hops_in_warehouse_form(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Each hop's rows as they are, or would be, in the warehouse."""
    landed = lambda messages: clean_messages(parse_values(messages))
    staged = parse_staged_lines(load(spark, folder, "csv_lines")).select(*EVENT_COLUMNS)
    return {
        "csv_lines": landed(to_messages(staged, schema=EVENT_SCHEMA)),
        "source_rows": landed(to_messages(load(spark, folder, "source_rows"))),
        "notices": landed(notices_to_messages(load(spark, folder, "notices"))),
        "topic_records": records_to_warehouse(read_topic(spark, topic_of(folder)), topic=None),
        "landed_rows": load(spark, folder, "landed_rows").select(*EVENT_COLUMNS),
    }


def rebuild_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """All events of the five hops, each once and without damaged copies, as a new warehouse
    table. ``landed`` tells whether the present warehouse table has exactly this row."""
    run = Run.start(spark, "event_history")
    rows = None
    for hop, df in hops_in_warehouse_form(spark, folder).items():
        marked = df.withColumn("landed", F.lit(hop == "landed_rows"))
        rows = marked if rows is None else rows.unionByName(marked)
    distinct_events(rows).write.parquet(run.path("events"))  # used three times
    history, table = without_damaged(spark.read.parquet(run.path("events"))), run.table("history")
    ensure_warehouse(spark, table, T.StructType([*WAREHOUSE_SCHEMA, T.StructField("landed", T.BooleanType())]), run.warehouse_location)
    append_rows(history, table)
    return read_table(spark, table)
