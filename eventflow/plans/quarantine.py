"""Giving quarantined messages a second chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.repairs import read_repaired
from eventflow.functions.rules import invalid_fields
from eventflow.functions.text import decode_utf8
from eventflow.operators.joins import join_small_side
from eventflow.operators.messages import clean_messages
from eventflow.plans.inputs import Run
from eventflow.plans.landing import INVALID, PLACE, land_or_quarantine
from eventflow.schemas import EVENT_COLUMNS
from eventflow.sources.warehouse import append_rows, read_table, replace_rows


def replay(spark: SparkSession, events: str, quarantine: str, checked: str) -> DataFrame:
    """Repair the records of the table ``quarantine`` where their meaning is certain. Those that
    are valid then are appended to ``events``; the rest stay in quarantine, payload unchanged, with
    the fields that are still wrong. Returns each record's place, wrong fields and, if it has
    none, its event; the new folder ``checked`` keeps them.

    A replay that broke off can be run again: records whose place ``events`` already holds aren't
    appended, only taken out of quarantine."""
    place = PLACE.names
    held = read_table(spark, quarantine).select(*place, "payload", read_repaired(decode_utf8("payload")).alias("repaired"))
    held = held.select(*place, "payload", "repaired.*").withColumn(INVALID.name, invalid_fields())
    clean_messages(held, keep=[*place, "payload", INVALID.name]).write.parquet(checked)
    records = spark.read.parquet(checked)
    is_valid = F.size(INVALID.name) == 0

    repaired = records.where(is_valid)
    landed = join_small_side(read_table(spark, events).select(*place), repaired.select(*place).distinct(), place, "left_semi")
    append_rows(repaired.join(landed, place, "left_anti"), events)
    replace_rows(records.where(~is_valid), quarantine)
    return records.select(*place, INVALID.name, *(F.when(is_valid, F.col(c)).alias(c) for c in EVENT_COLUMNS))


def replay_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's valid events, then repair and land what was quarantined."""
    run = Run.start(spark, "replay")
    events, quarantine = land_or_quarantine(spark, run, folder)
    return replay(spark, events, quarantine, run.path("replayed"))
