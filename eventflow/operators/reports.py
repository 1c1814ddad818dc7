"""Inspection reports over the event tables and the topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.json import key_types
from eventflow.functions.rules import breaks_quantity_rule
from eventflow.functions.text import decode_utf8
from eventflow.functions.times import parse_event_time
from eventflow.schemas import EVENT_COLUMNS, SEQ_COLUMN


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, its row count (every row) and its column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.lower()).alias("table_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_shape`` of each table, one row per table."""
    shapes = [table_shape(df, name) for name, df in tables.items()]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = (SEQ_COLUMN,)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def quantity_rule_violations(rows: DataFrame) -> DataFrame:
    """Rows whose quantity breaks the rule (1 to 5 for a purchase, else 0), null included."""
    return rows.where(breaks_quantity_rule("event_name", "item_quantity")).select(
        SEQ_COLUMN, "event_name", "item_quantity"
    )


def partition_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): message count, offset and time bounds, null keys and values.

    One aggregation, combined map-side, so a hot partition costs one partial row per task.
    """
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def all_fields_null(columns: Sequence[str] = EVENT_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def rejected_event_times(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed messages whose event-time text is present but not an accepted time."""
    return parsed.where(
        F.col("event_time").isNotNull() & parse_event_time("event_time").isNull()
    ).select(*keep, F.col("event_time").alias("event_time_text"))


def repeated_rows(df: DataFrame, columns: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Groups of rows equal in ``columns`` (nulls equal to nulls) that occur more than once,
    with their number of copies. Combined map-side, so one very common row costs one partial
    row per task."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Messages published more than once: equal topic, partition, key and value, with the
    number of deliveries and the first and last offset."""
    return (
        records.groupBy("topic", "partition", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("deliveries") > 1)
    )


def lateness_by_partition(landed: DataFrame, late_after_seconds: int) -> DataFrame:
    """Per topic partition, how far producer time runs behind event time.

    ``landed`` holds ``partition``, the producer ``timestamp`` and the landed ``event_time``
    (an instant). Counted over records with an accepted event time: ``late`` when the producer
    time is more than ``late_after_seconds`` after the event, ``ahead`` when it is before the
    event (clock skew), and the largest lag in seconds.
    """
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000)
    # The lag is null without an accepted event time, and the aggregates skip nulls, so no
    # filter is needed (one would evaluate the time expression a second time).
    lags = landed.select("partition", lag.alias("_lag"))
    return lags.groupBy("partition").agg(
        F.count("_lag").alias("timed_messages"),
        F.count_if(F.col("_lag") > F.lit(late_after_seconds)).alias("late"),
        F.count_if(F.col("_lag") < F.lit(0)).alias("ahead"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def keys_by_type(records: DataFrame, expected: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Each key and JSON type that occur together in the records' JSON objects, with the number of
    records and the first and last time. An ``expected`` key that objects lack has a row of type
    ``missing`` that counts them. Records without a readable object don't count."""
    found = records.select("timestamp", key_types(decode_utf8("value")).alias("found")).where("found IS NOT NULL")
    lacking = F.array_except(F.array(*map(F.lit, expected)), F.col("found.field"))
    missing = F.transform(lacking, lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
    each = found.select("timestamp", F.inline(F.concat("found", missing)))
    return (
        each.groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .select("field", "json_type", F.col("field").isin(*expected).alias("expected"), "messages", "first_seen", "last_seen")
    )
