"""Offset ranges of a topic chosen by record timestamp.

In each partition the range starts at the first offset whose timestamp is at or after ``t0``
and ends just before the first offset whose timestamp is at or after ``t1`` (or runs to the
partition's end). This is how Kafka resolves ``startingOffsetsByTimestamp`` and
``endingOffsetsByTimestamp``; for topic records kept as a table the bounds come from one
aggregation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.joins import join_small_side


def _instant(t: datetime | str) -> Column:
    if isinstance(t, datetime):
        t = t.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        return F.lit(t + " UTC").cast("timestamp")
    return F.lit(t).cast("timestamp")


def offset_bounds(records: DataFrame, t0: datetime | str, t1: datetime | str) -> DataFrame:
    """Per partition: ``start`` (first offset at or after t0) and ``end`` (first offset at or
    after t1, null for the partition's end)."""
    ts = F.col("timestamp")
    return records.groupBy("partition").agg(
        F.min(F.when(ts >= _instant(t0), F.col("offset"))).alias("_start"),
        F.min(F.when(ts >= _instant(t1), F.col("offset"))).alias("_end"),
    ).where(F.col("_start").isNotNull())


def records_in_time_range(records: DataFrame, t0: datetime | str, t1: datetime | str) -> DataFrame:
    """Every record inside its partition's range, whatever its own timestamp."""
    bounds = offset_bounds(records, t0, t1)
    joined = join_small_side(records, bounds, on=["partition"], how="inner", size=F.lit(32))
    inside = (F.col("offset") >= F.col("_start")) & (
        F.col("_end").isNull() | (F.col("offset") < F.col("_end"))
    )
    return joined.where(inside).drop("_start", "_end")
