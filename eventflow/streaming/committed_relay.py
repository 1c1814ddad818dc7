"""Relaying the inserts of a table that several sessions write at once.

Identities are handed out before rows are committed, so a row may become visible after others
with higher ones. A relay that only remembers the highest identity loses it. This one remembers
the ranges in which rows may still appear: what lies above the highest row seen, and every gap
below. Each run publishes the rows found there, and then narrows the ranges. They are stored only
after publishing, so what a failed run didn't publish is left to the next.

A gap may also be an identity that was given up, and then stays open. ``settled`` closes gaps: the
database knows below which identity no session is at work any more.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.joins import join_small_side
from eventflow.operators.messages import to_messages
from eventflow.schemas import SEQ_COLUMN, SOURCE_SCHEMA
from eventflow.sources.operational import JdbcOperationalTable, OperationalTable
from eventflow.sources.topics import TopicEndpoint, publish
from eventflow.workspace import delete_folder, list_files, path_exists

# Ranges exclude both ends; a null end is none.
_RANGES = "after long, before long"
_GAP_BITS = 6  # gaps are sought by size: up to 2^6 identities, 2^12, and so on
_BLOCK_BITS = 16  # 2^16 identities, or blocks of them, are put in order together


def open_ranges(spark: SparkSession, position: str) -> DataFrame:
    """Where rows may still appear, by the last run that published; everywhere at first."""
    runs = [name for name in list_files(spark, f"{position}/open") if path_exists(spark, f"{position}/open/{name}/_SUCCESS")]
    return spark.read.schema(_RANGES).parquet(f"{position}/open/{runs[-1]}") if runs else spark.createDataFrame([(None, None)], _RANGES)


def rows_in_ranges(table: OperationalTable | JdbcOperationalTable, ranges: DataFrame) -> DataFrame:
    """The table's rows inside ``ranges``, with the range each lies in."""
    ends = ranges.agg(F.max(F.when(F.col("before").isNull(), F.col("after"))), F.min(F.when(F.col("after").isNull(), F.col("before")))).first()
    high, low = ends
    newest, _ = table.capture_since(high)
    none, seq = F.lit(None).cast("long"), F.col(SEQ_COLUMN)
    found = newest.select(*SOURCE_SCHEMA.names, F.lit(high).cast("long").alias("after"), none.alias("before"))
    if low is not None:
        earliest = table.read().where(seq < low)
        found = found.unionByName(earliest.select(*SOURCE_SCHEMA.names, none.alias("after"), F.lit(low).cast("long").alias("before")))
    # In blocks no smaller than the gap, each gap lies in one or two, however wide it is. There are
    # eleven sizes at most.
    bits = F.least(F.ceil(F.length(F.bin(F.col("before") - F.col("after"))) / _GAP_BITS) * _GAP_BITS, F.lit(63))
    gaps = ranges.where("after is not null and before is not null").withColumn("bits", bits)
    for size, first, last in gaps.groupBy("bits").agg(F.min("after"), F.max("before")).collect():
        block = lambda c: F.shiftright(c, size)
        blocks = gaps.where(F.col("bits") == size).select("after", "before", F.explode(F.sequence(block("after"), block("before"))).alias("block"))
        between = table.read().where((seq > first) & (seq < last)).withColumn("block", block(SEQ_COLUMN))
        late = join_small_side(between, blocks, ["block"]).where((seq > F.col("after")) & (seq < F.col("before")))
        found = found.unionByName(late.select(found.columns))
    return found


def narrowed(ranges: DataFrame, captured: DataFrame) -> DataFrame:
    """``ranges`` without the identities of ``captured`` (as ``rows_in_ranges`` gives them)."""
    ends = ["after", "before"]
    runs = captured.select(*ends, F.col(SEQ_COLUMN).alias("low"), F.col(SEQ_COLUMN).alias("high"))
    left = []
    # What lies between neighbours: first in each block, then between blocks, then between blocks
    # of blocks. So no group is large, whether identities are dense or far apart.
    for bits in range(_BLOCK_BITS, 65, _BLOCK_BITS):
        runs = runs.withColumn("block", F.shiftright("low", bits) if bits < 64 else F.lit(0))
        previous = F.lag("high").over(Window.partitionBy(*ends, "block").orderBy("low"))
        left.append(runs.select(previous.alias("after"), F.col("low").alias("before")).where("after is not null"))
        runs = runs.groupBy(*ends, "block").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    left += [runs.select("after", F.col("low").alias("before")), runs.select(F.col("high").alias("after"), "before")]
    touched = runs.select(F.col("after").alias("a"), F.col("before").alias("b"))
    same = F.col("after").eqNullSafe(F.col("a")) & F.col("before").eqNullSafe(F.col("b"))
    open_still = reduce(DataFrame.unionByName, left, ranges.join(touched, same, "left_anti"))
    return open_still.where("after is null or before is null or before - after > 1")


def relay_committed(
    table: OperationalTable | JdbcOperationalTable,
    endpoint: TopicEndpoint,
    position: str,
    key: Column | None = None,
    settled: int | None = None,
) -> int:
    """Publish each row of ``table`` that no earlier run with this ``position`` (a folder)
    published, one message per row; returns their number. Errors propagate, and the rows are
    then published by the next run. A failure right after publishing repeats messages.

    No session may still insert a row with an identity up to ``settled``, if given."""
    spark = table.spark
    ranges = open_ranges(spark, position)
    captured_at = f"{position}/captured-{uuid4().hex}"
    # Written first: the table may change before it is read again.
    rows_in_ranges(table, ranges).write.parquet(captured_at)
    captured = spark.read.parquet(captured_at)
    count = captured.count()
    if count:
        publish(to_messages(captured, key=key), endpoint)
    left = narrowed(ranges, captured)
    if settled is not None:
        left = left.where(F.col("before").isNull() | (F.col("before") > settled + 1))
    number = len(list_files(spark, f"{position}/open"))
    left.write.parquet(f"{position}/open/{number:09d}")
    delete_folder(spark, captured_at)
    return count
