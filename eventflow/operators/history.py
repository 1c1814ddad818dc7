"""One history of events out of several copies, each event once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.rules import has_value
from eventflow.schemas import EVENT_COLUMNS

_OTHERS = [c for c in EVENT_COLUMNS if c != "event_id"]


def distinct_events(rows: DataFrame) -> DataFrame:
    """Rows equal in all event columns as one, without the one of nulls alone; ``landed`` is true
    if it is for any of them."""
    return rows.where(has_value(EVENT_COLUMNS)).groupBy(*EVENT_COLUMNS).agg(F.bool_or("landed").alias("landed"))


def without_damaged(events: DataFrame) -> DataFrame:
    """``events`` (distinct) without damaged ones: those that another event with the same
    ``event_id`` repeats with fewer nulls.

    A damaged event has nulls in some pattern, and is what remains of a whole one after the same
    columns are emptied. So each event is emptied in the patterns that occur under its id, at
    most 63, and whatever equals the result is damaged. Events aren't compared in pairs."""
    pattern = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(_OTHERS)), F.lit(0))
    marked = events.where("event_id is not null").withColumn("pattern", pattern)
    patterns = marked.where("pattern > 0").groupBy("event_id").agg(F.collect_set("pattern").alias("patterns"))
    wider = F.filter("patterns", lambda p: (p.bitwiseAND(F.col("pattern")) == F.col("pattern")) & (p != F.col("pattern")))
    each = marked.join(patterns, "event_id").withColumn("emptied", F.explode(wider))
    kept = [F.when(F.col("emptied").bitwiseAND(1 << i) == 0, F.col(c)).alias(f"{c}_left") for i, c in enumerate(_OTHERS)]
    damaged = each.select(F.col("event_id").alias("event_id_left"), *kept).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"{c}_left")) for c in EVENT_COLUMNS]
    return events.join(damaged, same, "left_anti")
