"""Rules of the shop-event domain: which values each field of an event may have.

The quantity is 1 to 5 for a purchase and 0 for anything else."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow._cols import ColumnOrName, col
from eventflow.functions.times import parse_event_time
from eventflow.schemas import CATEGORIES, EVENT_NAMES

# The event name that marks a purchase, compared exactly (no trimming, case-sensitive).
PURCHASE = "Purchase_item"

# A random (version 4) UUID and a 40-digit item hash, both in lower case.
EVENT_ID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
ITEM_ID = r"\A[0-9a-f]{40}\z"


def is_purchase(event_name: ColumnOrName) -> Column:
    """True only for exactly ``Purchase_item``; false for a null name."""
    return F.coalesce(col(event_name) == F.lit(PURCHASE), F.lit(False))


def purchase_quantity(event_name: ColumnOrName, quantity: ColumnOrName) -> Column:
    """The quantity a generated event carries: ``quantity`` for a purchase, else 0."""
    return F.when(is_purchase(event_name), col(quantity)).otherwise(F.lit(0))


def breaks_quantity_rule(event_name: ColumnOrName, quantity: ColumnOrName) -> Column:
    """True when the quantity is null, or a purchase's is outside 1..5, or another event's is
    not 0 (a null event name is not a purchase)."""
    q = col(quantity)
    purchase = is_purchase(event_name)
    return (
        q.isNull()
        | (purchase & ~q.between(1, 5))
        | (~purchase & (q != 0))
    )


def has_value(columns: Sequence[str]) -> Column:
    """True if any of the columns isn't null."""
    return F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull()


def invalid_fields() -> Column:
    """Names of the parsed message fields that break their rule, in column order; null breaks
    every rule. Text must match exactly, without trimming or change of case."""
    valid = {
        "event_id": F.col("event_id").rlike(EVENT_ID),
        "name": F.col("name").isNotNull(),
        "event_name": F.col("event_name").isin(EVENT_NAMES),
        "category": F.col("category").isin(CATEGORIES),
        "item_id": F.col("item_id").rlike(ITEM_ID),
        "item_quantity": ~breaks_quantity_rule("event_name", "item_quantity"),
        "event_time": parse_event_time("event_time").isNotNull(),
    }
    return F.array_compact(F.array(*(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in valid.items())))
