"""Shop events derived from a generic event log.

Instead of drawing random events on one machine, each row of an event log (``event_id``,
``ts``, ``user_id``, ``event_type``, ``props``) becomes one shop event with the domain's
values. Every field is a pure function of the row, so the result does not depend on
partitioning or on when it runs, any engine can reproduce it, and the job scales with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.rules import purchase_quantity
from eventflow.schemas import CATEGORIES, EVENT_NAMES

# Log event types that map to a shop event name; any other type is a review.
_BY_TYPE = {"click": EVENT_NAMES[0], "view": EVENT_NAMES[1], "purchase": EVENT_NAMES[2]}


def shop_events_from_log(log: DataFrame) -> DataFrame:
    """One shop event per log row, in the operational table's event columns.

    ``event_id`` is the log id as text, ``name`` is ``User <user_id>``, the event name follows
    the log type, the category is chosen by ``user_id`` modulo 4, ``item_id`` is the SHA-1 of
    ``props``, a purchase carries a quantity of ``1 + event_id % 5`` (other events 0), and the
    event time is the log time.
    """
    event_type = F.col("event_type")
    name = F.lit(EVENT_NAMES[3])
    for log_type, shop_name in reversed(list(_BY_TYPE.items())):
        name = F.when(event_type == F.lit(log_type), F.lit(shop_name)).otherwise(name)
    bucket = F.col("user_id") % 4
    category = F.lit(CATEGORIES[3])
    for i in (2, 1, 0):
        category = F.when(bucket == F.lit(i), F.lit(CATEGORIES[i])).otherwise(category)
    quantity = purchase_quantity(name, (F.lit(1) + F.col("event_id") % 5)).cast("int")
    return log.select(
        F.col("event_id").cast("string").alias("event_id"),
        F.concat(F.lit("User "), F.col("user_id").cast("string")).alias("name"),
        name.alias("event_name"),
        category.alias("category"),
        F.sha1(F.col("props").cast("binary")).alias("item_id"),
        quantity.alias("item_quantity"),
        F.col("ts").cast("timestamp_ntz").alias("event_time"),
    )
