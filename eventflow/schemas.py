"""The shop-event record at each hop.

One source schema is written out; the message, warehouse and topic schemas are derived from it
so that the hops cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven event columns, in table column order.
EVENT_COLUMNS = [
    "event_id",
    "name",
    "event_name",
    "category",
    "item_id",
    "item_quantity",
    "event_time",
]

TEXT_COLUMNS = ["event_id", "name", "event_name", "category", "item_id"]

# Identity column of the operational table, assigned at insert.
SEQ_COLUMN = "insert_seq"


def _fields(quantity: T.DataType, time: T.DataType) -> list[T.StructField]:
    return [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS] + [
        T.StructField("item_quantity", quantity, True),
        T.StructField("event_time", time, True),
    ]


# Event columns as the operational table holds them.
EVENT_SCHEMA = T.StructType(_fields(T.IntegerType(), T.TimestampNTZType()))

# The operational table: identity first, then the event columns.
SOURCE_SCHEMA = T.StructType(
    [T.StructField(SEQ_COLUMN, T.LongType(), False)] + list(EVENT_SCHEMA.fields)
)

# The JSON message as parsed off the topic: the time stays text until it is validated.
MESSAGE_SCHEMA = T.StructType(_fields(T.IntegerType(), T.StringType()))

# The message parsed back with the source types (identity included), for round trips.
SOURCE_MESSAGE_SCHEMA = T.StructType(
    [T.StructField(SEQ_COLUMN, T.LongType(), True)] + list(MESSAGE_SCHEMA.fields)
)

# The warehouse table: 64-bit quantity, time as an instant.
WAREHOUSE_SCHEMA = T.StructType(_fields(T.LongType(), T.TimestampType()))

# A topic record as a topic reader delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)

# Staged CSV files, one row per physical line.
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Change notifications received by the relay.
NOTICES_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("pid", T.IntegerType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# The shop domain's event names and categories ("Eletronic" is spelled so in the data).
EVENT_NAMES = ["Click_item", "Click_item_description", "Purchase_item", "Review_item"]
CATEGORIES = ["Food", "Clothes", "Eletronic", "Game"]

# The event topic and the notification channel the pipeline uses by default.
EVENT_TOPIC = "shop.events"
EVENT_CHANNEL = "event_change"


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``event_id STRING, ...``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
