"""From topic records to warehouse rows.

The chain is decode -> parse -> flatten -> clean. Each step is a narrow projection; Catalyst
collapses them so each payload is decoded and parsed once, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.json import parse_message, row_to_json_of
from eventflow.functions.text import decode_utf8, normalize_event_name
from eventflow.functions.times import parse_event_time, wall_clock_to_instant
from eventflow.schemas import (
    EVENT_TOPIC,
    MESSAGE_SCHEMA,
    SOURCE_SCHEMA,
    TEXT_COLUMNS,
)

_PARSED = "_message"


def select_topic(records: DataFrame, topic: str | None = EVENT_TOPIC) -> DataFrame:
    """Records of one topic (the subscription); ``None`` keeps every topic."""
    if topic is None:
        return records
    return records.where(F.col("topic") == F.lit(topic))


def to_messages(rows: DataFrame, key: Column | None = None, schema: T.StructType = SOURCE_SCHEMA) -> DataFrame:
    """Each row as one topic message: ``key`` and the row's JSON ``value`` as UTF-8 bytes.

    ``key`` defaults to the event id, which spreads messages over topic partitions; pass
    ``F.lit("key")`` for a single constant key.
    """
    k = F.col("event_id") if key is None else key
    return rows.select(
        k.cast("string").cast("binary").alias("key"),
        row_to_json_of(schema).cast("binary").alias("value"),
    )


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key and value bytes as UTF-8 text, invalid bytes replaced; other columns in ``keep``
    are carried through unchanged."""
    return records.select(
        *keep,
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def parse_values(
    records: DataFrame,
    keep: Sequence[str] = (),
    schema: T.StructType = MESSAGE_SCHEMA,
    value: str = "value",
) -> DataFrame:
    """Decode each payload and flatten its parsed fields into top-level columns, in schema
    order, without any clean-up. One row per record; unreadable payloads give nulls."""
    text = decode_utf8(value) if _is_binary(records, value) else F.col(value)
    parsed = records.select(*keep, parse_message(text, schema).alias(_PARSED))
    return parsed.select(*keep, f"{_PARSED}.*")


def clean_messages(parsed: DataFrame, keep: Sequence[str] = (), source_tz: str = "UTC") -> DataFrame:
    """Parsed message fields to warehouse rows.

    ``event_name`` has every '_' replaced by a space; ``item_quantity`` becomes a bigint;
    ``event_time`` is validated and read as wall-clock time in ``source_tz``. Other text is
    unchanged. Every input row gives one output row.
    """
    return parsed.select(
        *keep,
        *[normalize_event_name(c).alias(c) if c == "event_name" else F.col(c) for c in TEXT_COLUMNS],
        F.col("item_quantity").cast("bigint").alias("item_quantity"),
        wall_clock_to_instant(parse_event_time("event_time"), source_tz).alias("event_time"),
    )


def records_to_warehouse(
    records: DataFrame,
    topic: str | None = EVENT_TOPIC,
    keep: Sequence[str] = (),
    source_tz: str = "UTC",
) -> DataFrame:
    """The whole landing transformation: subscribe, decode, parse, flatten, clean."""
    return clean_messages(parse_values(select_topic(records, topic), keep=keep), keep=keep, source_tz=source_tz)


def conform_to_warehouse(rows: DataFrame, source_tz: str = "UTC", keep: Sequence[str] = ()) -> DataFrame:
    """Operational rows to the warehouse types: quantity as bigint, the zone-less time read in
    ``source_tz`` as an instant. Text columns are left exactly as they are."""
    return rows.select(
        *keep,
        *TEXT_COLUMNS,
        F.col("item_quantity").cast("bigint").alias("item_quantity"),
        wall_clock_to_instant("event_time", source_tz).alias("event_time"),
    )


def _is_binary(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.BinaryType)
