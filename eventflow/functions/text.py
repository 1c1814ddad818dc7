"""Text functions for payloads and event names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow._cols import ColumnOrName, col


def decode_utf8(raw: ColumnOrName) -> Column:
    """Bytes to UTF-8 text, each invalid sequence replaced by U+FFFD, nothing trimmed.

    A null stays null and empty bytes give empty text. Never raises, so one bad message cannot
    fail a stream.
    """
    text = col(raw).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.make_valid_utf8(text))


def normalize_event_name(name: ColumnOrName) -> Column:
    """Replace every '_' with a space, keeping case: ``Click_item`` -> ``Click item``."""
    return F.replace(col(name), F.lit("_"), F.lit(" "))
