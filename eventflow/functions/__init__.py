"""Column -> Column functions. All are built-in Spark expressions, so they stay inside
whole-stage code generation and never call Python per row."""

from eventflow.functions.csv import (
    csv_fields,
    csv_line,
    format_csv_field,
    unquote_csv_field,
)
from eventflow.functions.json import parse_message, row_to_json
from eventflow.functions.rules import breaks_quantity_rule, is_purchase, purchase_quantity
from eventflow.functions.text import decode_utf8, normalize_event_name
from eventflow.functions.times import (
    EVENT_TIME_SHAPE,
    format_event_time,
    iso_event_time,
    parse_event_time,
    wall_clock_to_instant,
)

__all__ = [
    "EVENT_TIME_SHAPE",
    "breaks_quantity_rule",
    "csv_fields",
    "csv_line",
    "decode_utf8",
    "format_csv_field",
    "format_event_time",
    "is_purchase",
    "iso_event_time",
    "normalize_event_name",
    "parse_event_time",
    "parse_message",
    "purchase_quantity",
    "row_to_json",
    "unquote_csv_field",
    "wall_clock_to_instant",
]
