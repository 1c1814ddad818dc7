"""Change messages: one compact JSON object per row."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow._cols import ColumnOrName, col
from eventflow.functions.times import iso_event_time
from eventflow.schemas import MESSAGE_SCHEMA

# to_json keeps null fields only with this option; keys follow the struct's field order.
_JSON_OPTIONS = {"ignoreNullFields": "false"}

# Parts of JSON text, as regular expressions. Possessive runs keep them from recursing.
_STRING = r""" "(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+' """.strip()
_MAX_DEPTH = 32  # objects and arrays in one another


def row_to_json(columns: Sequence[tuple[str, ColumnOrName]]) -> Column:
    """Serialise named columns as one JSON object, keys in the given order.

    Every key is present, nulls are written as ``null``, there is no white space, integers are
    JSON numbers, and strings escape quote, backslash and control characters while writing
    non-ASCII characters as themselves. A ``timestamp_ntz`` value is written in ISO form with
    'T' and the fraction without trailing zeros; ``to_json`` alone would cut it to milliseconds.
    """
    fields = []
    for name, c in columns:
        c = col(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def row_to_json_of(schema: T.StructType) -> Column:
    """``row_to_json`` over the columns of ``schema`` by name, rendering wall-clock times."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = iso_event_time(c)
        cols.append((f.name, c))
    return row_to_json(cols)


def parse_message(text: ColumnOrName, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """Parse message text into a struct of ``schema`` (Spark's permissive JSON reader).

    Keys are exact and case-sensitive; unknown keys are ignored; a missing key or JSON null
    gives null; single-quoted keys and strings are accepted. A text field takes a JSON string
    as is and a number or boolean as its literal text. An integer field takes only a JSON
    integer in range: a quoted number, a fraction or a larger value nulls that field alone.
    Text that does not begin with one complete JSON object (a byte-order mark, truncated text,
    a top-level array, not JSON at all) gives a struct of nulls; text after the object is
    ignored.
    """
    return F.from_json(col(text), schema)


def key_types(text: ColumnOrName) -> Column:
    """Each top-level key of a JSON object with the JSON type of its value (``string``,
    ``integer``, ``number``, ``boolean``, ``object``, ``array`` or ``null``), equal pairs once.
    Null for text that ``parse_message`` can't read, empty for ``{}``.

    The value's text alone doesn't tell ``1`` from ``"1"``; its variant does. An object with a
    repeated key inside a nested one has no variants, so there the text decides."""
    values = F.map_entries(F.from_json(col(text), "map<string,string>"))
    variants = F.map_values(F.from_json(col(text), "map<string,variant>"))
    both = F.arrays_zip(values.alias("entry"), F.coalesce(variants, F.expr("cast(array() AS array<variant>)")).alias("variant"))
    return F.array_distinct(F.transform(both, lambda e: F.struct(e["entry"]["key"].alias("field"), _json_type(e["entry"]["value"], e["variant"]).alias("json_type"))))


def _json_type(value: Column, variant: Column) -> Column:
    kind = F.coalesce(F.regexp_extract(F.schema_of_variant(variant), "^[A-Z]+", 0), F.lit(""))
    is_integer, unknown = value.rlike("^-?[0-9]+$"), kind == ""
    return (
        F.when(value.isNull(), "null")
        .when((kind == "OBJECT") | (unknown & value.startswith("{")), "object")
        .when((kind == "ARRAY") | (unknown & value.startswith("[")), "array")
        .when((kind == "BOOLEAN") | (unknown & value.isin("true", "false")), "boolean")
        .when((kind == "STRING") | (unknown & value.try_cast("double").isNull()), "string")
        .when(is_integer, "integer")
        .otherwise("number")
    )


def _any_value() -> str:
    nested = ""
    for _ in range(_MAX_DEPTH):
        nested = rf"""|[{{\[](?:[^"'{{}}\[\]]++|{_STRING}{nested})*+[}}\]]"""
    return rf"""(?:{_STRING}{nested}|[^"'{{}}\[\],\s]++)"""


def without_value(text: ColumnOrName, key: str) -> Column:
    """The text of a JSON object with ``null`` as the value of the top-level ``key``, wherever it
    occurs; every other character stays. Text of another form is returned as it is, and so is an
    object with other values more than 32 levels deep in front of the key."""
    letters = "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in key)
    name, value = rf"""(?:"{letters}"|'{letters}')\s*+:\s*+""", _any_value()
    other = rf"\s*+(?!{name})(?:{_STRING})\s*+:\s*+{value}\s*+,"
    return F.regexp_replace(col(text), rf"(?s)\G((?:\A\s*+\{{|\s*+,)(?:{other})*+\s*+{name}){value}", "$1null")
