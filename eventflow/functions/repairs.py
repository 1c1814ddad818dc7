"""Repairs of messages whose meaning is certain although they break a rule of the format."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow._cols import ColumnOrName, col
from eventflow.functions.times import parse_event_time
from eventflow.schemas import CATEGORIES, EVENT_NAMES, MESSAGE_SCHEMA

# A UTC offset behind a time: Z, or hours up to 14 and minutes.
_OFFSET = r"(Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])\z"


def lower_ascii(text: ColumnOrName) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(col(text), ascii_uppercase, ascii_lowercase)


def without_offset(text: ColumnOrName) -> Column:
    """An accepted event time followed by ``Z`` or a UTC offset as its UTC wall-clock time; any
    other text unchanged."""
    t = col(text)
    offset = F.regexp_extract(t, _OFFSET, 1)
    local = parse_event_time(t.substr(F.lit(1), F.length(t) - F.length(offset)))
    minutes = F.coalesce(offset.substr(2, 2).try_cast("int") * 60 + offset.substr(5, 2).try_cast("int"), F.lit(0))
    ahead = F.make_dt_interval(mins=F.when(offset.startswith("-"), -minutes).otherwise(minutes))
    return F.when((offset != "") & local.isNotNull(), (local - ahead).cast("string")).otherwise(t)


def read_repaired(text: ColumnOrName) -> Column:
    """The seven fields of a message as ``parse_message`` gives them, after these repairs: a
    leading byte-order mark goes; keys match in any case (an exactly spelled one wins, else the
    first); digits in quotes are a quantity; texts but the name lose white space around them; ids
    become lower case, event names and categories the valid value they equal in any case; a time
    with a UTC offset becomes UTC wall-clock time.

    Text that isn't one JSON object has no fields (all null)."""
    entries = F.map_entries(F.from_json(F.regexp_replace(col(text), "^\ufeff", ""), "map<string,string>"))
    # One pass over the entries; what is found is then used by name.
    return F.transform(F.array(entries), _fields)[0]


def _fields(entries: Column) -> Column:
    def value(name: str) -> Column:
        exact = F.filter(entries, lambda e: e["key"] == name)
        similar = F.filter(entries, lambda e: lower_ascii(e["key"]) == name)
        return F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(-1))["value"]).otherwise(F.get(similar, F.lit(0))["value"])

    def trimmed(name: str) -> Column:
        return F.regexp_replace(value(name), r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")

    def one_of(valid: list[str], text: Column) -> Column:
        known = F.create_map(*(F.lit(v) for name in valid for v in (name.lower(), name)))
        return F.coalesce(F.try_element_at(known, lower_ascii(text)), text)

    quantity = value("item_quantity")
    fields = {
        "event_id": lower_ascii(trimmed("event_id")),
        "name": value("name"),
        "event_name": one_of(EVENT_NAMES, trimmed("event_name")),
        "category": one_of(CATEGORIES, trimmed("category")),
        "item_id": lower_ascii(trimmed("item_id")),
        "item_quantity": F.when(quantity.rlike(r"\A([0-9]+|-[1-9][0-9]*)\z"), quantity.try_cast("int")),
        "event_time": without_offset(trimmed("event_time")),
    }
    return F.struct(*(fields[f.name].cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA))
