"""Repaired messages and the drift of the topic's fields, against plain statements of the rules."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventflow.functions.json import key_types
from eventflow.functions.repairs import read_repaired
from eventflow.plans import inspect
from eventflow.plans.inputs import Run, load
from eventflow.plans.landing import land_or_quarantine, land_validated_events
from eventflow.plans.quarantine import replay, replay_quarantined_events
from eventflow.schemas import CATEGORIES, EVENT_COLUMNS, EVENT_NAMES
from eventflow.sources.warehouse import read_table
from tests import plain_rules as rules
from tests.oracle import spark_rows


def json_object(text):
    """The pairs of the object that a text begins with; None if there is none."""
    if not (text or "").lstrip(" \t\r\n").startswith("{"):
        return None
    try:
        return json.JSONDecoder(object_pairs_hook=tuple).raw_decode(text.lstrip())[0]
    except ValueError:
        try:  # single quotes
            return tuple(rules.ast.literal_eval(text.strip()).items())
        except (ValueError, SyntaxError):
            return None


def repaired(text):
    pairs = json_object((text or "").removeprefix("\ufeff")) or ()
    found = {}
    for name in rules.FIELDS:
        same = [v for k, v in pairs if k == name][-1:] or [v for k, v in pairs if k.lower() == name][:1] or [None]
        found[name] = same[0]
    for name in rules.FIELDS:
        if name != "item_quantity":
            found[name] = rules._as_text(found[name])
            if name != "name" and found[name] is not None:
                found[name] = found[name].strip(" \t\r\n")
    for name in ("event_id", "item_id"):
        found[name] = found[name] and found[name].lower()
    for name, valid in {"event_name": EVENT_NAMES, "category": CATEGORIES}.items():
        found[name] = next((v for v in valid if v.lower() == (found[name] or "").lower()), found[name])
    quantity = found["item_quantity"]
    if isinstance(quantity, str) and re.fullmatch("[0-9]+", quantity):
        quantity = int(quantity)
    found["item_quantity"] = quantity if type(quantity) is int and abs(quantity) < 2**31 else None
    time = re.fullmatch(r"(.*?)(?:Z|([+-])(0[0-9]|1[0-4]):([0-5][0-9]))?", found["event_time"] or "", re.S)
    found["event_time"] = rules.wall_clock(time[1])
    if found["event_time"] and time[2]:
        found["event_time"] -= int(time[2] + "1") * timedelta(hours=int(time[3]), minutes=int(time[4]))
    return found


def wrong(e):
    valid = {
        "event_id": re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", e["event_id"] or ""),
        "name": e["name"] is not None,
        "event_name": e["event_name"] in EVENT_NAMES,
        "category": e["category"] in CATEGORIES,
        "item_id": re.fullmatch("[0-9a-f]{40}", e["item_id"] or ""),
        "item_quantity": e["item_quantity"] in (range(1, 6) if e["event_name"] == "Purchase_item" else [0]),
        "event_time": e["event_time"],
    }
    return tuple(name for name, ok in valid.items() if not ok)


def test_replay_of_quarantined_events(spark, odd):
    held = {(r.partition, r.offset) for r in land_validated_events(spark, odd).collect() if r.invalid_fields}
    expected = []
    for r in load(spark, odd, "topic_records").where("topic = 'shop.events'").collect():
        if (r.partition, r.offset) in held:
            e = repaired(rules.decode(None if r.value is None else bytes(r.value)))
            left = wrong(e)
            event = (*(e[c] for c in rules.TEXT), e["item_quantity"], rules.utc_micros(e["event_time"]))
            event = (None,) * 7 if left else (*event[:2], event[2].replace("_", " "), *event[3:])
            expected.append((r.partition, r.offset, left, *event))
    got = [(*r[:2], tuple(r[2]), *r[3:]) for r in spark_rows(replay_quarantined_events(spark, odd))]
    assert Counter(got) == Counter(expected)
    assert 0 < sum(not r[2] for r in got) < len(got)


def test_a_replay_lands_nothing_twice(spark, odd):
    run = Run.start(spark, "replay_twice")
    events, quarantine = land_or_quarantine(spark, run, odd)
    before, held = read_table(spark, events).count(), read_table(spark, quarantine).collect()
    first = replay(spark, events, quarantine, run.path("first")).where("size(invalid_fields) = 0").count()
    left = read_table(spark, quarantine).collect()
    assert first and read_table(spark, events).count() == before + first and len(left) == len(held) - first
    payloads = {(r.partition, r.offset): r.payload for r in held}
    assert all(payloads[r.partition, r.offset] == r.payload and r.invalid_fields for r in left)
    assert replay(spark, events, quarantine, run.path("second")).where("size(invalid_fields) = 0").count() == 0
    # As if the first replay had ended before it emptied the quarantine.
    spark.createDataFrame(held, read_table(spark, quarantine).schema).write.mode("append").insertInto(quarantine)
    replay(spark, events, quarantine, run.path("third"))
    assert read_table(spark, events).count() == before + first


@pytest.mark.parametrize(
    "field, sent, read",
    [
        ("event_time", "2026-03-01T23:30:00.5-14:59", "2026-03-02 14:29:00.5"),
        ("event_time", "2026-03-08 02:30:00Z", "2026-03-08 02:30:00"),
        ("event_time", "2026-03-01T00:00:00+15:00", "2026-03-01T00:00:00+15:00"),
        ("event_time", "2026-02-30T00:00:00Z", "2026-02-30T00:00:00Z"),
        ("item_quantity", "007", 7),
        ("item_quantity", "-0", None),
        ("item_quantity", 99999999999, None),
        ("event_id", " \tAB\u212a\n", "ab\u212a"),
        ("name", " Ann ", " Ann "),
        ("category", "eletronic ", "Eletronic"),
        ("category", "Electronic", "Electronic"),
    ],
)
def test_repairs_of_single_fields(spark, field, sent, read):
    text = json.dumps({field.upper(): sent, field.title(): "later"})
    row = spark.createDataFrame([(text,), (json.dumps({field.upper(): "other", field: sent}),)], "t string").select(read_repaired("t").alias("m"))
    assert [r.m[field] for r in row.collect()] == [read, read]


def json_type(v):
    kinds = {str: "string", bool: "boolean", int: "integer", float: "number", tuple: "object", dict: "object", list: "array", type(None): "null"}
    return kinds[type(v)]


def test_schema_drift(spark, odd):
    seen = defaultdict(list)
    for r in load(spark, odd, "topic_records").where("topic = 'shop.events'").withColumn("timestamp", F.unix_micros("timestamp")).collect():
        pairs = json_object(rules.decode(None if r.value is None else bytes(r.value)))
        if pairs is not None:
            lacking = {(name, "missing") for name in EVENT_COLUMNS if name not in dict(pairs)}
            for key in {(k, json_type(v)) for k, v in pairs} | lacking:
                seen[key].append(r.timestamp)
    expected = {(*key, key[0] in EVENT_COLUMNS, len(times), min(times), max(times)) for key, times in seen.items()}
    rows = spark_rows(inspect.topic_schema_drift(spark, odd))
    assert len(rows) == len(expected) and set(rows) == expected


def test_types_of_awkward_values(spark):
    texts = ['{"a":1,"a":2,"a":"1","b":1.0,"c":-1e3,"d":null,"e":true,"f":"true","g":"{}","":123456789012345678901}', "{}", "[{}]", '{"a":{"x":1,"x":2},"b":[3],"c":7}', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(key_types("t").alias("k")).collect()
    numbers = [("a", "integer"), ("a", "string"), ("b", "number"), ("c", "number"), ("d", "null"), ("e", "boolean"), ("f", "string"), ("g", "string"), ("", "integer")]
    nested = [("a", "object"), ("b", "array"), ("c", "integer")]
    assert [r.k if r.k is None else [tuple(p) for p in r.k] for r in rows] == [numbers, [], None, nested, None, None]
