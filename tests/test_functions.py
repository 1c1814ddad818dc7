"""Golden cases for the column functions."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventflow.functions import (
    breaks_quantity_rule,
    csv_fields,
    decode_utf8,
    format_csv_field,
    format_event_time,
    iso_event_time,
    normalize_event_name,
    parse_event_time,
    parse_message,
    purchase_quantity,
    unquote_csv_field,
    wall_clock_to_instant,
)
from eventflow.schemas import MESSAGE_SCHEMA

# Event-time texts made up for the test, with the value each must give.
TIMES = [
    ("2023-10-15T08:30:12.123456", datetime(2023, 10, 15, 8, 30, 12, 123456)),
    ("2023-10-15T08:30:12.12", datetime(2023, 10, 15, 8, 30, 12, 120000)),
    ("2023-10-15T08:30:12", datetime(2023, 10, 15, 8, 30, 12)),
    ("2023-10-15 08:30:12.123456", datetime(2023, 10, 15, 8, 30, 12, 123456)),
    ("2023-10-15 08:30:12", datetime(2023, 10, 15, 8, 30, 12)),
    ("2026-03-08 02:30:00", datetime(2026, 3, 8, 2, 30)),
    ("2023-10-15T08:30:12+07:00", None),
    ("2023-10-15", None),
    ("2023", None),
    ("2023-02-30T00:00:00", None),
    ("2023-10-15T24:00:00", None),
    ("now", None),
    ("n/a", None),
    ("junk", None),
    ("2023-10-15T08:30:12.1234567", None),
    ("2023-10-15T08:30:12\n", None),
    ("2023-1-5T08:30:12", None),
    (" 2023-10-15T08:30:12", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [e for _, e in TIMES]


def test_instant_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, 0, 5),), (None,)], "t timestamp_ntz")
    got = df.select(
        F.unix_micros(wall_clock_to_instant("t")).alias("utc"),
        F.unix_micros(wall_clock_to_instant("t", "Asia/Bangkok")).alias("bkk"),
    ).collect()
    utc = int(datetime(2026, 3, 8, 2, 30, 0, 5, tzinfo=timezone.utc).timestamp() * 1_000_000)
    assert got[0]["utc"] == utc and got[0]["bkk"] == utc - 7 * 3600 * 1_000_000
    assert got[1]["utc"] is None


def test_time_rendering(spark):
    rows = [(datetime(2026, 3, 2, 9, 13, 25, 4100),), (datetime(2026, 3, 8, 2, 30),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(format_event_time("t"), iso_event_time("t")).collect()
    assert [tuple(r) for r in got] == [
        ("2026-03-02 09:13:25.004100", "2026-03-02T09:13:25.0041"),
        ("2026-03-08 02:30:00.000000", "2026-03-08T02:30:00"),
        (None, None),
    ]


def test_event_names(spark):
    names = ["Click_item", "Click_item_description", "Purchase_item", "Review_item", "a__b", "plain", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_event_name("n")).collect()]
    assert got == ["Click item", "Click item description", "Purchase item", "Review item", "a  b", "plain", None]


# Message payloads made up for the test (some deliberately broken), with the event id and
# quantity each must give.
MESSAGES = [
    ('{"event_id":"a","item_quantity":3,"x":1}', "a", 3),
    ('{"event_id":"a"}', "a", None),
    ('{"event_id":"a","item_quantity":null}', "a", None),
    ('{"event_id":"a","item_quantity":"3"}', "a", None),
    ('{"event_id":"a","item_quantity":3.5}', "a", None),
    ('{"event_id":"a","item_quantity":3000000000}', "a", None),
    ('{"event_id":7}', "7", None),
    ('{"EVENT_ID":"a"}', None, None),
    ("{'event_id':'a'}", "a", None),
    ('{"event_id":"a","name":', None, None),
    ('[{"event_id":"a"}]', None, None),
    ("not json", None, None),
    ("{}", None, None),
    ("\ufeff{\"event_id\":\"a\"}", None, None),
    ('{"event_id":"a"} trailing', "a", None),
    ('\n {\n "event_id": "a",\n "item_quantity": 4\n}', "a", 4),
    ("", None, None),
    (None, None, None),
]


def test_parse_message(spark):
    df = spark.createDataFrame([(m,) for m, _, _ in MESSAGES], "m string")
    got = [(r["event_id"], r["item_quantity"]) for r in df.select(parse_message("m", MESSAGE_SCHEMA).alias("p")).select("p.*").collect()]
    assert got == [(e, q) for _, e, q in MESSAGES]


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b'{"name":"\xff\xfeAb"}'),), (bytearray(b""),), (None,)], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == ['{"name":"��Ab"}', "", None]


@pytest.mark.parametrize(
    "line,fields",
    [
        ('a,"Doe, ""J""",3', ["a", 'Doe, "J"', "3"]),
        ("NA,,1", ["NA", None, "1"]),
        (',x,""', [None, "x", ""]),
        (",,", [None, None, None]),
        (" pad , b ", [" pad ", " b "]),
        ('"multi\nline",z', ["multi\nline", "z"]),
        ("x" * 20000 + ',"' + "y" * 20000 + '"', ["x" * 20000, "y" * 20000]),
    ],
)
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "l string")
    got = df.select(F.transform(csv_fields("l"), unquote_csv_field)).first()[0]
    assert got == fields


def test_csv_field_quoting(spark):
    values = ["plain", "", None, "a,b", 'q"t', "cr\r", "lf\n", " pad ", "NA"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(format_csv_field("v")).collect()]
    assert got == ["plain", '""', "", '"a,b"', '"q""t"', '"cr\r"', '"lf\n"', " pad ", "NA"]


def test_quantity_rule(spark):
    rows = [("Purchase_item", 1, False), ("Purchase_item", 5, False), ("Purchase_item", 0, True),
            ("Purchase_item", 99, True), ("Purchase_item ", 0, False), ("purchase_item", 3, True),
            ("Click_item", 0, False), ("Click_item", 3, True), (None, 0, False), (None, -1, True),
            ("Review_item", None, True)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "n string, q int")
    got = [r[0] for r in df.select(breaks_quantity_rule("n", "q")).collect()]
    assert got == [c for _, _, c in rows]


def test_purchase_quantity(spark):
    df = spark.createDataFrame([("Purchase_item", 4), ("Click_item", 4), (None, 2)], "n string, q int")
    assert [r[0] for r in df.select(purchase_quantity("n", "q")).collect()] == [4, 0, 0]
