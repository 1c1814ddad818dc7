"""Erasing customers' names. All names and messages here are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from eventflow.functions.json import without_value
from eventflow.plans.erasure import erase_names
from eventflow.plans.inputs import SCHEMAS, Run, load

KEPT = [
    '{"a":{"name":"Ann"},"name":%s,"b":[{"name":"Ann"},"}"],"z":1.50}',
    "{ 'x' : 'it\\'s, \\\"name\\\":' ,\n 'name' : %s }",
    '{"name":%s,"é":"\\u00e9", "name" : %s} {"name":"tail"}',
    '{"n\\u0061me":%s}',
    '{"names":"Ann","name":%s}',
]


def test_only_the_value_of_the_key_changes(spark):
    values = ['"Ann"', "'A\\'n\"n'", '{"name":["Ann",{}]}', "12.0", '"' + "x" * 100_000 + '"']
    texts = [(t.replace("%s", v), t.replace("%s", "null")) for t in KEPT for v in values]
    texts += [(t, t) for t in ("", "name", '["name"]', '{"a":"name"}', '{"a":{"name":"Ann"}}')]
    rows = spark.createDataFrame(texts, "sent string, expected string").select("sent", "expected", without_value("sent", "name").alias("got"))
    for r in rows.collect():
        assert r.got == r.expected


@pytest.fixture
def hops(spark):
    """Five small hops that all hold the name Ann."""
    run, header = Run.start(spark, "erasure"), "\ufeffid,name,more\r"
    lines = [(1, header), (2, 'x,"Ann","a,b"\r'), (3, "x, Ann,"), (4, "\r"), (5, "x,Ann"), (5, "x,Ann"), (6, "Ann,Bob,Ann")]
    payload = '{"name": "Ann", "more": "Ann"}'
    rows = {
        "csv_lines": [("f", n, line) for n, line in lines] + [("g", 1, "id"), ("g", 2, "Ann")],
        "notices": [(None, channel, 1, payload) for channel in ("event_change", "audit_change")],
        "topic_records": [(b"Ann", v, t, 0, 1, None, 0) for v in (payload.encode() + b"\xff", b'{"name":"Ann"', b"", None) for t in ("shop.events", "test")],
        "source_rows": [(i, "e", name, *[None] * 5) for i, name in enumerate(["Ann", "ann", "", None])],
        "landed_rows": [("e", name, *[None] * 5) for name in ("Ann", "Ann ")],
    }
    for hop, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[hop]).write.parquet(run.path(f"before/{hop}.parquet"))
    return run


def test_names_go_from_every_hop_and_all_else_stays(spark, hops):
    names = spark.createDataFrame([("Ann",), ("Ann",), (None,), ("",)], "name string")
    erase_names(spark, hops.path("before"), names, hops.path("after"))
    after = lambda hop, column: sorted((r[0] for r in load(spark, hops.path("after"), hop).select(column).collect()), key=repr)
    lines = {(r.file_name, r.line_no): r.line for r in load(spark, hops.path("after"), "csv_lines").collect()}
    assert lines == {
        ("f", 1): "\ufeffid,name,more\r", ("f", 2): 'x,,"a,b"\r', ("f", 3): "x, Ann,", ("f", 4): "\r",
        ("f", 5): "x,", ("f", 6): "Ann,Bob,Ann", ("g", 1): "id", ("g", 2): "Ann",
    }
    assert load(spark, hops.path("after"), "csv_lines").count() == 9
    payload = json.dumps({"name": None, "more": "Ann"})
    assert after("notices", "payload") == [payload] * 2
    sent = [payload.encode() + b"\xff", b'{"name":"Ann"', b"", None]
    assert sorted((None if v is None else bytes(v) for v in after("topic_records", "value")), key=repr) == sorted(sent * 2, key=repr)
    assert after("source_rows", "name") == ["", "ann", None, None] and after("landed_rows", "name") == ["Ann ", None]
    erase_names(spark, hops.path("after"), names, hops.path("again"))
    for hop in SCHEMAS:
        first, second = (load(spark, hops.path(f), hop).withColumn("all", F.lit(1)) for f in ("after", "again"))
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
