"""Undelivered events against a plain statement of the rule."""

from collections import Counter

from eventflow.operators.messages import records_to_warehouse
from eventflow.plans import inspect
from eventflow.plans.inputs import load


def test_undelivered_events(spark, odd):
    sent = Counter(tuple(r) for r in records_to_warehouse(load(spark, odd, "topic_records")).collect())
    landed = {tuple(r) for r in load(spark, odd, "landed_rows").collect()}
    ids, times = {r[0] for r in landed}, [r[6] for r in landed if r[6] is not None]
    expected = {
        (*r, n, r[0] is not None and r[0] in ids, r[6] is not None and min(times) <= r[6] <= max(times))
        for r, n in sent.items()
        if r not in landed
    }
    rows = [tuple(r) for r in inspect.undelivered_events(spark, odd).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
