"""Topic records land as the rows the plain-Python statement of the rules gives."""

import os
import re
from datetime import datetime, timedelta

import duckdb
import pytest

from eventflow.plans import inspect, landing, loading
from tests import plain_rules as rules
from tests.oracle import spark_rows


def _records(folder, topic="shop.events"):
    con = duckdb.connect()
    path = os.path.join(folder, "topic_records.parquet")
    return con.sql(
        f"SELECT \"partition\", \"offset\", key, value FROM read_parquet('{path}') WHERE topic = '{topic}'"
    ).fetchall()


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_landing_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = [rules.warehouse_row(r[3]) for r in _records(folder)]
    got = spark_rows(landing.batch_topic_to_warehouse(spark, folder))
    assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_equals_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    batch = spark_rows(landing.batch_topic_to_warehouse(spark, folder))
    stream = spark_rows(landing.stream_topic_to_warehouse(spark, folder))
    assert sorted(batch, key=_key) == sorted(stream, key=_key)


def test_parse_topic_messages_matches_rules(spark, odd):
    expected = []
    for p, o, _, v in _records(odd):
        m = rules.parse_message(rules.decode(v))
        expected.append((p, o, *[m[f] for f in rules.FIELDS]))
    got = spark_rows(inspect.parse_topic_messages(spark, odd))
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_scan_topic_text_decodes_with_replacement(spark, odd):
    con = duckdb.connect()
    path = os.path.join(odd, "topic_records.parquet")
    rows = con.sql(
        f"SELECT \"partition\", \"offset\", key, value FROM read_parquet('{path}') WHERE topic = 'shop.events'"
    ).fetchall()
    expected = sorted((p, o, rules.decode(k), rules.decode(v)) for p, o, k, v in rows)
    got = sorted((r[0], r[1], r[3], r[4]) for r in inspect.scan_topic_text(spark, odd).collect())
    assert got == expected
    assert any(v is not None and "�" in v for *_, v in got)


def test_malformed_report_lists_all_null_rows(spark, odd):
    expected = set()
    for p, o, _, v in _records(odd):
        m = rules.parse_message(rules.decode(v))
        if all(x is None for x in m.values()):
            expected.add((p, o, rules.decode(v)))
    got = {tuple(r) for r in inspect.malformed_message_report(spark, odd).collect()}
    assert got == expected and expected


def test_time_failures_are_present_but_rejected(spark, odd):
    expected = set()
    for p, o, _, v in _records(odd):
        t = rules.parse_message(rules.decode(v))["event_time"]
        if t is not None and rules.wall_clock(t) is None:
            expected.add((p, o, t))
    got = {tuple(r) for r in inspect.event_time_parse_failures(spark, odd).collect()}
    assert got == expected and expected


def test_backfill_takes_offset_ranges_by_timestamp(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "topic_records.parquet")
    sql = f"""
    WITH r AS (SELECT * FROM read_parquet('{path}') WHERE topic = 'shop.events'),
    b AS (SELECT "partition",
            min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00') AS s,
            min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-17 00:00:00+00') AS e
          FROM r GROUP BY ALL)
    SELECT r."partition", r."offset", r.value FROM r JOIN b USING ("partition")
    WHERE b.s IS NOT NULL AND r."offset" >= b.s AND (b.e IS NULL OR r."offset" < b.e)
    """
    expected = sorted(((p, o, *rules.warehouse_row(v)) for p, o, v in con.sql(sql).fetchall()), key=_key)
    got = sorted(spark_rows(landing.backfill_time_range(spark, sf001)), key=_key)
    assert got == expected and expected


def test_notices_land_like_topic_records(spark, odd):
    con = duckdb.connect()
    path = os.path.join(odd, "notices.parquet")
    payloads = [r[0] for r in con.sql(
        f"SELECT payload FROM read_parquet('{path}') WHERE channel = 'event_change'").fetchall()]
    expected = sorted((rules.warehouse_row(p.encode()) for p in payloads), key=_key)
    got = sorted(spark_rows(landing.notices_to_warehouse(spark, odd)), key=_key)
    assert got == expected


def test_source_rows_land_unchanged_but_cleaned(spark, odd):
    con = duckdb.connect()
    path = os.path.join(odd, "source_rows.parquet")
    rows = con.sql(f"SELECT event_id, name, event_name, category, item_id, item_quantity, event_time FROM read_parquet('{path}')").fetchall()
    expected = sorted(((a, b, None if c is None else c.replace("_", " "), d, e, q, rules.utc_micros(t))
                       for a, b, c, d, e, q, t in rows), key=_key)
    got = sorted(spark_rows(loading.source_rows_to_warehouse(spark, odd)), key=_key)
    assert got == expected


def test_topic_redeliveries_match_grouping(spark, odd):
    import collections

    groups = collections.defaultdict(list)
    for p, o, k, v in _records(odd):
        groups[(p, k, v)].append(o)
    expected = sorted(
        ((p, rules.decode(k), rules.decode(v), len(os_), min(os_), max(os_))
         for (p, k, v), os_ in groups.items() if len(os_) > 1),
        key=_key,
    )
    got = sorted((tuple(r) for r in inspect.topic_redeliveries(spark, odd).collect()), key=_key)
    assert got == expected and expected


def test_topic_lateness_matches_rules(spark, odd):
    import collections

    con = duckdb.connect()
    path = os.path.join(odd, "topic_records.parquet")
    rows = con.sql(
        f"SELECT \"partition\", epoch_us(\"timestamp\"), value FROM read_parquet('{path}') WHERE topic = 'shop.events'"
    ).fetchall()
    acc = collections.defaultdict(lambda: [0, 0, 0, None])
    for p, ts, v in rows:
        t = rules.warehouse_row(v)[6]
        if t is None:
            continue
        lag = (ts - t) / 1_000_000
        a = acc[p]
        a[0] += 1
        a[1] += lag > 3600
        a[2] += lag < 0
        a[3] = lag if a[3] is None else max(a[3], lag)
    expected = sorted((p, *a) for p, a in acc.items())
    got = sorted(tuple(r) for r in inspect.topic_lateness(spark, odd).collect())
    assert got == expected and any(r[2] > 0 for r in got) and any(r[3] > 0 for r in got)


def test_hop_counts_match_rules(spark, odd):
    import collections

    con = duckdb.connect()

    def q(sql):
        return con.sql(sql).fetchall()

    def day(dt):
        return None if dt is None else dt.date()

    expected = collections.Counter()
    lines = q(f"SELECT file_name, line_no, line FROM read_parquet('{odd}/csv_lines.parquet')")
    for r in rules.staged_rows(lines):
        expected[(day(r[-1]), "staged_csv")] += 1
    for (t,) in q(f"SELECT event_time FROM read_parquet('{odd}/source_rows.parquet')"):
        expected[(day(t), "operational")] += 1
    for (p,) in q(f"SELECT payload FROM read_parquet('{odd}/notices.parquet') WHERE channel = 'event_change'"):
        expected[(day(rules.wall_clock(rules.parse_message(p)["event_time"])), "change_notices")] += 1
    for (v,) in q(f"SELECT value FROM read_parquet('{odd}/topic_records.parquet') WHERE topic = 'shop.events'"):
        expected[(day(rules.wall_clock(rules.parse_message(rules.decode(v))["event_time"])), "topic")] += 1
    for (us,) in q(f"SELECT epoch_us(event_time) FROM read_parquet('{odd}/landed_rows.parquet')"):
        d = None if us is None else (datetime(1970, 1, 1) + timedelta(microseconds=us)).date()
        expected[(d, "warehouse")] += 1
    got = {(r["event_date"], r["hop"]): r["rows"] for r in inspect.hop_counts_by_day(spark, odd).collect()}
    assert got == dict(expected)


def test_micro_batch_counts_add_up(spark, sf001):
    got = landing.micro_batch_row_counts(spark, sf001).collect()
    assert got
    assert sum(r["rows_appended"] for r in got) == len(_records(sf001))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validated_events_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)

    def wrong(value):
        m = rules.parse_message(rules.decode(value))
        event_id, name, event_name, category, item_id, quantity = (m[f] for f in rules.FIELDS[:6])
        ok = {
            "event_id": re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", event_id or ""),
            "name": name is not None,
            "event_name": event_name in ("Click_item", "Click_item_description", "Purchase_item", "Review_item"),
            "category": category in ("Food", "Clothes", "Eletronic", "Game"),
            "item_id": re.fullmatch("[0-9a-f]{40}", item_id or ""),
            "item_quantity": quantity in (range(1, 6) if event_name == "Purchase_item" else [0]),
            "event_time": rules.warehouse_row(value)[6] is not None,
        }
        return tuple(k for k, v in ok.items() if not v)

    expected = [(p, o, wrong(v)) for p, o, _, v in _records(folder)]
    got = [(r.partition, r.offset, tuple(r.invalid_fields)) for r in landing.land_validated_events(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
