"""Staged CSV parsing, loading, export and round trip."""

import os
import random
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from eventflow.plans import inspect, loading
from eventflow.plans.inputs import Run, load
from eventflow.schemas import CSV_LINES_SCHEMA, SOURCE_SCHEMA
from eventflow.sources.operational import OperationalTable
from eventflow.sources.staged_csv import (
    export_lines,
    parse_staged_lines,
    read_csv_dataset,
    write_csv_dataset,
)
from tests import plain_rules as rules


def _lines(folder):
    path = os.path.join(folder, "csv_lines.parquet")
    return duckdb.connect().sql(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_read_staged_csv_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = rules.staged_rows(_lines(folder))
    got = [tuple(r) for r in inspect.read_staged_csv(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_header_binding_by_name(spark):
    # Made-up staged file: reordered header, doubled quotes, NA, quoted and unquoted empties.
    lines = [
        ("f.csv", 1, "name,event_id,item_quantity"),
        ("f.csv", 2, '"Doe, ""J""",a,3'),
        ("f.csv", 3, "NA,b,"),
        ("f.csv", 4, ",c,1"),
        ("f.csv", 5, '"",d,x'),
        ("f.csv", 6, ""),
        ("g.csv", 1, "\ufeffevent_id,event_time,extra\r"),
        ("g.csv", 2, "e,2023-10-15T08:30:12.12,z\r"),
        ("g.csv", 3, "\r"),
        ("g.csv", 4, "f,2023-02-30 00:00:00,\r"),
    ]
    df = spark.createDataFrame(lines, CSV_LINES_SCHEMA)
    got = {r["event_id"]: r for r in parse_staged_lines(df).collect()}
    assert set(got) == {"a", "b", "c", "d", "e", "f"}
    assert (got["a"]["name"], got["a"]["item_quantity"]) == ('Doe, "J"', 3)
    assert (got["b"]["name"], got["b"]["item_quantity"]) == ("NA", None)
    assert (got["c"]["name"], got["c"]["item_quantity"]) == (None, 1)
    assert (got["d"]["name"], got["d"]["item_quantity"]) == ("", None)
    assert got["e"]["event_time"] == datetime(2023, 10, 15, 8, 30, 12, 120000)
    assert got["e"]["name"] is None and got["f"]["event_time"] is None


def test_load_counts_match_rows_loaded(spark, odd):
    counts = {r["file_name"]: r["rows_loaded"] for r in inspect.load_counts_by_file(spark, odd).collect()}
    loaded = loading.load_staged_csv(spark, odd)
    assert sum(counts.values()) == loaded.count()
    expected = {}
    for f, n, line in _lines(odd):
        expected.setdefault(f, 0)
        if n > 1 and line.removesuffix("\r") != "":
            expected[f] += 1
    assert counts == expected


def test_load_assigns_increasing_identity_per_file(spark, odd):
    run = Run.start(spark, "load_test")
    table = OperationalTable(spark, run.path("op"))
    lines = spark.read.parquet(os.path.join(odd, "csv_lines.parquet"))
    n = loading.load_staged_files(lines, table, reset=True)
    rows = table.read().collect()
    assert len(rows) == n
    seqs = [r["insert_seq"] for r in rows]
    assert len(set(seqs)) == len(seqs)
    staged = parse_staged_lines(lines).collect()
    # Rows of one file come back in line order when sorted by identity.
    by_seq = sorted(rows, key=lambda r: r["insert_seq"])
    key = lambda r: tuple(r[c] for c in rules.FIELDS)
    assert sorted(map(key, rows), key=_key) == sorted(map(key, staged), key=_key)
    assert by_seq[0]["insert_seq"] >= 1
    # Loading twice after a reset gives the same table.
    loading.load_staged_files(lines, table, reset=True)
    assert sorted(map(key, table.read().collect()), key=_key) == sorted(map(key, rows), key=_key)
    # Appending without reset keeps every earlier row and numbers new ones above them.
    top = max(seqs)
    loading.load_staged_files(lines, table)
    after = table.read()
    assert after.count() == 2 * n
    assert after.where(F.col("insert_seq") > top).count() == n


def test_export_lines_follow_the_format(spark, odd):
    path = os.path.join(odd, "source_rows.parquet")
    rows = duckdb.connect().sql(f"SELECT * FROM read_parquet('{path}')").fetchall()

    def field(v):
        if v is None:
            return ""
        if isinstance(v, datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S.%f")
        s = str(v)
        if s == "" or any(ch in s for ch in ',"\r\n'):
            return '"' + s.replace('"', '""') + '"'
        return s

    expected = sorted((r[0], ",".join(field(v) for v in r)) for r in rows)
    got = sorted(tuple(r) for r in loading.export_source_csv(spark, odd).collect())
    assert got == expected


def test_round_trip_keeps_odd_values(spark):
    run = Run.start(spark, "csv_odd")
    # Made-up rows with values that CSV writers and readers commonly mangle.
    names = ["plain", "", None, "NA", "  padded  ", 'quo"te', "com,ma", "line\nbreak", "cr\rlf\r\n",
             "back\\slash", "ünï €", "x" * 5000, '"', '""', ",", "\ufeffbom"]
    rows = [(i + 1, f"id{i}", n, "Purchase_item", "Food", "ab", i - 3, datetime(2026, 3, 8, 2, 30, 0, i))
            for i, n in enumerate(names)]
    rows.append((999, None, None, None, None, None, None, None))
    df = spark.createDataFrame(rows, SOURCE_SCHEMA).repartition(3)
    write_csv_dataset(export_lines(df), run.path("csv"), records_per_file=4)
    back = parse_staged_lines(read_csv_dataset(spark, run.path("csv")), columns=SOURCE_SCHEMA.names)
    got = sorted(tuple(r)[2:] for r in back.collect())
    assert got == sorted(rows, key=lambda r: r[0])
    files = [f for f in os.listdir(run.path("csv")) if f.startswith("part-")]
    assert len(files) >= 5
    for f in files:
        with open(os.path.join(run.path("csv"), f), encoding="utf-8", newline="") as fh:
            assert fh.readline() == ",".join(SOURCE_SCHEMA.names) + "\n"


def test_staged_files_on_disk(spark):
    from eventflow.sources.staged_csv import read_staged_files

    run = Run.start(spark, "files")
    folder = run.path("staged")
    os.makedirs(folder)
    # Made-up staged files: one with CRLF and a byte-order mark, one with a quoted line break.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffevent_id,item_quantity\r\nx,1\r\n\r\ny,\r\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('name,event_id\n"two\nlines",z\n')
    got = {r["event_id"]: r for r in read_staged_files(spark, folder).collect()}
    assert set(got) == {"x", "y", "z"}
    assert got["x"]["item_quantity"] == 1 and got["y"]["item_quantity"] is None
    assert got["z"]["name"] == "two\nlines"


def test_whole_file_records_edge_cases(spark):
    from eventflow.sources.staged_csv import read_staged_files

    run = Run.start(spark, "file_edges")
    folder = run.path("staged")
    os.makedirs(folder)
    # Made-up staged files: no final newline, header only, empty, and a quoted CRLF in a field.
    files = {
        "no_final_newline.csv": "event_id,name\na,x\nb,y",
        "header_only.csv": "event_id,name\n",
        "empty.csv": "",
        "quoted_crlf.csv": 'event_id,name\r\nc,"line one\r\nline two"\r\n',
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = {r["event_id"]: r["name"] for r in read_staged_files(spark, folder).collect()}
    assert got == {"a": "x", "b": "y", "c": "line one\r\nline two"}


def test_large_files_are_read_in_parts(spark):
    draw, run = random.Random(6), Run.start(spark, "file_parts")
    folder = run.path("staged")
    os.makedirs(folder)
    # Invented fields, many with quotes and line breaks in them.
    expected = []
    for name in ("a", "b", "empty"):
        records = []
        for i in range(0 if name == "empty" else 400):
            text = "".join(draw.choice(["x", "yy", "\n", '""', ",", "\r\n", "é"]) for _ in range(draw.randrange(12)))
            records.append(draw.choice([f'{i},"{text}"', f"{i},plain", f'"{i}",""', ""]))
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(records) + draw.choice(["", "\n"]))
        expected += [(f"{name}.csv", n, line) for n, line in enumerate(records, 1) if line]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        found = read_csv_dataset(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        rows = [(os.path.basename(r.file_name), r.line_no, r.line) for r in found.collect() if r.line]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(rows) == sorted(expected)


def test_identity_follows_file_and_line_order(spark, odd):
    run = Run.start(spark, "load_order")
    table = OperationalTable(spark, run.path("op"))
    # Shuffled input: the order must come from the load, not from how the lines arrive.
    lines = spark.read.parquet(os.path.join(odd, "csv_lines.parquet")).repartition(7)
    loading.load_staged_files(lines, table, reset=True)
    staged = sorted(
        (tuple(r) for r in parse_staged_lines(lines).collect()), key=lambda r: (r[0], r[1])
    )
    expected = [r[2:] for r in staged]
    got = [tuple(r)[1:] for r in sorted(table.read().collect(), key=lambda r: r["insert_seq"])]
    assert got == expected


def test_staged_parse_without_broadcast(spark, odd, monkeypatch):
    import functools

    import eventflow.sources.staged_csv as staged
    from eventflow.operators.joins import join_small_side

    lines = spark.read.parquet(os.path.join(odd, "csv_lines.parquet"))
    broadcast_rows = sorted(tuple(r) for r in parse_staged_lines(lines).collect())
    monkeypatch.setattr(staged, "join_small_side", functools.partial(join_small_side, max_broadcast_bytes=0))
    shuffled = parse_staged_lines(lines)
    assert "BroadcastExchange" not in shuffled._jdf.queryExecution().sparkPlan().toString()
    assert sorted(tuple(r) for r in shuffled.collect()) == broadcast_rows


def test_every_exported_file_has_a_header(spark, odd):
    run = Run.start(spark, "headers")
    rows = load(spark, odd, "source_rows")
    late = rows.limit(0).coalesce(1).union(rows.limit(5).coalesce(1))  # nothing in the first task
    for name, df, n in (("none", rows.limit(0), 0), ("late", late, 5)):
        write_csv_dataset(export_lines(df), run.path(name))
        files = [r.value for r in spark.read.text(run.path(name), wholetext=True).collect()]
        assert files and all(f.startswith("insert_seq,") for f in files)
        assert parse_staged_lines(read_csv_dataset(spark, run.path(name))).count() == n
