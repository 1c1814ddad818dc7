"""Compare a Spark result with DuckDB SQL over the same tables, as multisets of rows.

Instants are compared as microseconds since the epoch on both sides, so neither the Spark
session zone nor the Python process zone plays a part.
"""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["source_rows", "csv_lines", "notices", "topic_records", "landed_rows", "events", "embeddings"]


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP WITH TIME ZONE"):
            sel.append(f"epoch_us({q}) AS {q}")
        elif t == "BLOB":
            sel.append(f"hex({q}) AS {q}")
        else:
            sel.append(q)
    out = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return names, [tuple(r) for r in out]


def _key(row: tuple):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    names, expected = duck_rows(sql, folder)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert g == e, (g, e)
