"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from eventflow.workspace import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: computed once, its size
    known to the optimizer, and safe from lost executors."""
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def write_file(path: str, chunks) -> int:
    """Write byte chunks to ``path`` on whatever file system holds it; returns the size.

    The bytes go to a name of their own first and take the final name when complete, so a
    task that runs twice leaves one whole file."""
    store, at = fs.FileSystem.from_uri(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    draft, size = f"{at}.{uuid.uuid4().hex}.draft", 0
    with store.open_output_stream(draft, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    store.move(draft, at)
    return size


def open_file(path: str):
    """``path`` opened for reading at any position."""
    store, at = fs.FileSystem.from_uri(path)
    return store.open_input_file(at)
