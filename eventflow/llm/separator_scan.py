"""Documents and their token counts in flat token files that have no index.

Such a file is nothing but ids of fixed width, each document closed by an end id. Files are cut
into blocks that tasks search independently, each for the end ids in it. A running sum of ends
over the blocks of a file then tells which document each block begins in, and the parts of
documents that cross blocks are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import open_file, saved

BLOCK_TOKENS = 1 << 22


def count_tokens(files: DataFrame, end_id: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``files`` (``path`` and ``n_bytes``) -> ``path``, ``position`` and ``n_tokens`` of every
    document, counted from 0 in each file and without its end id.

    Ids are little-endian integers of 2 or 4 bytes. Tokens behind a file's last end id are a
    document as well. Two ends in a row enclose a document without tokens; an empty file has
    none. A file whose size is no multiple of the width is an error.
    """
    width = block_tokens * token_bytes

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at, size in zip(*(batch[c].to_pylist() for c in ("path", "at", "size"))):
                if size % token_bytes:
                    raise ValueError(f"{path} ends within a token")
                ids = np.frombuffer(open_file(path).read_at(size, at), f"<u{token_bytes}")
                ends = np.flatnonzero(ids == end_id)
                parts = np.diff(np.r_[-1, ends, len(ids)]) - 1
                yield pa.RecordBatch.from_pydict({"path": [path], "at": [at], "ends": [len(ends)], "parts": [parts]})

    cut = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(width).cast("long"))).alias("at")
    blocks = files.where("n_bytes > 0").select("path", cut, "n_bytes")
    blocks = saved(blocks.select("path", "at", F.least(F.lit(width), F.col("n_bytes") - F.col("at")).alias("size")), "blocks")
    dealt = blocks.repartitionByRange(max(blocks.count(), 1), "path", "at")
    searched = saved(dealt.mapInArrow(search, "path string, at long, ends long, parts array<long>"), "ends")

    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    first = searched.select("path", "at", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("first"))
    parts = searched.join(first, ["path", "at"]).select("path", "first", "ends", F.posexplode("parts").alias("k", "n_tokens"))
    parts = parts.withColumn("position", F.col("first") + F.col("k"))
    # Only the first and last part of a block can go on in another one.
    inner = (F.col("k") > 0) & (F.col("k") < F.col("ends"))
    crossing = parts.where(~inner).groupBy("path", "position").agg(
        F.sum("n_tokens").alias("n_tokens"), F.max(F.col("k") < F.col("ends")).alias("ended")
    )
    whole = crossing.where("ended or n_tokens > 0").select("path", "position", "n_tokens")
    return parts.where(inner).select("path", "position", "n_tokens").unionByName(whole)
