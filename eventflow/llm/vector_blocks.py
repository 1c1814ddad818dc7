"""Searching vectors in blocks of bounded size.

Rows and queries carry a ``cell``: a query is compared with the rows of the cells it names. A
cell may hold any share of all rows, so both sides of it are cut into blocks, and each pair of
blocks is one group that fits in memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 11


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def one_row_each(vectors: DataFrame) -> DataFrame:
    """One row for each id (``vec_id``), the smallest of several; none for a null id."""
    rest = [c for c in vectors.columns if c != "vec_id"]
    return vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones go on with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(np.asarray(vectors.offsets, np.int64))
    values = np.asarray(vectors.flatten(), np.float64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` highest scores stand, highest first, equal ones by id."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.lexsort((ids[at], -scores[at]))][:most]


def search_blocks(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(rows, queries)`` for every pair of blocks of a common ``cell``. Both sides are
    read twice, the first time to count them, and have a ``vec_id`` that deals them out."""
    blocks = lambda df, most, name: df.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    # One row for each cell.
    sizes = F.broadcast(blocks(rows, ROWS_PER_BLOCK, "row_blocks").join(blocks(queries, QUERIES_PER_BLOCK, "query_blocks"), "cell"))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    keys = ["cell", "row_block", "query_block"]

    def dealt(df: DataFrame, own_block: str, own_count: str, block: str, count: str) -> DataFrame:
        placed = df.join(sizes, "cell").withColumn(own_block, own(own_count)).withColumn(block, every(count))
        return placed.select(*keys, *(c for c in df.columns if c != "cell"))

    left = dealt(rows, "row_block", "row_blocks", "query_block", "query_blocks")
    right = dealt(queries, "query_block", "query_blocks", "row_block", "row_blocks")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)
