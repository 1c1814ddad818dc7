"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is joined to a neighbour graph, and the graph is cut into equal parts
that separate few neighbours. A small classifier then learns which part a vector belongs to.
It files every vector under its most probable part, and sends a query to the several parts most
probable for it, whose vectors are compared exactly.

How many parts a query needs follows from measuring: for some vectors the true neighbours are
found by comparing them with all rows, and enough parts are searched to hold the wanted share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.llm.vector_blocks import best, matrix, one_row_each, search_blocks, usable

PARTS = 32  # a power of two
SAMPLE_ROWS = 8192  # for the graph and the classifier; the index holds all rows
TRIAL_QUERIES = 256  # whose true neighbours are found
WANTED_SHARE = 0.98  # of the trial queries' true neighbours
_GRAPH_NEIGHBOURS = 10
_HIDDEN = 128


def neighbour_graph(vectors: np.ndarray, k: int = _GRAPH_NEIGHBOURS) -> np.ndarray:
    """For each vector the positions of its ``k`` nearest others."""
    k, squares, near = min(k, len(vectors) - 1), (vectors * vectors).sum(1), []
    for a in range(0, len(vectors), 256):
        part = vectors[a : a + 256]
        distance = squares - 2 * part @ vectors.T
        distance[np.arange(len(part)), np.arange(a, a + len(part))] = np.inf
        near.append(np.argpartition(distance, max(k - 1, 0), axis=1)[:, :k].copy())
    return np.concatenate(near)


def cut_graph(near: np.ndarray, parts: int, seed: int = 1) -> np.ndarray:
    """A part for each node, all of equal size (by one at most for each halving), with few
    edges between them. Each part is halved at the median of the slowest-fading pattern that
    averaging over neighbours leaves, again and again."""
    n, k = near.shape
    source, target = np.repeat(np.arange(n), k), near.ravel()
    part, draw = np.zeros(n, np.int64), np.random.default_rng(seed)
    for _ in range(parts.bit_length() - 1):
        inside = part[source] == part[target]
        a, b = np.r_[source[inside], target[inside]], np.r_[target[inside], source[inside]]
        degree, size = np.bincount(a, minlength=n) + 1, np.bincount(part)
        mass, value = np.bincount(part, degree), draw.normal(size=n)
        for _ in range(60):
            value -= (np.bincount(part, value * degree) / np.maximum(mass, 1))[part]  # else everything tends to one value
            value /= np.sqrt(np.bincount(part, value * value) / np.maximum(size, 1))[part] + 1e-30
            value = (value + (np.bincount(a, value[b], n) + value) / degree) / 2
        order = np.lexsort((value, part))
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (2 * rank >= size[part])
    return part


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer: how probable each part is for a vector."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray]

    def _input(self, vectors: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((vectors - self.mean) / self.scale, -1e3, 1e3), np.ones(len(vectors))]

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector all parts, the most probable first."""
        hidden = np.maximum(self._input(vectors) @ self.weights[0], 0)
        return np.argsort(-(hidden @ self.weights[1]), axis=1, kind="stable")

    @classmethod
    def learn(cls, vectors: np.ndarray, wanted: np.ndarray, epochs: int = 40, seed: int = 1) -> Router:
        """Fitted to ``wanted``, the share of each part in a vector's neighbourhood."""
        draw = np.random.default_rng(seed)
        spread = vectors.std(0)
        router = cls(vectors.mean(0), np.where(spread > 0, spread, 1), ())
        x = router._input(vectors)
        weights = [draw.normal(size=(x.shape[1], _HIDDEN)) / np.sqrt(x.shape[1]), np.zeros((_HIDDEN, wanted.shape[1]))]
        first, second, steps = [0 * w for w in weights], [0 * w for w in weights], 0
        for _ in range(epochs):
            for at in np.array_split(draw.permutation(len(x)), -(-len(x) // 256)):
                hidden = np.maximum(x[at] @ weights[0], 0)
                guess = hidden @ weights[1]
                guess = np.exp(guess - guess.max(1, keepdims=True))
                error = (guess / guess.sum(1, keepdims=True) - wanted[at]) / len(at)
                slopes = [x[at].T @ (error @ weights[1].T * (hidden > 0)), hidden.T @ error]
                steps += 1
                for i, slope in enumerate(slopes):  # Adam
                    first[i] += 0.1 * (slope - first[i])
                    second[i] += 0.001 * (slope * slope - second[i])
                    weights[i] -= 0.003 * first[i] / (1 - 0.9**steps) / (np.sqrt(second[i] / (1 - 0.999**steps)) + 1e-8)
        return cls(router.mean, router.scale, tuple(weights))


def learn_partitions(sample: np.ndarray, parts: int = PARTS) -> Router:
    """The router of the parts into which the sample's neighbour graph is cut."""
    near = neighbour_graph(sample)
    part = cut_graph(near, parts)
    around = np.c_[part, part[near]]
    shares = np.zeros((len(sample), parts))
    np.add.at(shares, (np.arange(len(sample))[:, None], around), 1 / around.shape[1])
    return Router.learn(sample, shares)


@dataclass(frozen=True)
class Index:
    """All usable ``rows`` with the part (``cell``) each is filed under, the ``router``, the
    number of rows in each part, and how many parts a query searches."""

    rows: DataFrame
    router: Router
    width: int
    sizes: np.ndarray
    searched: int


def _nearest(width: int, k: int):
    """The search of one pair of blocks: distances by matrix product first, and exactly for
    those that its rounding leaves in question."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        ids, vectors = np.asarray(rows["vec_id"]), matrix(rows["embedding"], width)
        squares = (vectors * vectors).sum(1)
        asked = matrix(queries["embedding"], width)
        for a in range(0, len(asked), 64):
            products = asked[a : a + 64] @ vectors.T
            for query, vector, product in zip(queries["vec_id"][a : a + 64].to_pylist(), asked[a:], products):
                rough, own = squares - 2 * product, ids != query
                at, slack = np.flatnonzero(own), 1e-12 * (squares.max() + vector @ vector)
                if len(at) > k:
                    at = np.flatnonzero(own & (rough <= np.partition(rough[at], k - 1)[k - 1] + slack))
                away = vectors[at] - vector
                distance = np.sqrt((away * away).sum(1))
                top = best(-distance, ids[at], k)
                found.append((np.full(len(top), query), ids[at[top]], distance[top]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return search


def _top(rows: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    found = search_blocks(rows, queries, _nearest(width, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def build_index(vectors: DataFrame, k: int = 10, parts: int = PARTS, wanted_share: float = WANTED_SHARE) -> Index:
    """File all ``vectors`` (``vec_id``, ``embedding``) for searches of ``k`` neighbours.

    Vectors that are null, zero or hold a null or a component that is not finite are left out.
    Of rows that share an id the smallest counts. A shorter vector goes on with zeros."""
    clean = vectors.select("vec_id", "embedding").where(usable("embedding")).where(F.exists("embedding", lambda x: x != 0))
    clean = saved(one_row_each(clean), "vectors")
    width = clean.agg(F.max(F.size("embedding"))).first()[0] or 1
    drawn = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample = matrix(drawn["embedding"], width)
    router = learn_partitions(sample, parts) if len(sample) > 1 else Router(np.zeros(width), np.ones(width), (np.zeros((width + 1, 1)), np.zeros((1, parts))))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = router.order(matrix(batch["embedding"], width))[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    rows = saved(clean.mapInArrow(file, clean.withColumn("cell", F.lit(0)).schema), "filed-vectors")
    sizes = np.zeros(parts, np.int64)
    for r in rows.groupBy("cell").count().collect():  # one for each part
        sizes[r["cell"]] = r["count"]

    trial = clean.sparkSession.createDataFrame(drawn.slice(0, TRIAL_QUERIES)) if len(sample) else clean
    everywhere = trial.withColumn("cell", F.explode(F.lit(np.arange(parts, dtype=np.int32))))
    true = _top(rows, everywhere, width, k).join(rows.select("vec_id", "cell"), "vec_id").select("query_id", "cell").toArrow()
    place = np.argsort(router.order(sample[:TRIAL_QUERIES]), axis=1)
    row = {i: n for n, i in enumerate(drawn["vec_id"][:TRIAL_QUERIES].to_pylist())}
    needed = np.sort(place[[row[q] for q in true["query_id"].to_pylist()], np.asarray(true["cell"], np.int64)]) + 1
    searched = int(needed[int(np.ceil(wanted_share * len(needed))) - 1]) if len(needed) else 1
    return Index(rows, router, width, sizes, searched)


def nearest_neighbours(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query (``vec_id``, ``embedding``) the ``k`` nearest rows found, but for one with
    its own id: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance. Equal distances go by the smaller id. A query gets fewer than ``k`` only if there
    are no more rows. Queries follow the same rules as the rows of the index."""
    router, width, sizes, searched = index.router, index.width, index.sizes, index.searched

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = router.order(matrix(batch["embedding"], width))
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            # More parts if these don't hold enough rows, the query's own not counted.
            row, place = np.nonzero((np.arange(len(sizes)) < searched) | (before < k + 1))
            sent = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(order[row, place], pa.int32())], [*sent.schema.names, "cell"])

    asked = queries.select("vec_id", "embedding").where(usable("embedding")).where(F.exists("embedding", lambda x: x != 0))
    asked = one_row_each(asked)
    asked = saved(asked.mapInArrow(send, asked.withColumn("cell", F.lit(0)).schema), "sent-queries")
    return _top(index.rows, asked, width, k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(build_index(vectors), vectors.where("vec_id % 100 = 0"))
