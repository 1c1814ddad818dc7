"""Mining hard negatives by angular triangle filtering.

Every vector is stored with its norm and its angle to the nearest of a few reference
directions. The angle between two vectors lies between the difference and the sum of their
angles to a common reference, so its cosine times both norms bounds their inner product. Only
where these bounds overlap the scores still wanted is the exact integer product computed.

Two passes do the work. The first finds each anchor's positives, its highest-scoring rows of
the same label. The second finds, for each positive, the highest-scoring rows of other labels
whose score is a certain share of the positive's. A fixed-size sample of rows, searched first,
shows which scores are too low to matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.llm.vector_blocks import best, matrix, one_row_each, search_blocks, usable

REFERENCES = 32
SAMPLE_ROWS = 4096  # for choosing references and first scores; never the result
_SLACK = 1e-7  # of the product of two norms, above what rounding does to an angle near zero
_ANCHORS_AT_ONCE = 64


@dataclass(frozen=True)
class Mining:
    """What to look for: ``positives`` for each anchor, then ``negatives`` for each positive
    whose score is from ``low`` to ``high`` percent of the positive's. Vector components are
    multiplied by ``scale`` and rounded down."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    scale: int = 256


def _integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    return np.floor(scale * matrix(vectors, width))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers. No partial sum exceeds the product of the norms,
    so doubles are exact while that is under 2^53; beyond it, Python's integers are used."""
    largest = np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0))
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return (whole(a) @ whole(b).T).astype(np.int64)  # an OverflowError if a score needs more than 64 bits


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Directions of up to ``count`` of the vectors, each as far as possible from those before."""
    norms = np.sqrt((vectors * vectors).sum(1))
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _polar(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each direction (a right angle for a zero vector)."""
    norms = np.sqrt((vectors * vectors).sum(1))
    cosines = vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def _overlapping(anchor_norm, anchor_angle, norm, angle, low, high) -> np.ndarray:
    """Anchors by rows: whether the score may lie from ``low`` to ``high`` (of each anchor)."""
    x, y = norm * np.cos(angle), norm * np.sin(angle)
    along, across = (anchor_norm * np.cos(anchor_angle))[:, None] * x, (anchor_norm * np.sin(anchor_angle))[:, None] * y
    slack = 1 + _SLACK * anchor_norm[:, None] * norm
    return (along + across + slack >= low[:, None]) & (along - across - slack <= high[:, None])


def _positives(ids, labels, scores, anchor, mining) -> list[tuple[int, int, int]]:
    """(0, id, score) of the best rows with the anchor's label."""
    at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
    at = at[best(scores[at], ids[at], mining.positives)]
    return [(0, i, s) for i, s in zip(ids[at].tolist(), scores[at].tolist())]


def _negatives(ids, labels, scores, anchor, mining) -> list[tuple[int, int, int]]:
    """(place of the positive, id, score) of the best rows in each positive's range."""
    other, found = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"])), []
    for place, positive in enumerate(anchor["positives"]):
        low, high = score_range(positive["score"], mining)
        at = other[(scores[other] >= low) & (scores[other] <= high)]
        at = at[best(scores[at], ids[at], mining.negatives)]
        found += [(place, i, s) for i, s in zip(ids[at].tolist(), scores[at].tolist())]
    return found


def score_range(positive: int, mining: Mining) -> tuple[int, int]:
    """The least and greatest score a negative may have; an empty range below zero."""
    return -(-mining.low * positive // 100), mining.high * positive // 100


def _searcher(pick, directions: np.ndarray, width: int, mining: Mining):
    """The search of one pair of blocks: bounds first, exact scores where they overlap."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            direction = directions[rows["reference"][0].as_py()][None]
            order = np.argsort(np.asarray(rows["angle"]))
            ids, labels, norm, angle = (np.asarray(rows[c])[order] for c in ("vec_id", "label", "norm", "angle"))
            vectors = _integers(rows["embedding"], width, mining.scale)[order]
            wanted = _integers(anchors["embedding"], width, mining.scale)
            anchor_norm, anchor_angle = _polar(wanted, direction)
            low, high = (np.asarray(anchors[c], np.float64) for c in ("low", "high"))
            listed = anchors.drop_columns(["embedding"]).to_pylist()
            by_angle = np.argsort(anchor_angle[:, 0])
            for a in range(0, len(by_angle), _ANCHORS_AT_ONCE):
                group = by_angle[a : a + _ANCHORS_AT_ONCE]
                near = _overlapping(anchor_norm[group], anchor_angle[group, 0], norm, angle, low[group], high[group])
                at = np.flatnonzero(near.any(0))
                scores = _products(wanted[group], vectors[at])
                for i, row in zip(group.tolist(), scores):
                    found += [(listed[i]["vec_id"], *f) for f in pick(ids[at], labels[at], row, listed[i], mining)]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "place", "vec_id", "score"])

    return search


def _reachable(anchors: DataFrame, cells: list, directions: np.ndarray, width: int, scale: int) -> DataFrame:
    """``anchors`` once for each cell whose rows may have a score from ``low`` to ``high``."""
    schema = anchors.withColumn("cell", F.lit(0)).schema
    edges = np.array([[c[k] for k in ("reference", "least_norm", "norm", "least_angle", "angle")] for c in cells], np.float64).reshape(-1, 5)
    reference, least_norm, norm, least_angle, angle = edges.T
    own = directions[reference.astype(int)]

    def deal(batches):
        for batch in batches:
            norms, angles = _polar(_integers(batch["embedding"], width, scale), own)
            # The angle to a row lies between these; either may give a positive or negative cosine.
            near = np.maximum(0, np.maximum(least_angle - angles, angles - angle))
            far = np.where(angles + least_angle >= np.pi, 2 * np.pi - angles - least_angle, np.minimum(angles + angle, np.pi))
            most, least = np.cos(near), np.cos(far)
            slack = 1 + _SLACK * norms[:, None] * norm
            most = norms[:, None] * np.where(most > 0, norm, least_norm) * most + slack
            least = norms[:, None] * np.where(least > 0, least_norm, norm) * least - slack
            low, high = (np.asarray(batch[c], np.float64)[:, None] for c in ("low", "high"))
            row, cell = np.nonzero((most >= low) & (least <= high))
            out = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(reference[cell].astype(np.int32))], [*out.schema.names, "cell"])

    return anchors.mapInArrow(deal, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: str, mining: Mining = Mining()) -> DataFrame:
    """For each anchor (rows of ``vectors`` that meet the SQL condition ``anchors``) and each
    of its positives, the hard negatives: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Rows with a null in any of them, or
    a component that is null or not finite, take no part. Equal scores go by the smaller id. Of
    rows that share an id the smallest counts. A vector shorter than others goes on with zeros.
    An anchor without positives or negatives has no rows."""
    clean = vectors.select("vec_id", "label", "embedding").where("label is not null").where(usable("embedding"))
    clean = saved(one_row_each(clean), "vectors")
    width = clean.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    first = _integers(sample["embedding"], width, mining.scale)
    directions = spread_directions(first, REFERENCES)

    def place(batches):
        for batch in batches:
            norms, angles = _polar(_integers(batch["embedding"], width, mining.scale), directions)
            nearest = angles.argmin(1)
            added = [pa.array(nearest.astype(np.int32)), pa.array(norms), pa.array(angles[np.arange(len(nearest)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, added[0], *added], [*batch.schema.names, "cell", "reference", "norm", "angle"])

    placed_schema = clean.selectExpr("*", "0 as cell", "0 as reference", "0d as norm", "0d as angle").schema
    rows = saved(clean.mapInArrow(place, placed_schema), "placed-vectors")
    least, most = (lambda c: F.min(c).alias(f"least_{c}")), (lambda c: F.max(c).alias(c))
    cells = rows.groupBy("reference").agg(least("norm"), most("norm"), least("angle"), most("angle")).collect()  # one for each reference

    ids, labels = np.asarray(sample["vec_id"]), np.asarray(sample["label"])

    def with_range(asked: DataFrame, pick, range_of) -> DataFrame:
        """``asked`` with the ``low`` and ``high`` that scores must reach to matter, given what
        the sample holds."""
        schema = asked.selectExpr("*", "0d as low", "0d as high").schema

        def add(batches):
            for batch in batches:
                wanted, listed, ranges = _integers(batch["embedding"], width, mining.scale), batch.drop_columns(["embedding"]).to_pylist(), []
                for a in range(0, len(listed), _ANCHORS_AT_ONCE):
                    for anchor, scores in zip(listed[a:], _products(wanted[a : a + _ANCHORS_AT_ONCE], first)):
                        ranges.append(range_of(anchor, pick(ids, labels, scores, anchor, mining)))
                low, high = zip(*ranges) if ranges else ((), ())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low, pa.float64()), pa.array(high, pa.float64())], [*batch.schema.names, "low", "high"])

        return saved(asked.mapInArrow(add, schema), "anchors")

    def positive_range(_, found) -> tuple[float, float]:
        return (found[-1][2] if len(found) == mining.positives else -np.inf), np.inf

    def negative_range(anchor, found) -> tuple[float, float]:
        low, high = np.inf, -np.inf
        for place, positive in enumerate(anchor["positives"]):
            a, b = score_range(positive["score"], mining)
            known = [s for p, _, s in found if p == place]
            low, high = min(low, known[-1] if len(known) == mining.negatives else a), max(high, b)
        return low, high

    def top(asked: DataFrame, pick, most: int) -> DataFrame:
        queries = saved(_reachable(asked, cells, directions, width, mining.scale), "asked")
        found = search_blocks(rows, queries, _searcher(pick, directions, width, mining), "anchor_id long, place long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    asked = clean.where(anchors)
    near = top(with_range(asked, _positives, positive_range), _positives, mining.positives)
    listed = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    asked = saved(asked.join(listed, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    far = top(with_range(asked, _negatives, negative_range), _negatives, mining.negatives)
    places = asked.select(F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("place", "positive"))
    return far.join(places, ["anchor_id", "place"]).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
