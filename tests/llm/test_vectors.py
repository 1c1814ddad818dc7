"""Hard negatives and nearest neighbours against brute force, on invented vectors."""

import math

import numpy as np
import pytest

from eventflow.llm import hard_negatives, learned_partitions, vector_blocks

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<double>, label int, cell string"


@pytest.fixture(scope="module")
def rows():
    """Clusters, copies, ties, repeated ids, vectors of other lengths, and unusable ones."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.6).round(2).tolist(), int(draw.integers(4))) for i in range(400)]
    rows += [(i, rows[7][1], i % 3) for i in range(400, 520)]
    rows += [(520, [1.0], 1), (521, [], 1), (522, [0.0] * 8, 2), (523, [-1e3] * 8, 2)]
    rows += [(530, None, 1), (531, [1.0, None], 1), (532, [NAN] * 8, 2), (533, [INF] + [0.0] * 7, 2), (534, rows[3][1], None), (None, rows[4][1], 2)]
    rows += [rows[10], (20, rows[21][1], rows[21][2])]
    return [(*r, "mine") for r in rows]


def usable(rows, labelled):
    found = {}
    for i, vector, label, _ in rows:
        if i is None or vector is None or labelled and label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        key = (label, vector) if labelled else (vector,)
        found[i] = min(found.get(i, key), key)
    return found


def filled(vector):
    return vector + [0.0] * (8 - len(vector))


@pytest.mark.parametrize("blocks", [(1 << 14, 1 << 11), (50, 7)])
def test_hard_negatives(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr(vector_blocks, "ROWS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(vector_blocks, "QUERIES_PER_BLOCK", blocks[1])
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 90)
    known = {i: (label, [math.floor(256 * x) for x in filled(v)]) for i, (label, v) in usable(rows, True).items()}
    expected = []
    for a, (label, vector) in known.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in known.items() if i != a)
        for p, i in [s for s in scores if known[s[1]][0] == label][:5]:
            hard = [(n, j) for n, j in scores if known[j][0] != label and -50 * p <= -100 * n <= -95 * p][:3]
            expected += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(hard, 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, "vec_id % 10 = 0")
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_scores_beyond_doubles():
    big = np.array([[2.0**30, 1.0], [3.0, 2.0**28]])
    assert hard_negatives._products(big, big).tolist() == [[2**60 + 1, 3 * 2**30 + 2**28], [3 * 2**30 + 2**28, 9 + 2**56]]
    with pytest.raises(OverflowError):
        hard_negatives._products(big * 2**8, big)


def test_bounds_hold():
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=(30, 3)) * 100, np.r_[draw.normal(size=(200, 3)) * 100, np.zeros((1, 3))]
    scores, direction = a @ b.T, hard_negatives.spread_directions(b, 1)
    (an, aa), (bn, ba) = hard_negatives._polar(a, direction), hard_negatives._polar(b, direction)
    for low, high in [(9000, 15000), (-40000, -20000)]:
        near = hard_negatives._overlapping(an, aa[:, 0], bn, ba[:, 0], np.full(30, low), np.full(30, high))
        assert near[(scores >= low) & (scores <= high)].all()
        assert near.mean() < 0.9


@pytest.mark.parametrize("parts, blocks", [(32, 1 << 14), (8, 40)])
def test_nearest_neighbours(spark, rows, monkeypatch, parts, blocks):
    monkeypatch.setattr(vector_blocks, "ROWS_PER_BLOCK", blocks)
    known = {i: np.array(filled(v)) for i, (v,) in usable(rows, False).items() if any(v)}
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    index = learned_partitions.build_index(vectors, parts=parts)
    assert index.sizes.sum() == len(known)
    found = {}
    for r in learned_partitions.nearest_neighbours(index, vectors.where("vec_id % 5 = 0")).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(np.linalg.norm(known[r.query_id] - known[r.vec_id]), rel=1e-12, abs=0)
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert {*found} == {i for i in known if i % 5 == 0}
    hits = 0
    for i, near in found.items():
        assert near == sorted(near) and len(near) == 10
        distance = sorted((np.sqrt(((v - known[i]) ** 2).sum()), j) for j, v in known.items() if j != i)
        hits += len({j for _, j in near} & {j for _, j in distance[:10]})
    assert hits >= 9 * len(found)


def test_parts_are_equal_and_follow_the_graph():
    draw = np.random.default_rng(3)
    points = np.repeat(draw.normal(size=(4, 6)) * 20, 64, axis=0) + draw.normal(size=(256, 6))
    near = learned_partitions.neighbour_graph(points)
    part = learned_partitions.cut_graph(near, 4)
    assert np.bincount(part).tolist() == [64] * 4
    assert (part[near] == part[:, None]).mean() > 0.95


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_vectors(spark, count):
    vectors = spark.createDataFrame([(i, [1.0, float(i)], 0) for i in range(count)], "vec_id long, embedding array<float>, label int")
    index = learned_partitions.build_index(vectors)
    found = learned_partitions.nearest_neighbours(index, vectors).collect()
    assert sorted(map(tuple, found)) == ([(0, 1, 1, 1.0), (1, 1, 0, 1.0)] if count == 2 else [])
    assert hard_negatives.mine_hard_negatives(vectors, "true").count() == 0
