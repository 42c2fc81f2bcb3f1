"""Top-k search and hard negatives against plain loops, on vectors made up for the tests."""

import pytest
from pyspark.sql import functions as F

from forecourt.llm.hard_negatives import hard_negatives
from forecourt.llm.top_k import top_k

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Two dense families, copies, a zero vector, other lengths, huge values, and rows that take no part."""
    import numpy as np
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(2, 6))
    points = [(rng.normal(size=6) if i % 3 else middles[i % 2] + 0.05 * rng.normal(size=6)).round(3).tolist() for i in range(240)]
    points[7], points[20] = [0.0] * 6, points[40]
    points[60:70] = [points[60]] * 10
    rows = [(i, p, i % 4, "clash", -1) for i, p in enumerate(points)]
    rows += [(300, [1.0, 2.0], 1, None, None), (310, [2.0, 1.0], 1, None, None), (320, [], 1, None, None), (330, [1.0, 1.5], 2, None, None),
             (340, None, 1, None, None), (350, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, None, None), (360, [NAN] * 6, 1, None, None),
             (370, [INF] * 6, 1, None, None), (None, points[3], 1, None, None), (380, points[3], None, None, None),
             (390, [3e37] * 7, 1, None, None), (400, [3e37] * 7, 1, None, None), (410, [-3e37] * 7, 1, None, None)]
    return spark.createDataFrame(rows + rows[:5], "vec_id bigint, embedding array<float>, label int, rank string, score int")


def whole(vectors, *others):
    found = {}
    for r in vectors.distinct().collect():
        if r.vec_id is None or r.embedding is None or any(r[o] is None for o in others):
            continue
        if all(x is not None and abs(x) < INF for x in r.embedding):
            found[r.vec_id] = ([int(256 * x // 1) for x in r.embedding], r.label)
    return found


def score(a, b):
    return min(max(sum(x * y for x, y in zip(a, b)), 1 - 2**63), 2**63 - 1)


def ranked(rows, query, k, allowed):
    others = [(-score(v, rows[query][0]), i) for i, (v, _) in rows.items() if i != query and len(v) == len(rows[query][0]) and allowed(i)]
    return [(i, -s) for s, i in sorted(others)[:k]]


@pytest.mark.parametrize("pivots", [1, 32])
def test_top_k(vectors, pivots):
    rows = whole(vectors)
    expected = [(q, n + 1, *pair) for q in rows if q % 10 == 0 for n, pair in enumerate(ranked(rows, q, 5, lambda i: True))]
    assert sorted(map(tuple, top_k(vectors, F.col("vec_id") % 10 == 0, pivots=pivots).collect())) == sorted(expected)


def test_hard_negatives(vectors):
    rows = whole(vectors, "label")
    expected = []
    for anchor in (i for i in rows if i % 10 == 0):
        same = lambda i: rows[i][1] == rows[anchor][1]
        for positive, high in ranked(rows, anchor, 5, same):
            near = ranked(rows, anchor, len(rows), lambda i: not same(i))
            near = [(i, s) for i, s in near if 80 * high <= 100 * s <= 100 * high][:5]
            expected += [(anchor, positive, n + 1, i, high, s) for n, (i, s) in enumerate(near)]
    assert len(expected) > 100
    assert sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)


def test_no_vectors(vectors):
    for none in (vectors.limit(0), vectors.where("vec_id = 340")):
        assert top_k(none, F.col("vec_id") >= 0).collect() == []
        assert hard_negatives(none, F.col("vec_id") >= 0).collect() == []
