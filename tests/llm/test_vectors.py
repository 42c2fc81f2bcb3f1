import numpy as np

from forecourt.llm import vectors


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    """Made-up groups around random directions, copies, and vectors that have no direction."""
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    heads = rng.normal(size=(150, 32))
    rows = [h + rng.normal(size=32) * rng.choice([0.0, 0.1, 0.3, 0.45]) for h in heads for _ in range(rng.integers(1, 9))]
    rows += [heads[0] * k for k in (1.0, 3.0, 1e-30, 1e30)] * 3 + [heads[1]] * 50
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0] * 31 + [float("inf")], [1.0] * 31 + [None]]
    order = rng.permutation(len(rows)).tolist()
    data = [(i, [float(x) for x in rows[at]], "clash") for i, at in enumerate(order)] + [(10_000 + i, v, "clash") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, node string")
    found = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    assert len(found) == len(data)
    unit = np.array([rows[at] for at in order])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        now = np.where(close, label, len(unit)).min(axis=1)
        if (now == label).all():
            break
        label = now
    assert [found[i].n_links for i in range(len(unit))] == (close.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(unit))] == label.tolist()
    for i in range(len(odd)):
        assert found[10_000 + i][1:] == (0, 10_000 + i, True)


def test_a_pair_midway_between_centres(spark, monkeypatch):
    """Two vectors of cosine 0.9, each a little nearer to another of two orthogonal centres."""
    monkeypatch.setattr(vectors, "centres", lambda *args: np.eye(2))
    half = np.arccos(0.9001) / 2
    pair = [[float(np.cos(np.pi / 4 + turn)), float(np.sin(np.pi / 4 + turn))] for turn in (-half, half)]
    found = vectors.near_duplicates(spark.createDataFrame(list(enumerate(pair)), "vec_id bigint, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0, True), (1, 1, 0, False)]


def test_no_vectors(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")).collect() == [(1, 0, 1, True)]
