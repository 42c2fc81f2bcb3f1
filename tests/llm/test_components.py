import numpy as np

from forecourt.llm.common import components


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(5)
    order = [int(v) for v in rng.permutation(200)]
    links = list(zip(order, order[1:]))[:120] + [(500, i) for i in range(501, 560)] + [(7000, 7000), (None, 3), (900, 901), (901, 900)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    label = {v: v for pair in links for v in pair if None not in pair}
    for _ in range(250):
        for a, b in links:
            if a is not None and b is not None:
                label[a] = label[b] = min(label[a], label[b])
    label.pop(7000)
    assert found == label


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
