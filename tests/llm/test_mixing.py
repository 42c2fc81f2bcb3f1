from collections import defaultdict

import pytest

from forecourt.llm import mixing


def test_targets_fill_up_to_the_cap(spark):
    sources = spark.createDataFrame([("a", 1000, 1.0), ("b", 10, 2.0), ("c", 500, 3.0), (None, 0, 1.0), ("d", 90, None)],
                                    "source string, source_size bigint, weight double")
    targets = {r.source: r.target for r in mixing.water_fill(sources, 1600.0).collect()}
    # b is capped at 30; the rest is shared 1 to 3, which caps nothing else.
    assert targets == pytest.approx({"a": 392.5, "b": 30.0, "c": 1177.5, None: 0.0, "d": 0.0})


def documents(spark):
    rows = [(i, "w " * (i % 17), None if i % 7 == 0 else "abcd"[i * i % 4], "x") for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, place string")


def test_taken_words_meet_the_targets_and_reruns_agree(spark):
    docs = documents(spark)
    rows = mixing.mix_sizes(docs, seed=4).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 17 for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert sorted(rows) == sorted(mixing.mix_sizes(docs.repartition(7), seed=4).collect())
    mixed = mixing.mix(docs, seed=4)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_odd_rows_and_no_rows(odd_documents, no_documents):
    assert mixing.mix_sizes(odd_documents).count() == odd_documents.count()
    assert mixing.mix(odd_documents).columns == odd_documents.columns
    mixing.mix(odd_documents).collect()
    assert mixing.mix_sizes(no_documents).count() == 0
    assert mixing.mix(no_documents).count() == 0
