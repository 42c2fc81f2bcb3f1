import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import mixing_lm


def test_word_probabilities_sum_to_less_than_one():
    """What can follow a word's start is told apart bit by bit, so that all short words together stay below one."""
    words = [b"ab", b"abc", b"b", b""]
    model = mixing_lm.ContextMixer.empty()
    model.fill(words, np.zeros(4, dtype=int), np.array([50, 20, 20, 10]))
    model.learn(words * 50, np.zeros(200, dtype=int))
    every = [b"", *(bytes([a]) for a in range(256) if a not in b" \n"), *(bytes([a, b]) for a in b"abc" for b in range(256) if b not in b" \n")]
    total = (10 ** model.log10(every, np.zeros(len(every), dtype=int))).sum()
    assert 0.5 < total <= 1


def test_scores_of_held_out_texts(spark, monkeypatch):
    """Made-up texts in two made-up languages; few words are sent, so that most are joined."""
    monkeypatch.setattr(mixing_lm, "FREQUENT", 30)
    rng = np.random.default_rng(4)
    tongues = [["".join(rng.choice(list(letters), rng.integers(2, 6))) for _ in range(150)] for letters in ("abcdefg", "uvwxyzo")]
    rows = [(i, " ".join(tongues[i % 2][int(w) % 150] for w in rng.geometric(0.02, 80))) for i in range(300)]
    rows += [(300, None), (301, ""), (None, "ABC unseenword"), (3, rows[3][1])]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    learn = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False))
    found = mixing_lm.score_documents(frame.repartition(3), learn).collect()
    assert len(found) == len(rows)
    tokens = {i: (text or "").lower().split() + [""] for i, text in rows}
    counts = Counter(w for i, text in rows if i is not None and i % 5 != 1 for w in (text or "").lower().split() + [""])
    n = sum(counts.values())
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in own))
    held = [r for r in found if r.doc_id is not None and r.doc_id % 5 == 1 and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_groups_come_from_all_texts(spark):
    """One made-up text of other letters forms a group, although its id comes last of many in the order of hashes."""
    last = spark.range(2500).orderBy(F.xxhash64("id").desc()).first().id
    text = F.when(F.col("id") == last, "zzzz yyyy").otherwise("aaaa bbbb")
    groups = mixing_lm.form_groups(spark.range(2500).select(F.col("id").alias("doc_id"), text.alias("text")), F.lit(True))
    assert (groups @ mixing_lm._letters(b"zzzz yyyy")).max() > 0.99


def test_weights_come_from_all_words(spark):
    """Spark sums over all made-up words what one process sums over them."""
    rng = np.random.default_rng(1)
    words = sorted({bytes(rng.choice(list(b"abcdefg"), rng.integers(1, 7)).astype(np.uint8)) for _ in range(3000)})
    group, often = np.arange(len(words)) % 3, rng.integers(1, 60, len(words))
    frame = spark.createDataFrame(list(zip(words, group.tolist(), often.tolist())), "word binary, group int, c bigint")
    found = mixing_lm.fit(frame.repartition(3))
    alone = mixing_lm.ContextMixer.empty()
    alone.fill(words, group, often)
    alone.tune(lambda method: getattr(alone, method)([(words, group, often)]))
    assert np.allclose(found.weights, alone.weights, atol=1e-6)
    assert np.allclose(found.refined, alone.refined, atol=0.01)


def test_no_documents(no_documents):
    assert mixing_lm.score_documents(no_documents, F.lit(True)).count() == 0
