import numpy as np

from forecourt.llm import quality_rules, toxicity
from forecourt.llm.quality_rules import _statistics, learn_rules
from pyspark.sql import functions as F


def slow_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_statistics_equal_a_plain_count():
    rng = np.random.default_rng(2)
    for _ in range(60):
        text = "".join(rng.choice(["a", "b", "é", " ", "\n", "\n", "\t", "#", "<", " a b "], rng.integers(0, 60)))
        words = text.encode().split()
        lines = text.split("\n")
        repeated_lines = sum(bool(line.strip(" \t\r\v\f")) and line in lines[:i] for i, line in enumerate(lines))
        assert _statistics(text)[:5] == (len(words), sum(len(w.decode()) for w in words), text.count("#") + text.count("<"),
                                         repeated_lines, slow_repeats(words))


def test_rules_find_thresholds_and_leave_good_rows():
    rng = np.random.default_rng(0)
    values = {"chars_per_word": rng.uniform(1, 9, 3000), "symbols_per_word": rng.uniform(0, 1, 3000)}
    bad = (values["symbols_per_word"] > 0.8) | ((values["chars_per_word"] < 3) & (values["symbols_per_word"] > 0.5))
    held = rng.random(3000) < 0.3
    rules = learn_rules(values, bad, held)
    rejected = np.zeros(3000, dtype=bool)
    for rule in rules.rules:
        rejected |= quality_rules._met(list(rule), values, 3000)
    assert (rejected == bad).mean() > 0.98
    assert learn_rules(values, np.zeros(3000, dtype=bool), held).rules == ()


def corpus(spark):
    """Made-up documents: toxic ones hold two made-up insults, poor ones symbols after each word."""
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("aeioustnr"), rng.integers(2, 8))) for _ in range(800)]
    rows, labels = [], []
    for i in range(600):
        text = [str(w) for w in rng.choice(words, 120)]
        toxic, poor = i % 5 == 0, i % 4 == 0
        for at in rng.integers(0, 120, 4) if toxic else ():
            text[at] = str(rng.choice(["grumblefink", "snotwaddle"]))
        rows.append((i, " ".join(w + "##" * poor for w in text)))
        labels.append((i, int(not poor), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    known = labels.where("doc_id < 400")
    model = toxicity.fit(docs, known)
    scored = docs.where("doc_id >= 400").select("doc_id", toxicity.score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored]) > 0.95
    rules = quality_rules.fit(docs, known)
    judged = docs.where("doc_id >= 400").select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in judged.withColumn("kept", rules.keeps()).collect()]) > 0.98


def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    some = spark.createDataFrame([(4, 1, 0), (4, 0, 1), (None, 1, 1), (9, None, None), (15, 0, 1)], none.schema)
    for labels in (none, some):
        for docs in (odd_documents, no_documents):
            model, rules = toxicity.fit(docs, labels), quality_rules.fit(docs, labels)
            rows = docs.select(toxicity.score(model, F.col("text")).alias("score"), quality_rules.text_statistics(F.col("text")).alias("s"))
            found = rows.select("score", "s.*").withColumn("kept", rules.keeps()).collect()
            assert len(found) == docs.count() and all(0 <= r.score <= 1 and r.kept is not None for r in found)
