import numpy as np
import xxhash

from forecourt.llm import simhash


def slow_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, distance):
    """Smallest index reachable, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_of_odd_rows(odd_documents):
    rows = [r for r in odd_documents.collect() if r.doc_id is not None]
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_documents.where("doc_id is not null")).collect()}
    wanted = [slow_print(r.text) for r in rows]
    label = groups(wanted, 3)
    for r, value, low in zip(rows, wanted, label):
        assert found[r.doc_id].fingerprint & (2**64 - 1) == value
        assert found[r.doc_id].component_id == rows[low].doc_id
    assert simhash.near_duplicates(odd_documents).count() == odd_documents.count()


def test_links_equal_brute_force(spark):
    """Chains of fingerprints that differ in 0 to 5 bits, all bits alike, the sign bit included."""
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(0, 2**64, 40, dtype=np.uint64)]
    for _ in range(300):
        value = values[rng.integers(len(values))]
        for bit in rng.choice(64, rng.integers(0, 6), replace=False):
            value ^= 1 << int(bit)
        values.append(value)
    values = sorted(set(values))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for distance in (0, 2, 3):
        found = {frozenset(r) for r in simhash.linked_fingerprints(frame, distance).collect()}
        assert found == {frozenset((signed[i], signed[j])) for i in range(len(values)) for j in range(i)
                         if (values[i] ^ values[j]).bit_count() <= distance}


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = simhash.keep_one(odd_documents)
    assert kept.columns == odd_documents.columns
    wanted = {r.component_id for r in simhash.near_duplicates(odd_documents).collect()}
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == wanted
    assert simhash.keep_one(no_documents).count() == 0


def test_missing_and_repeated_ids_lose_no_other_text(spark):
    """Made-up documents: four different texts, two without an id and two that share one, and a copy of each."""
    texts = ["red apples grow on old trees", "the night train leaves at nine", "seven ships sailed past the cape", "copper wires carry the current"]
    rows = [(None if i < 2 else 7, text) for i, text in enumerate(texts)] * 2
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
