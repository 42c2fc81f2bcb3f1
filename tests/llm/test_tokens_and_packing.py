import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import packing
from forecourt.llm.packing import best_fit, pack
from forecourt.llm.token_counts import count_tokens, read_cache
from forecourt.llm.tokens import encoder


@pytest.fixture(scope="module")
def plain(tokenizer):
    library = tokenizers.Tokenizer.from_file(tokenizer)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(parts=st.lists(st.sampled_from([*" \n\t\r  ab1.'sé😀|<>", "<|endoftext|>", " the", "'ll"]), max_size=40))
def test_encoding_equals_the_library(parts, tokenizer, plain):
    text = "".join(parts)
    assert np.frombuffer(encoder(tokenizer)([text])[0], dtype="<u4").tolist() == plain(text)


def test_very_long_runs(tokenizer, plain):
    for text in (" " * 1_200_000 + "a", "\n" * 1_200_000, "=" * 1_200_000):
        assert len(encoder(tokenizer)([text])[0]) // 4 == len(plain(text))


def test_counts_equal_the_library_and_are_cached(spark, tokenizer, plain, odd_documents):
    cache = tempfile.mkdtemp() + "/counts"
    wanted = Counter((r.doc_id, len((r.text or "").encode()), len(plain(r.text))) for r in odd_documents.collect())
    assert Counter(map(tuple, count_tokens(odd_documents, tokenizer, cache).collect())) == wanted
    stored = read_cache(spark, cache).count()
    assert stored == len({r.text or "" for r in odd_documents.collect()})
    assert Counter(map(tuple, count_tokens(odd_documents, tokenizer, cache).collect())) == wanted
    assert read_cache(spark, cache).count() == stored


def test_no_documents(tokenizer, no_documents):
    assert count_tokens(no_documents, tokenizer, tempfile.mkdtemp() + "/counts").count() == 0
    assert pack(no_documents, tokenizer).count() == 0


def test_packing_keeps_every_token_once(tokenizer, plain, odd_documents):
    rows = pack(odd_documents.repartition(3), tokenizer, capacity=64).collect()
    ids = {r.doc_id: [*plain(r.text), 2] for r in odd_documents.collect() if r.doc_id is not None}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None and r.doc_id != 5:  # document 5 is given twice
            pieces[r.doc_id].append(r)
            part = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
            assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and own[0].start == 0
        assert sum(r.length for r in own) == len(ids[doc_id]) and all(r.length == 64 for r in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert len(sequences) <= total / 64 + 3


def test_a_sorted_table_packs_as_well_as_a_mixed_one(spark, tokenizer, monkeypatch):
    """Documents of 600 tokens lie apart from those of 400, and several tasks pack them."""
    monkeypatch.setattr(packing, "MERGED", 600)
    rows = spark.range(2000, numPartitions=4).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" the"), F.when(F.col("id") < 1000, 599).otherwise(399)).alias("text"))
    found = pack(rows, tokenizer)
    assert {r.length for r in found.select("length").distinct().collect()} == {600, 400}
    assert found.select("sequence_id").distinct().count() <= 1010


def test_best_fit_fills_bins():
    loads = np.random.default_rng(1).integers(1, 1025, 3000)
    bins = best_fit(loads, 1024)
    assert sorted(i for items in bins for i in items) == list(range(3000))
    assert max(loads[items].sum() for items in bins) <= 1024
    assert len(bins) <= 1.02 * loads.sum() / 1024 + 1
