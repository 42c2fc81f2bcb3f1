"""Near-duplicates by SimHash fingerprints, found with multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their halves. So every half, and every half with one bit changed, is looked up in a table of
halves; what is found is checked on the complete distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import components, staged

SEED = 42
HALF = 32
MAX_DISTANCE = 3


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    # Hash by hash into a bounded buffer, so that a very long text needs no more memory than itself.
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, shingles, 65_536):
        part = np.fromiter((digest(b" ".join(words[at:at + shingle_words]), SEED)
                            for at in range(start, min(start + 65_536, shingles))), dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of the whole text, as a bigint.

    Words are lower-cased in A-Z. A bit is set if it is set in more than half of the XXH64 values of
    all word shingles, repeats included. A text with fewer words is one shingle; null, empty and
    blank texts have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return prints(text)


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of different values of ``prints.fingerprint`` at most ``max_distance`` bits apart.

    ``max_distance`` may be 0 to 3. A pair can come twice.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    halves = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), F.shiftrightunsigned("fingerprint", side * HALF).bitwiseAND(2**HALF - 1).alias("half"))
        for side in (0, 1)))).alias("h")).select("fingerprint", "h.*")
    # Of two halves that differ in one bit, the one without the bit finds the other.
    ball = F.filter(F.transform(F.sequence(F.lit(-1), F.lit(HALF - 1)), lambda bit: F.when(
        bit < 0, F.col("half")).otherwise(F.col("half").bitwiseOR(F.expr("1L").cast("bigint") * F.pow(F.lit(2.0), bit).cast("bigint")))),
        lambda key: key.isNotNull())
    probes = halves.select(F.col("fingerprint").alias("a"), "side", F.explode(F.array_distinct(ball)).alias("half"))
    found = probes.join(halves.withColumnRenamed("fingerprint", "b"), ["side", "half"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    return found.select("a", "b")


def _components(prints: DataFrame, max_distance: int) -> DataFrame:
    """``prints``, one row per fingerprint, with ``component``, the smallest fingerprint that links reach."""
    prints = staged(prints, "fingerprints")
    groups = components(linked_fingerprints(prints, max_distance)).withColumnRenamed("id", "fingerprint")
    return prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(documents: DataFrame, max_distance: int = MAX_DISTANCE, shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included; null
    ids count only if there is no other. Documents with equal fingerprints are linked through
    their fingerprint, so that copies make no pairs. Repeated rows are returned as often as given.
    """
    prints = staged(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    reached = _components(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), max_distance)
    lowest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = staged(reached.join(lowest, "component").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(documents: DataFrame, max_distance: int = MAX_DISTANCE, shingle_words: int = 3) -> DataFrame:
    """``documents`` without near-duplicates: of each group, the document with the smallest id stays.

    Groups are told apart by their fingerprints, so documents without an id or with a repeated one are lost only to
    near-duplicates. A document without an id stays if its group has no other; of rows that share the id, one stays.
    The rows are stored with a number each and shuffled once, to meet the numbers that stay; these grow
    with the documents, so they are never broadcast.
    """
    rows = staged(documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.monotonically_increasing_id().alias("number"),
                                   fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "numbered")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("lacks_id"), F.col("row.doc_id").alias("doc_id"), "number"))
    reached = _components(rows.groupBy("fingerprint").agg(first.alias("first")), max_distance)
    keep = staged(reached.groupBy("component").agg(F.min("first").alias("first")).select("first.number"), "kept")
    return rows.join(keep.hint("merge"), "number", "left_semi").select("row.*")
