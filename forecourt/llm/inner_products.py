"""Whole-number inner products, and searches of stated queries over all vectors in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import staged

#: The most candidates, and the most queries, that one task compares with each other.
LARGEST_BLOCK = 32_768
LONGEST = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id, vector`` and the columns ``others``, each component rounded down after scaling.

    Rows take no part if their id, their vector or one of ``others`` is null, or if a component is null or, once scaled,
    not finite. Of several rows with one id the smallest counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")))
    rows = vectors.where(finite)
    for name in ("vec_id", *others):
        rows = rows.where(F.col(name).isNotNull())
    vector = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = rows.select("vec_id", F.struct(*others, vector.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return staged(rows.select("vec_id", *(f"row.{name}" for name in others), "row.vector"), "vectors")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows, rounded down; all must have one length."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.reshape(len(column), -1))


def exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a`` and ``b``, as Python's numbers where doubles could not hold the inner products of their rows exactly."""
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=1)) for m in (a, b)]
    if longest[0] * longest[1] < 2**53:
        return a, b
    return np.frompyfunc(int, 1, 1)(a), np.frompyfunc(int, 1, 1)(b)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows that :func:`exact` returned; what is beyond ``LONGEST`` either way becomes that."""
    found = a.dot(b.T)
    return (np.clip(found, -LONGEST, LONGEST) if found.dtype == object else found).astype(np.int64)


def on_sphere(rows: np.ndarray) -> tuple[np.ndarray, float]:
    """``rows`` with one component more that gives all the same length, and that length.

    Inner products with a query that has a zero there stay as they are, and the nearest rows have the largest.
    """
    squares = (rows * rows).sum(axis=1)
    most = squares.max(initial=0)
    return np.column_stack([rows, np.sqrt(most - squares)]), float(np.sqrt(most))


def search_in_blocks(candidates: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(candidates, queries)`` for every block of candidates and every part of the queries, stored.

    Vectors are dealt to blocks by a hash of their id, so that copies and classes spread evenly. Only vectors of one length meet.
    """
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    n, asked = candidates.count(), queries.count()
    blocks = max(1, -(-n // LARGEST_BLOCK), min(4 * cores, n // 1024))
    parts = max(1, -(-asked // LARGEST_BLOCK))
    turn = F.xxhash64("vec_id")

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    left = candidates.select("*", F.pmod(turn, F.lit(blocks)).alias("block"), F.explode(numbers(parts)).alias("part"))
    right = queries.select("*", F.explode(numbers(blocks)).alias("block"), F.pmod(turn, F.lit(parts)).alias("part"))
    empty = search(*(pa.table({f.name: pa.array([], f.type) for f in df.limit(0).toArrow().schema}) for df in (candidates, queries)))

    def compare(some: pa.Table, asking: pa.Table) -> pa.Table:
        return search(some, asking) if len(some) and len(asking) else empty

    keys = [F.size("vector").alias("length"), F.col("block"), F.col("part")]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)
    return staged(found, "search")


def first_by_score(found: DataFrame, keys: list[str], other: str, score: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest scores, ties by the smaller ``other``, numbered in ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(other))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
