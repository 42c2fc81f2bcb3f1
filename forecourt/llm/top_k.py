"""Exact search for the largest inner products, with tables of distances to pivots.

With one more component all candidates have the same length, and a larger inner product means a smaller distance. By the
triangle inequality a candidate is at least as far from a query as their distances to any pivot differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.inner_products import exact, first_by_score, matrix, on_sphere, products, search_in_blocks, whole_vectors

STEP = 256


def pivot_rows(points: np.ndarray, number: int) -> np.ndarray:
    """Rows of ``points`` that lie far apart: each is the farthest from those before."""
    chosen = [0]
    apart = np.full(len(points), np.inf)
    while len(chosen) < min(number, len(points)):
        apart = np.minimum(apart, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return np.array(chosen)


def distances(squares: np.ndarray, others: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """Distances from squared lengths and inner products."""
    return np.sqrt(np.maximum(squares + others - 2 * inner, 0))


def nearest(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, pivots: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and the ids and scores of its ``k`` best rows, ties by the smaller id.

    The rows are evaluated in the order of their lower bounds. The search for a query ends when the bound shows that no
    row left can reach the score of its ``k``-th best.
    """
    points, length = on_sphere(rows)
    far = points[pivot_rows(points, pivots)]
    table = distances(length**2, length**2, points @ far.T)
    asked = np.column_stack([queries, np.zeros(len(queries))])
    sizes = (queries * queries).sum(axis=1)
    to_pivots = distances(sizes[:, None], length**2, asked @ far.T)
    whole, whole_queries = exact(rows, queries)
    found = []
    for q in range(len(queries)):
        bound = np.abs(table - to_pivots[q]).max(axis=1)
        order = np.argsort(bound)
        # The largest score that the bound allows; the last term covers rounding.
        reach = (sizes[q] + length**2 - bound[order] ** 2) / 2 + 1e-6 * (sizes[q] + length**2)
        best, score = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for start in range(0, len(order), STEP):
            if len(best) == k and reach[start] < score[-1]:
                break
            at = order[start:start + STEP]
            at = at[ids[at] != query_ids[q]]
            best, score = np.concatenate([best, ids[at]]), np.concatenate([score, products(whole[at], whole_queries[q])])
            first = np.lexsort((best, -score))[:k]
            best, score = best[first], score[first]
        found.append((q, best, score))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 32) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query: ``query_id, rank, vec_id, score``.

    Queries are the rows of ``vectors`` (``vec_id, embedding``) for which ``is_query`` holds. All other rows are candidates,
    except those under the query's own id. Components are scaled and rounded down, so that scores are whole numbers. Ties
    go to the smaller ``vec_id``; equal vectors under different ids all count. A query with fewer than ``k``
    candidates gets them all. See :func:`whole_vectors` for the rows that take no part. Only vectors of one length are compared.
    """
    rows = whole_vectors(vectors.select("vec_id", "embedding"), scale)

    def search(some: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(some):
            query_ids = asking["vec_id"].to_numpy()
            found = nearest(some["vec_id"].to_numpy(), matrix(some["vector"]), query_ids, matrix(asking["vector"]), k, pivots)
        return pa.table({
            "query_id": pa.array([query_ids[q] for q, best, _ in found for _ in best], pa.int64()),
            "vec_id": pa.array([i for _, best, _ in found for i in best], pa.int64()),
            "score": pa.array([s for _, _, score in found for s in score], pa.int64())})

    found = search_in_blocks(rows, rows.where(is_query), search, "query_id bigint, vec_id bigint, score bigint")
    return first_by_score(found, ["query_id"], "vec_id", "score", k).select("query_id", "rank", "vec_id", "score")
