"""Hard negatives: rows of another class that score nearly as high as an anchor's positives.

Candidates get one component more that gives them all the same length, so they lie on a sphere. A cover tree groups them
by level-wise radii. The angle between an anchor and a node's centre, give or take the angle that the node covers, bounds
the inner products of all its rows from both sides.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import staged
from forecourt.llm.inner_products import exact, first_by_score, matrix, on_sphere, products, search_in_blocks, whole_vectors

SHRINK = 1.3
LEAF_ROWS = 32
MOST_CHILDREN = 64


@dataclass
class CoverTree:
    """Nodes of a cover tree over ``points`` of unit length.

    ``centre[i]`` is the row at the middle of node i and ``angle[i]`` the largest angle to one of its rows. A node has either
    ``children[i]``, whose centres lie further apart than their level's radius, or ``rows[i]``.
    """

    points: np.ndarray
    centre: list[int] = field(default_factory=list)
    angle: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    rows: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        waiting = [(self._add(0, np.arange(len(self.points))), 2.0)]
        while waiting:
            node, radius = waiting.pop()
            rows = self.rows[node]
            if len(rows) <= LEAF_ROWS or not self.angle[node]:
                continue
            radius = min(radius, 2 * np.sin(self.angle[node] / 2)) / SHRINK
            centres, nearest = self._cover(self.centre[node], rows, radius)
            # A level that needs very many centres groups nothing: its rows are compared in one go.
            if len(centres) <= MOST_CHILDREN:
                self.children[node] = [self._add(c, rows[nearest == i]) for i, c in enumerate(centres)]
                self.rows[node] = rows[:0]
                waiting += [(child, radius) for child in self.children[node]]

    def _add(self, centre: int, rows: np.ndarray) -> int:
        apart = np.linalg.norm(self.points[rows] - self.points[centre], axis=1).max()
        self.centre.append(centre)
        self.angle.append(2 * float(np.arcsin(min(1.0, apart / 2))))
        self.children.append([])
        self.rows.append(rows)
        return len(self.centre) - 1

    def _cover(self, centre: int, rows: np.ndarray, radius: float) -> tuple[list[int], np.ndarray]:
        """Centres further apart than ``radius`` that leave no row further away, the node's own first, and each row's nearest."""
        centres, apart, nearest = [], np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64)
        while len(centres) <= MOST_CHILDREN:
            distance = np.linalg.norm(self.points[rows] - self.points[centre], axis=1)
            closer = distance < apart
            apart[closer], nearest[closer] = distance[closer], len(centres)
            centres.append(centre)
            if apart.max() <= radius:
                break
            centre = int(rows[apart.argmax()])
        return centres, nearest


def best_in_windows(tree: CoverTree, low: np.ndarray, high: np.ndarray, windows: list[tuple[int, int]], k: int, scores_of) -> list[list[tuple[int, int]]]:
    """For each window of scores the best ``k`` rows in it as ``(score, -id)``, best first.

    ``low`` and ``high`` bound the scores in each node, ``scores_of(rows)`` gives the exact ones as such pairs. Nodes are
    visited by their highest possible score. A node that no window reaches is skipped, and a window is complete when no
    node left can improve it.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    queue = [(-high[0], 0)]
    while queue:
        most, node = -queue[0][0], heapq.heappop(queue)[1]
        reached = [w for w, (least, _) in enumerate(windows) if most >= least and not (len(found[w]) == k and most < found[w][-1][0])]
        if not reached:
            break
        if all(low[node] > windows[w][1] for w in reached):
            continue
        for child in tree.children[node]:
            heapq.heappush(queue, (-high[child], child))
        if len(tree.rows[node]):
            pairs = scores_of(tree.rows[node])
            for w in reached:
                inside = [p for p in pairs if windows[w][0] <= p[0] <= windows[w][1]]
                if inside:
                    found[w] = heapq.nlargest(k, found[w] + inside)
    return found


def _search(k: int, same_label: bool):
    """A search of anchors with ``windows`` (a list of lowest and highest scores) in blocks of labelled rows."""

    def search(some: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(some):
            ids, labels, rows = some["vec_id"].to_numpy(), some["label"].to_numpy(), matrix(some["vector"])
            points, length = on_sphere(rows)
            tree = CoverTree(points / (length or 1.0))
            anchors, own = matrix(asking["vector"]), asking["label"].to_numpy()
            names, windows = asking["vec_id"].to_numpy(), asking["windows"].to_pylist()
            size = np.sqrt((anchors * anchors).sum(axis=1))[:, None] * length
            middle = np.arccos(np.clip(anchors @ rows[tree.centre].T / np.maximum(size, 1e-300), -1, 1))
            # The last terms cover rounding.
            high = size * np.cos(np.maximum(middle - tree.angle, 0)) + 1e-6 * size + 1e-6
            low = size * np.cos(np.minimum(middle + tree.angle, np.pi)) - 1e-6 * size - 1e-6
            whole, whole_anchors = exact(rows, anchors)
            for a in range(len(anchors)):

                def scores_of(at: np.ndarray) -> list[tuple[int, int]]:
                    at = at[((labels[at] == own[a]) == same_label) & (ids[at] != names[a])]
                    return list(zip(products(whole[at], whole_anchors[a]).tolist(), (-ids[at]).tolist()))

                best = best_in_windows(tree, low[a], high[a], [(w["low"], w["high"]) for w in windows[a]], k, scores_of)
                found += [(names[a], w["positive_id"], w["high"], -i, s) for w, rows_in in zip(windows[a], best) for s, i in rows_in]
        columns = list(zip(*found)) or [()] * 5
        return pa.table({name: pa.array(values, pa.int64()) for name, values in
                         zip(("anchor_id", "positive_id", "positive_score", "vec_id", "score"), columns)})

    return search


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; anchors are the rows for whose ``vec_id`` the condition ``is_anchor`` holds. Components are
    scaled and rounded down, and a row's score is its inner product with the anchor. An anchor's positives are its ``positives`` best other
    rows of the same label. A positive's negatives are the ``negatives`` best rows of other labels that score at least ``percent``
    per cent of the positive and not above it; a positive with a negative score has none. Ties go to the smaller ``vec_id``.
    See :func:`whole_vectors` for the rows that take no part. Only vectors of one length are compared.
    """
    rows = whole_vectors(vectors.select("vec_id", "embedding", F.col("label").cast("bigint").alias("label")), scale, "label")
    anchors = rows.where(is_anchor)
    window = "array<struct<positive_id: bigint, low: bigint, high: bigint>>"
    every = F.expr(f"array(named_struct('positive_id', 0L, 'low', {-2**63 + 1}L, 'high', {2**63 - 1}L))").cast(window)
    found = search_in_blocks(rows, anchors.withColumn("windows", every), _search(positives, True), FOUND)
    best = first_by_score(found, ["anchor_id"], "vec_id", "score", positives)
    # ceil(percent / 100 * score) in whole numbers, without leaving the range of long.
    least = F.expr(f"cast(ceil(cast(score as decimal(20, 0)) * {percent} / 100) as bigint)")
    windows = best.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), least.alias("low"), F.col("score").alias("high"))).cast(window).alias("windows"))
    asking = staged(anchors.join(windows, "vec_id"), "anchors")
    found = search_in_blocks(rows, asking, _search(negatives, False), FOUND)
    return first_by_score(found, ["anchor_id", "positive_id"], "vec_id", "score", negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
