"""Near-duplicate vectors: spherical k-means cells, compared in blocks.

Each vector lies in the cell of its nearest centre and visits those that are nearly as near, so that of two
close vectors on either side of a border at least one visits the other's cell. A cell's own vectors are compared with all that are
in it, as products of blocks of bounded size, however many vectors a cell holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import components, staged

BLOCK_ROWS = 2048


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a column as rows."""
    return np.concatenate([np.asarray(c.flatten()) for c in getattr(column, "chunks", [column])]).reshape(len(column), -1)


def _packed(rows: np.ndarray) -> pa.BinaryArray:
    """Each row of an array as bytes, which Spark copies whole, where it would copy a list number by number."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.nbytes // max(len(rows), 1))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _unpacked(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of unit length, in double precision."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centres of ``cells`` groups of the unit vectors ``sample``."""
    found = sample[np.random.default_rng(0).permutation(len(sample))[:cells]]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that links reach from each of ``n`` rows."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        now = label.copy()
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        now = now[now]
        if (now == label).all():
            return label
        label = now


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, not empty, not zero, all components finite."""
    return F.coalesce((F.size(embedding) > 0) & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, sample: int = 20_000) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors of one length are linked if their cosine is at least ``threshold``. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks that one. Vectors that
    are not ``usable`` link with nothing. Equal vectors are compared once and count as often as given.

    No link is missed. Let x be at home at the centre g and y at h. Then x (g - h) and y (h - g) are not negative, and their sum (x - y) (g - h)
    is at most |x - y| |g - h|. So one of them is at most half of that, and its vector visits the other's cell. The centres come from at
    most ``sample`` vectors, and their number is a quarter of the square root of the number of different
    vectors, at most a tenth of the sample.
    """
    node = F.xxhash64("embedding")
    rows = vectors.select("vec_id", "embedding", usable(F.col("embedding")).alias("usable"))
    unique = staged(rows.where("usable").groupBy(node.alias("node"), "embedding")
                    .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    dimensions = [r[0] for r in unique.groupBy(F.size("embedding")).count().collect()]
    found = None
    for size in dimensions:
        part = unique.where(F.size("embedding") == size)
        links = _links(part, threshold, sample)
        found = links if found is None else found.union(links)
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if found is None:
        return alone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    groups = components(found.where("b is not null").select("a", "b")).withColumnRenamed("id", "node")
    reached = (unique.select("node", "first", "copies").join(groups, "node", "left")
               .join(found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    lowest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = staged(reached.join(lowest, "component").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "vectors")
    linked = rows.where("usable").select("vec_id", node.alias("node")).join(owners, "node").select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(unique: DataFrame, threshold: float, sample: int) -> DataFrame:
    """Rows ``(a, null, n)``, parts of the number of links of a, and links ``(a, b, 0)`` that connect what is linked."""
    count = unique.count()
    taken = unique.orderBy("node").limit(sample).select("embedding").toArrow()
    grid = centres(_unit(_matrix(taken["embedding"])), max(1, min(int(count**0.5 / 4), len(taken) // 10)))

    # How much nearer a vector may be to its own centre than to another and still visit that; a little more covers rounding.
    reach = np.sqrt(max(2 - 2 * threshold, 0) * np.maximum(2 - 2 * grid @ grid.T, 0)) / 2 + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                vectors = _matrix(part["embedding"])
                near = _unit(vectors) @ grid.T
                home = near.argmax(axis=1)
                visited = near >= near.max(axis=1, keepdims=True) - reach[home]
                row, cell = np.nonzero(visited)
                ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell.astype(np.int32)))
                yield pa.record_batch([part["node"], part["copies"], _packed(vectors), pa.array(home.astype(np.int32)), visits, _packed(np.packbits(visited, axis=1))],
                                      names=["node", "copies", "vector", "home", "visits", "visited"])

    dtype = np.float32 if dict(unique.dtypes)["embedding"] == "array<float>" else np.float64
    unique = unique.withColumn("embedding", F.col("embedding").cast(f"array<{'float' if dtype == np.float32 else 'double'}>"))
    placed = staged(unique.select("node", "copies", "embedding").mapInArrow(
        place, "node bigint, copies bigint, vector binary, home int, visits array<int>, visited binary"), "cells")
    inside = placed.select("node", "copies", "vector", "home", "visited", F.explode("visits").alias("cell"))
    # One row per cell, at most a tenth of the sample.
    sizes = {r.cell: (-(-r.own // BLOCK_ROWS), -(-r.all // BLOCK_ROWS)) for r in inside.groupBy("cell").agg(
        F.count_if(F.col("home") == F.col("cell")).alias("own"), F.count("*").alias("all")).collect() if r.own}
    blocks = F.create_map(*(F.lit(x) for cell, (own, every) in sizes.items() for x in (cell, own * 2**20 + every)))
    inside = inside.withColumn("blocks", F.element_at(blocks, F.col("cell"))).where("blocks is not null")
    own, every = F.expr("int(blocks div 1048576)"), F.expr("int(blocks % 1048576)")
    left = inside.where("home = cell").select("*", F.lit(True).alias("is_left"), F.pmod("node", own).cast("int").alias("i"),
                                              F.explode(F.sequence(F.lit(0), every - 1)).alias("j"))
    right = inside.withColumn("visited", F.lit(None).cast("binary")).select("*", F.lit(False).alias("is_left"), F.explode(F.sequence(F.lit(0), own - 1)).alias("i"),
                          F.pmod("node", every).cast("int").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        flags = table["is_left"].to_numpy()
        sides = [table.filter(pa.array(flags)), table.filter(pa.array(~flags))]
        a, b, n = [], [], []
        if len(sides[0]) and len(sides[1]):
            node = [t["node"].to_numpy() for t in sides]
            copies = [t["copies"].to_numpy() for t in sides]
            home = [t["home"].to_numpy() for t in sides]
            x, y = np.nonzero(_unit(_unpacked(sides[0]["vector"], dtype)) @ _unit(_unpacked(sides[1]["vector"], dtype)).T >= threshold)
            other = node[0][x] != node[1][y]
            x, y = x[other], y[other]
            # Both cells may see a pair that a border divides; the one with the smaller number counts it.
            cell = home[0][0] if len(home[0]) else 0
            visitor = home[1][y] != cell
            visited = np.unpackbits(_unpacked(sides[0]["visited"], np.uint8), axis=1).astype(bool)
            once = ~visitor | (cell < home[1][y]) | ~visited[x, home[1][y]]
            x, y, visitor = x[once], y[once], visitor[once]
            counts = [np.bincount(x, copies[1][y], len(node[0])), np.bincount(y[visitor], copies[0][x[visitor]], len(node[1]))]
            for names, number in zip(node, counts):
                a.append(names[number > 0])
                b.append(np.zeros((number > 0).sum(), dtype=np.int64))
                n.append(number[number > 0].astype(np.int64))
            names, at = np.unique(np.concatenate(node), return_inverse=True)
            label = _labels(at[x], at[len(node[0]) + y], len(names))
            tied = label != np.arange(len(names))
            a.append(names[tied])
            b.append(names[label[tied]])
            n.append(np.zeros(tied.sum(), dtype=np.int64))
        a, b, n = (np.concatenate(part) if part else np.zeros(0, dtype=np.int64) for part in (a, b, n))
        return pa.table({"a": pa.array(a), "b": pa.array(b, mask=n > 0), "n": pa.array(n)})

    return staged(left.unionByName(right).groupBy("cell", "i", "j").applyInArrow(compare, "a bigint, b bigint, n bigint"), "links")
