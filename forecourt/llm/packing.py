"""Best-fit packing of token sequences by residual merging.

Pieces of documents are dealt evenly over partitions, whatever the order of the table, and each partition packs its own best-fit.
Sequences that are nearly full are done. The others become items themselves: they are dealt over fewer partitions and packed again, up
a tree, until one partition is left or no two of them fit together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import staged
from forecourt.llm.tokens import encoder

#: Sequences with at most this share of their room left are done.
NEARLY_FULL = 0.002
#: Sequences that one task packs again at a time, at most about.
MERGED = 40_000

PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("offset", pa.int64())])
BINS = "load bigint, pieces array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint, offset: bigint>>"


def best_fit(loads: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: the largest first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has room r
    for item in np.argsort(-loads, kind="stable").tolist():
        load = int(loads[item])
        fitting = open_rooms >> load
        if fitting:
            room = load + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - load].append(at)
        open_rooms |= 1 << (room - load)
    return bins


def _packed(loads: np.ndarray, pieces: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Pack items, each with its pieces, into bins; offsets follow from the order in the bin."""
    bins = best_fit(loads, capacity)
    order = np.array([item for items in bins for item in items], dtype=np.int64)
    ends = np.cumsum([len(items) for items in bins])
    moved = pieces.take(pa.array(order))
    per_item = np.concatenate([[0], np.cumsum(moved.value_lengths().to_numpy(zero_copy_only=False))])
    flat = moved.flatten()
    length = flat.field("length").to_numpy()
    before = np.concatenate([[0], np.cumsum(length)])
    starts = np.concatenate([[0], per_item[ends]]).astype(np.int64)
    offset = before[:-1] - np.repeat(before[starts[:-1]], np.diff(starts))
    columns = [pa.array(offset) if f.name == "offset" else flat.field(f.name) for f in PIECE]
    lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.StructArray.from_arrays(columns, fields=list(PIECE)))
    return pa.record_batch([pa.array(np.diff(before[starts])), lists], names=["load", "pieces"])


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its ids and ``end_id``; null text is empty. Only a document longer than ``capacity`` is cut, into
    full pieces after a first one that takes the remainder. Returns ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``: the piece's number from 0, its first id's place in the document, its
    number of ids, their CRC-32 as little-endian 32-bit numbers, and where it lies. Repeated rows are documents of their
own. Of sequences with equal room any may take a piece.
    """

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode([t or "" for t in part["text"].to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        found.append((doc_id is None, doc_id or 0, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
                if not found:
                    continue
                missing, doc_id, piece, start, length, crc = np.array(found, dtype=np.int64).T
                columns = [pa.array(doc_id, mask=missing.astype(bool)), pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array(crc), pa.array(np.zeros_like(start))]
                each = pa.ListArray.from_arrays(pa.array(np.arange(len(length) + 1, dtype=np.int32)),
                                                pa.StructArray.from_arrays(columns, fields=list(PIECE)))
                yield pa.record_batch([pa.array(length), each], names=["load", "pieces"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            bins = pa.Table.from_batches(rows).combine_chunks()
            pieces = bins["pieces"].combine_chunks()
            pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
            flat = pa.StructArray.from_arrays([pieces.flatten().field(f.name) for f in PIECE], fields=list(PIECE))
            offsets = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy(zero_copy_only=False))])
            yield _packed(bins["load"].to_numpy(), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat), capacity)

    full = F.col("load") >= capacity * (1 - NEARLY_FULL)
    packed = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(from_texts, BINS), "pieces")
    done, rest = packed.where(full), packed.where(~full)
    count = rest.count()
    while count > 1:
        tasks = -(-count // MERGED)
        packed = staged(rest.repartition(tasks).mapInArrow(again, BINS), "sequences")
        done, rest = done.union(packed.where(full)), packed.where(~full)
        before, count = count, rest.count()
        if tasks == 1 or count == before:
            break
    # The tables are stored, so that the numbers are the same whenever a part is read again.
    numbered = done.union(rest).select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    sequences = numbered.select("sequence_id", F.explode("pieces").alias("p"))
    return sequences.select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")
