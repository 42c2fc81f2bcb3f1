"""Text scores from a language model that mixes bit predictions.

The model spells each word bit by bit. Several predictors look at contexts of different length, hashed
into tables of counts that all training text fills. A gate, chosen by how much the longer contexts have
seen, picks the weights that combine them in the logistic domain; a last table refines the result.
Groups, counts, weights and refinement all come from the whole training text: tasks sum over its words, and what they sum has a fixed size.

Texts of alike letters, mostly one language, form a group, and predictors may look at the group too. Within a group a
word costs the same wherever it stands, so each different word is spelled once, and a text's
score is the sum over its words. The most frequent words are sent to the texts; the others meet
them in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import staged

#: What each predictor sees: bytes before the current one, 64 for the whole word so far, and whether the text's group.
CONTEXTS = ((2, True), (3, True), (4, True), (64, False), (64, True))
SLOTS = 2**20
GROUPS = 8
#: Times that the texts are dealt to their nearest group anew, at most.
GROUPING_ROUNDS = 10
#: Longer words are spelled in pieces of this many bytes.
PIECE = 64
#: Distinct words that are sent to every task with their scores, at most.
FREQUENT = 200_000
#: Weights of the predictors in every gate before they are fitted.
START_WEIGHTS = (0.33, 0.33, 0.25, 0.15, 0.1)
#: Newton steps that the weights take, each over all training words. More than one changed little.
WEIGHT_STEPS = 1
GATES = 16
STEPS = 24
#: Parts of each step in which mixed predictions are counted for the refinement.
FINE = 32
_CHUNK = 2**16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of each word's pieces, their lengths, and the word each belongs to.

    A word ends in a space, and the empty word, which ends a text, is a line feed. Neither occurs in words.
    """
    pieces, owner = [], []
    for at, word in enumerate(words):
        text = word + b" " if word else b"\n"
        for start in range(0, len(text), PIECE):
            pieces.append(text[start:start + PIECE])
            owner.append(at)
    length = np.array([len(p) for p in pieces], dtype=np.int64)
    order = np.argsort(-length, kind="stable")
    width = int(length.max(initial=0))
    grid = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in order), dtype=np.uint8).reshape(len(pieces), width)
    return grid, length[order], np.array(owner, dtype=np.int64)[order]


def _bits(grid: np.ndarray, length: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bit after bit: the number of pieces that are long enough (the first ones), table slots by predictor, and the bit."""
    whole = np.full(len(grid), 7, dtype=np.uint64)
    for at in range(grid.shape[1]):
        n = int(np.searchsorted(-length, -at, side="left"))
        contexts = []
        for k, (order, grouped) in enumerate(CONTEXTS):
            if order >= PIECE:
                context = whole[:n] + np.uint64(at)
            else:
                context = np.full(n, k + 1, dtype=np.uint64)
                for back in range(1, order + 1):
                    byte = grid[:n, at - back].astype(np.uint64) if at >= back else np.uint64(0)
                    context = context * np.uint64(257) + byte
            if grouped:
                context = context * np.uint64(GROUPS + 1) + group[:n].astype(np.uint64)
            contexts.append((context * _MIX) ^ np.uint64(k))
        contexts = np.array(contexts)
        node = np.ones(n, dtype=np.uint64)
        for shift in range(7, -1, -1):
            bit = grid[:n, at] >> shift & 1
            mixed = (contexts + node * np.uint64(0xD6E8FEB86659FD93)) * _MIX
            yield n, (mixed >> np.uint64(44)).astype(np.int64), bit
            node = node * np.uint64(2) + bit
        whole[:n] = (whole[:n] + grid[:n, at].astype(np.uint64) + np.uint64(1)) * _MIX


def _opinion(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.02) / (zeros + 0.02))


def _gate(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """One of ``GATES``, by how often the whole word so far and a shorter context have been seen, each as ``_levels`` has it."""
    return (whole * np.uint8(4) + part).astype(np.int64)


def _levels(seen: np.ndarray, top: float, width: int) -> np.ndarray:
    return (np.minimum(np.log2(seen + 1), top) // width).astype(np.uint8)


#: Words, their groups, and how often each occurs.
Words = tuple[list[bytes], np.ndarray, np.ndarray]


@dataclass
class ContextMixer:
    """``counts[k, bit, slot]`` of each predictor, ``weights`` by gate, and ``refined``, by gate and mixed prediction."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def empty(cls) -> ContextMixer:
        return cls(np.zeros((len(CONTEXTS), 2, SLOTS), dtype=np.float32), np.tile(START_WEIGHTS, (GATES, 1)),
                   np.tile(np.arange(STEPS + 1) - STEPS / 2, (GATES, 1)))

    def _mixing(self, less: int) -> Callable[[np.ndarray, np.ndarray], tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """A function from slots and bits to the predictors' opinions as log ratios, the gate, and the mixed prediction.

        With ``less`` 1, each bit is predicted as if it had not been counted itself.
        """
        zeros, ones = self.counts[:, 0], self.counts[:, 1]
        if less:
            opinions = np.concatenate([_opinion(np.maximum(zeros - 1, 0), ones), _opinion(zeros, np.maximum(ones - 1, 0))], axis=1)
        else:
            opinions = _opinion(zeros, ones)
        whole, part = (np.maximum(self.counts[k].sum(axis=0) - less, 0) for k in (-1, 2))
        whole, part = _levels(whole, 7.9, 2), _levels(part, 11.9, 3)
        weights = self.weights.T.astype(np.float32)

        def mix(slots: np.ndarray, bit: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
            gate = _gate(whole[slots[-1]], part[slots[2]])
            at = slots + bit.astype(np.int64) * SLOTS if less else slots
            inputs = [opinions[k][at[k]] for k in range(len(CONTEXTS))]
            mixed = sum(weights[k][gate] * inputs[k] for k in range(len(CONTEXTS)))
            return inputs, gate, np.clip(mixed, -STEPS / 2, STEPS / 2)

        return mix

    def _refine(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The refined log ratio, between the two neighbouring table entries."""
        place = np.clip(mixed + STEPS / 2, 0, STEPS - 0.001)
        low = place.astype(np.int64)
        share = place - low
        return self.refined[gate, low] * (1 - share) + self.refined[gate, low + 1] * share

    def fill(self, words: list[bytes], group: np.ndarray, often: np.ndarray) -> None:
        """Count the bits of each word ``often`` times."""
        grid, length, owner = _spelled(words)
        often = often[owner].astype(np.float32)
        for n, slots, bit in _bits(grid, length, group[owner]):
            for k in range(len(CONTEXTS)):
                np.add.at(self.counts[k].reshape(-1), bit.astype(np.int64) * SLOTS + slots[k], often[:n])

    def _known_bits(self, parts: Iterable[Words]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """What ``_mixing`` gives for the bits of counted words, each bit, and how often it occurs."""
        mix = self._mixing(1)
        for words, group, often in parts:
            grid, length, owner = _spelled(words)
            often = often[owner].astype(np.float64)
            for n, slots, bit in _bits(grid, length, group[owner]):
                yield *mix(slots, bit), bit, often[:n]

    def slopes(self, parts: Iterable[Words]) -> np.ndarray:
        """By gate, the first derivatives of the words' coding cost by the weights, and below them the second ones."""
        total = np.zeros((GATES, len(CONTEXTS) + 1, len(CONTEXTS)))
        for inputs, gate, mixed, bit, often in self._known_bits(parts):
            one = 1 / (1 + np.exp(-mixed))
            error, bend = often * (one - bit), often * one * (1 - one)
            order = np.argsort(gate.astype(np.uint8), kind="stable")
            ends = np.cumsum(np.bincount(gate, minlength=GATES))
            inputs, error, bend = np.array([x[order] for x in inputs], dtype=np.float64), error[order], bend[order]
            for at, own in enumerate(map(slice, [0, *ends], ends)):
                total[at, 0] += inputs[:, own] @ error[own]
                total[at, 1:] += (inputs[:, own] * bend[own]) @ inputs[:, own].T
        return total

    def outcomes(self, parts: Iterable[Words]) -> np.ndarray:
        """How often each bit followed each mixed prediction, by gate and in ``FINE`` parts of a step."""
        total = np.zeros((GATES, STEPS * FINE, 2))
        for _, gate, mixed, bit, often in self._known_bits(parts):
            place = np.minimum((mixed + STEPS / 2) * FINE, STEPS * FINE - 1).astype(np.int64)
            np.add.at(total.reshape(-1), (gate * (STEPS * FINE) + place) * 2 + bit, often)
        return total

    def tune(self, total: Callable[[str], np.ndarray]) -> None:
        """Fit the weights, then the refinement, to all words; ``total`` sums the method of the given name over them."""
        for _ in range(WEIGHT_STEPS):
            found = total("slopes")
            self.weights = self.weights - np.linalg.solve(found[:, 1:] + np.eye(len(CONTEXTS)), found[:, 0, :, None])[..., 0]
        found = total("outcomes")
        place = (np.arange(STEPS * FINE) + 0.5) / FINE
        near = np.maximum(1 - np.abs(place[:, None] - np.arange(STEPS + 1)), 0)
        for gate, start in enumerate(self.refined.copy()):
            for _ in range(20):
                one = 1 / (1 + np.exp(-near @ self.refined[gate]))
                often = found[gate].sum(axis=1)
                slope = near.T @ (often * one - found[gate, :, 1]) + self.refined[gate] - start
                bend = (near.T * (often * one * (1 - one))) @ near + np.eye(STEPS + 1)
                self.refined[gate] -= np.clip(np.linalg.solve(bend, slope), -1, 1)

    def learn(self, words: list[bytes], group: np.ndarray) -> None:
        """Fit weights and refinement to words that the counts hold once for each time given here."""
        self.tune(lambda method: getattr(self, method)([(words, group, np.ones(len(words)))]))

    def log10(self, words: list[bytes], group: np.ndarray) -> np.ndarray:
        """The log10 probability of each word in a text of its group."""
        total = np.zeros(len(words))
        if not words:
            return total
        mix = self._mixing(0)
        for start in range(0, len(words), 20_000):
            grid, length, owner = _spelled(words[start:start + 20_000])
            sums = np.zeros(len(grid))
            for n, slots, bit in _bits(grid, length, group[start:start + 20_000][owner]):
                _, gate, mixed = mix(slots, bit)
                value = (mixed + self._refine(mixed, gate)) / 2
                sums[:n] -= np.log1p(np.exp(np.where(bit == 1, -value, value)))
            np.add.at(total, start + owner, sums / math.log(10))
        return total


def _letters(text: bytes) -> np.ndarray:
    """How often a text holds each byte, as a vector of unit length."""
    counts = np.bincount(np.frombuffer(text or b"\n", dtype=np.uint8), minlength=256).astype(np.float64)
    return counts / np.linalg.norm(counts)


def _key(word: bytes, group: int) -> int:
    return xxhash.xxh64_intdigest(word, group) - 2**63


def form_groups(documents: DataFrame, learn: Column) -> np.ndarray:
    """Centres of ``GROUPS`` groups of texts with alike letters: spherical k-means over all texts that ``learn`` marks.

    Letters are whole numbers, so that their sums do not depend on how the texts are spread over tasks.
    """

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(_letters((t.as_py() or "").encode().lower()) * 2**15).astype(np.uint16).tobytes() for t in batch["text"]]
            yield pa.record_batch([pa.array(rows, pa.binary())], names=["letters"])

    texts = staged(documents.where(learn).select("text").mapInArrow(letters, "letters binary"), "letters")
    name = F.xxhash64("letters")
    first = [r.first for r in texts.groupBy(F.pmod(name, F.lit(GROUPS))).agg(F.min(name).alias("first")).collect()]
    start = sorted(bytes(r[0]) for r in texts.where(name.isin(first)).distinct().collect()) if first else [_letters(b"").astype(np.uint16).tobytes()]
    sums = np.array([np.frombuffer(v, dtype=np.uint16) for v in start], dtype=np.int64)
    for _ in range(GROUPING_ROUNDS if first else 0):
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)

        def added(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            own = np.zeros(centres.shape, dtype=np.int64)
            for batch in batches:
                rows = np.frombuffer(b"".join(batch["letters"].to_pylist()), dtype=np.uint16).reshape(len(batch), -1)
                nearest = (rows @ centres.T).argmax(axis=1)
                for at in range(len(own)):
                    own[at] += rows[nearest == at].sum(axis=0, dtype=np.int64)
            group, letter = np.nonzero(own)
            yield pa.record_batch([pa.array(group), pa.array(letter), pa.array(own[group, letter])], names=["group", "letter", "n"])

        found = np.zeros_like(sums)
        for r in texts.mapInArrow(added, "group bigint, letter bigint, n bigint").groupBy("group", "letter").agg(F.sum("n").alias("n")).collect():
            found[r.group, r.letter] = r.n
        # A group that no text is nearest to stays where it is.
        found = np.where(found.any(axis=1, keepdims=True), found, sums)
        if (found == sums).all():
            break
        sums = found
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def count_words(documents: DataFrame, learn: Column, groups: np.ndarray) -> DataFrame:
    """Every word of ``text`` in each group of texts, with its number ``c`` in those that ``learn`` marks.

    The empty word counts the texts.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in groups]

        def flush() -> Iterator[pa.RecordBatch]:
            for at, own in enumerate(counts):
                yield pa.record_batch([pa.array(own.keys(), pa.binary()), pa.array([at] * len(own), pa.int32()),
                                       pa.array(own.values(), pa.int64())], names=["word", "group", "c"])
                own.clear()

        for batch in batches:
            for text, learned in zip(batch["text"], batch["learned"].to_pylist()):
                text = (text.as_py() or "").encode().lower()
                own = counts[int((groups @ _letters(text)).argmax())]
                words = text.split() + [b""]
                if learned:
                    own.update(words)
                else:
                    for word in words:
                        own.setdefault(word, 0)
                if sum(map(len, counts)) > 500_000:
                    yield from flush()
        yield from flush()

    parts = documents.select("text", learn.alias("learned")).mapInArrow(counted, "word binary, group int, c bigint")
    return staged(parts.groupBy("word", "group").agg(F.sum("c").alias("c")), "words")


def fit(words: DataFrame) -> ContextMixer:
    """Fill the predictors' tables, then fit the weights and the refinement, all from all counted words.

    Tables and sums have a fixed size, so what reaches the driver does not grow.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
        for batch in batches:
            for start in range(0, len(batch), 20_000):
                part = batch.slice(start, 20_000)
                yield part["word"].to_pylist(), part["group"].to_numpy(), part["c"].to_numpy()

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ContextMixer.empty()
        for part in parts(batches):
            own.fill(*part)
        chunks = own.counts.reshape(-1, _CHUNK)
        for at in np.flatnonzero(chunks.any(axis=1)):
            yield pa.record_batch([pa.array([at]), pa.array([chunks[at].tobytes()], pa.binary())], names=["chunk", "data"])

    def added(table: pa.Table) -> pa.Table:
        total = np.zeros(_CHUNK, dtype=np.float32)
        for data in table["data"]:
            total += np.frombuffer(data.as_py(), dtype=np.float32)
        return pa.table({"chunk": table["chunk"][:1], "data": pa.array([total.tobytes()], pa.binary())})

    learned = words.where("c > 0")
    kind = "chunk bigint, data binary"
    model = ContextMixer.empty()
    for row in learned.mapInArrow(filled, kind).groupBy("chunk").applyInArrow(added, kind).toLocalIterator():
        model.counts.reshape(-1, _CHUNK)[row.chunk] = np.frombuffer(row.data, dtype=np.float32)
    counts = words.sparkSession.sparkContext.broadcast(model.counts)

    def total(method: str) -> np.ndarray:
        weights, refined = model.weights, model.refined

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = getattr(ContextMixer(counts.value, weights, refined), method)(parts(batches)).reshape(-1)
            at = np.flatnonzero(own)
            yield pa.record_batch([pa.array(at), pa.array(own[at])], names=["at", "n"])

        found = getattr(model, method)([])
        for r in learned.mapInArrow(summed, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
            found.reshape(-1)[r["at"]] = r.n
        return found

    model.tune(total)
    counts.unpersist()
    return model


def score_documents(documents: DataFrame, learn: Column) -> DataFrame:
    """One row per document: ``doc_id``, its numbers of tokens, its unigram score and the model's.

    Tokens are the words of the whole text, lower-cased in A-Z, and one end. ``n_known`` counts those that the
    texts marked by ``learn`` hold, ``train_tokens`` all tokens of those. ``base_score`` is the log10 probability by
    smoothed word counts, ``score`` the mixing model's, ``bits_per_byte`` what that means for each byte. Null and empty texts have the end alone.
    """
    groups = form_groups(documents, learn)
    words = count_words(documents, learn, groups)
    model = fit(words)
    # Counts over all groups: of texts, for what the choice of a group costs, and of each word.
    texts = {r.group: r.c for r in words.where(F.col("word") == F.lit(b"")).collect()}
    choice = [math.log10((texts.get(g, 0) + 0.5) / (sum(texts.values()) + 0.5 * len(groups))) for g in range(len(groups))]
    totals = staged(words.groupBy("word").agg(F.sum("c").alias("c"), F.collect_set("group").alias("groups")), "words")
    n, kinds = totals.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    floor = math.log10(n + 0.5 * (kinds + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["groups"].value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(batch)), sizes)
            word, group = batch["word"].take(pa.array(row)), batch["groups"].flatten()
            own = word.to_pylist()
            keys = pa.array([_key(w, g) for w, g in zip(own, group.to_pylist())], pa.int64())
            yield pa.record_batch([keys, word, group, batch["c"].take(pa.array(row)), pa.array(model.log10(own, group.to_numpy()))],
                                  names=["key", "word", "group", "c", "model"])

    scores = staged(totals.mapInArrow(scored, "key bigint, word binary, group int, c bigint, model double"), "word_scores")
    base = F.log10(F.col("c") + 0.5) - floor
    frequent: list[dict[bytes, tuple[float, float, float]]] = [{} for _ in groups]
    for r in scores.orderBy(F.desc("c"), "word", "group").limit(FREQUENT).select("word", "group", "c", "model", base.alias("base")).toLocalIterator():
        frequent[r.group][bytes(r.word)] = (r.base, r.model, float(r.c > 0))
    known = documents.sparkSession.sparkContext.broadcast(frequent)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, row = known.value, TaskContext.get().partitionId() << 33
        kinds = [pa.int64()] * 3 + [pa.float64()] * 3 + [pa.list_(pa.int64())]
        for batch in batches:
            for start in range(0, len(batch), 512):
                part, rows = batch.slice(start, 512), []
                for text in part["text"]:
                    text = (text.as_py() or "").encode().lower()
                    group = int((groups @ _letters(text)).argmax())
                    own = text.split() + [b""]
                    found = list(map(sent[group].get, own))
                    rare = [_key(w, group) for w, f in zip(own, found) if f is None]
                    sums = [math.fsum(column) for column in zip(*filter(None, found))] or [0.0, 0.0, 0.0]
                    sums[1] += choice[group]
                    rows.append((row, len(text), len(own), *sums, rare))
                    row += 1
                yield pa.record_batch([part["doc_id"], *map(pa.array, zip(*rows), kinds)],
                                      names=["doc_id", "row", "n_bytes", "n_tokens", "base", "model", "known", "rare"])

    texts = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summed, "doc_id bigint, row bigint, n_bytes bigint, n_tokens bigint, base double, model double, known double, rare array<bigint>"), "text_scores")
    rare = (texts.select("row", F.explode("rare").alias("key")).join(scores.select("key", "c", F.col("model").cast("float").alias("m")), "key")
            .groupBy("row").agg(F.sum(base).alias("more_base"), F.sum("m").alias("more_model"), F.count_if(F.col("c") > 0).alias("more_known")))
    score = F.col("model") + F.coalesce("more_model", F.lit(0.0))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known").cast("long") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        score.alias("score"), (-score * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
