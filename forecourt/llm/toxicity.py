"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained on labelled documents, one on toxic and one on ordinary
text. A window of a few words that the toxic dictionary compresses better than the ordinary one
speaks for toxicity. How much better it has to be, how many common words both dictionaries share, and what a
number of such windows says about a document, is calibrated on other labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import labelled_sample, staged

WINDOW_WORDS = 8
MAX_GAP = 6
#: Word beginnings of these lengths are looked at; longer words are looked at by their beginnings.
SHORTEST, LONGEST = 4, 12
#: The common words that both dictionaries may share, as the part of all running words that they make up.
COVERAGES = (0.5, 0.55, 0.6, 0.7)


@dataclass(frozen=True)
class ToxicityModel:
    """``ordinary`` and ``toxic`` hold the dictionaries' text, ``gap`` the bytes by which a window has to compress better.

    The log odds of label 1 are ``odds`` plus ``hit`` for each such window, less ``window`` for each window of the text.
    """

    ordinary: bytes
    toxic: bytes
    gap: int
    odds: float
    hit: float = 0.0
    window: float = 0.0


def _compressors(ordinary: bytes, toxic: bytes) -> list[zstandard.ZstdCompressor]:
    # Sized for short texts, a compressor takes little memory.
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=256, dict_size=len(toxic), min_match=5, write_content_size=0, write_checksum=0, write_dict_id=0)
    return [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
        text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for text in (ordinary, toxic)]


def window_hits(pairs: Sequence[tuple[bytes, bytes]], text: Column) -> Column:
    """For each pair of an ordinary and a toxic dictionary a list of counts.

    The first is the number of windows, then follows for each gap from 1 to ``MAX_GAP`` how many the toxic dictionary
    compresses better by so many bytes. The whole text is read; null or empty text has no windows.
    """

    @F.arrow_udf("array<array<int>>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_compressors(*pair) for pair in pairs]

        for texts in batches:
            found = []
            for value in texts:
                counts = [[0] * (MAX_GAP + 1) for _ in pairs]
                words = (value.as_py() or "").lower().encode().split()
                for at in range(0, len(words), WINDOW_WORDS):
                    window = b" " + b" ".join(words[at:at + WINDOW_WORDS]) + b" "
                    for (plain, rude), own in zip(compressors, counts):
                        gap = len(plain.compress(window)) - len(rude.compress(window))
                        for k in range(1 + max(0, min(gap, MAX_GAP))):
                            own[k] += 1
                found.append(counts)
            yield pa.array(found, pa.list_(pa.list_(pa.int32())))

    return hits(text)


def _dictionaries(sample: DataFrame) -> list[tuple[bytes, bytes]]:
    """Pairs of dictionaries of ordinary and of toxic text, one for each of ``COVERAGES``.

    The ordinary one holds the words that are common in both classes. The toxic one adds the word beginnings that toxic
    text uses clearly more often, so that other words compress alike with either. A word counts
    once for each pair of neighbours it appears between, so that copies of a text and passages
    shared by many texts count once.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}*|#$%&<>]+")
    places = sample.select("label", words.alias("w")).select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w")), lambda i: F.struct(
            F.get("w", i - 1).alias("word"), F.xxhash64(F.get("w", i - 2), F.get("w", i)).alias("near")))).alias("p"))
    counts = staged(places.select("label", "p.*").where("word <> ''").distinct()
                    .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")),
                    "class_words")
    n1, n0 = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not n1 or not n0:
        return []
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    beginnings = (counts.where(F.length("word") >= SHORTEST).select("toxic", "ordinary", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("start"))
                  .groupBy("start").agg(F.sum("toxic").alias("a"), F.sum("ordinary").alias("b")).where(f"a + b >= 5 and a * {n0} > 4 * b * {n1}"))
    strength = []
    for start, a, b in beginnings.collect():
        share = (a + b) / (n1 + n0)
        strength.append(((a / n1 - b / n0) / math.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)), len(start), start))
    typical: list[str] = []
    for z, _, start in sorted(strength, reverse=True):
        # Of beginnings that continue each other, the one that stands out most clearly.
        if z >= 5 and not any(start.startswith(t) or t.startswith(start) for t in typical):
            typical.append(start)
    marked = b" " + " ".join(typical).encode()
    frequent = sorted(((a + b, word) for word, a, b in counts.where("toxic + ordinary >= 5").collect() if not word.startswith(tuple(typical))), reverse=True)
    found = []
    for coverage in COVERAGES:
        common, seen = [], 0
        for number, word in frequent:
            if seen >= coverage * (n1 + n0):
                break
            common.append(word)
            seen += number
        text = b" " + " ".join(reversed(common)).encode() + b" "
        found.append((b"\0" * len(marked) + text, marked + text))
    return found


def fit(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> ToxicityModel:
    """Train on ``labels.toxic``, with at most ``sample`` labelled documents of each class.

    Half of them train the dictionaries, half calibrate. Copies of one text count once in the
    calibration, as toxic if one is. Without labelled documents of both classes every score is the share of label 1.
    """
    rows = labelled_sample(documents, labels, "toxic", sample).withColumn("calibrate", F.pmod(F.xxhash64("text"), F.lit(2)) == 1)
    rows = staged(rows, "toxicity_sample")
    prior = labels.where("toxic in (0, 1)").agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    odds = math.log((prior + 1e-6) / (1 - prior + 1e-6))
    best, model = 0.0, ToxicityModel(b" ", b" ", 1, odds)
    pairs = _dictionaries(rows.where("not calibrate"))
    if not pairs:
        return model
    texts = rows.where("calibrate").groupBy("text").agg(F.max("label").alias("label"))
    # At most 2 * sample rows of a few numbers.
    seen = texts.select("label", window_hits(pairs, F.col("text")).alias("hits")).collect()
    for i, pair in enumerate(pairs):
        classes = [[r.hits[i] for r in seen if r.label == label and r.hits[i][0]] for label in (0, 1)]
        if not all(classes):
            return model
        for gap in range(1, MAX_GAP + 1):
            # The part of a document's windows that is hit, on average in each class.
            r0, r1 = ((sum(h[gap] / h[0] for h in hits) + 0.01) / (len(hits) + 1) for hits in classes)
            if r1 <= r0:
                continue
            tried = ToxicityModel(*pair, gap, odds, math.log(r1 / r0), r1 - r0)
            caught, spared = (sum((odds + h[gap] * tried.hit - h[0] * tried.window >= 0) == bool(label) for h in classes[label]) / len(classes[label]) for label in (1, 0))
            # Either class weighs the same, however rare toxic documents are.
            if caught + spared > best:
                best, model = caught + spared, tried
    return model


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability that ``text`` is toxic, from 0 to 1; null and empty texts get the share of toxic documents."""
    counts = F.get(window_hits([(model.ordinary, model.toxic)], text), F.lit(0))
    odds = F.lit(model.odds) + F.get(counts, F.lit(model.gap)) * model.hit - F.get(counts, F.lit(0)) * model.window
    return 1 / (1 + F.exp(-odds))
