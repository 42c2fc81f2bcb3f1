"""Quality rules learned from labelled text statistics.

Sequential covering grows one rule after the other, each a conjunction of thresholds on a few text
statistics, prunes it on rows it was not grown on, and takes what it covers out of the data. The
rules form an ordered decision list, which Spark runs as one conditional expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import labelled_sample, staged

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: What rules may ask about, from the columns of ``text_statistics``.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}


def _statistics(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        reached = 0
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + 3 - max(at, reached)
                reached = at + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            sum(lines.values()) - len(lines), repeated, sum(lines.values()),
            sum(map(str.isupper, text)), text.count("!"))


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"]


def text_statistics(text: Column) -> Column:
    """Counts of the whole text, as a struct; null counts as empty.

    ``n_words`` and ``word_chars``: words and the characters in them. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``:
    words in three-word windows that the text holds at least twice. ``n_lines``: lines with a word.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.array([_statistics(t.as_py() or "") for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=STATISTICS)

    return statistics(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets all conditions of one rule is rejected."""

    rules: tuple[tuple[Condition, ...], ...]

    def accepts(self) -> Column:
        """The verdict on a row with the columns of ``text_statistics``."""
        verdict = None
        for rule in self.rules:
            met = F.lit(True)
            for c in rule:
                value = F.expr(FEATURES[c.feature])
                met = met & (value > c.threshold if c.above else value <= c.threshold)
            verdict = F.when(met, False) if verdict is None else verdict.when(met, False)
        return F.lit(True) if verdict is None else verdict.otherwise(True)

    def keeps(self) -> Column:
        """Whether a row passes the base checks and the rules."""
        return F.when(base_failed(), False).otherwise(self.accepts())


def base_failed() -> Column:
    """Too short to judge, or mostly repeated: fewer than 50 words, or over half of them in repeated windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def _met(rule: list[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    met = np.ones(n, dtype=bool)
    for c in rule:
        met &= (values[c.feature] > c.threshold) == c.above
    return met


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> list[Condition]:
    """Add the condition that gains most information about bad rows until no good row is covered."""
    rule: list[Condition] = []
    covered = np.ones(len(bad), dtype=bool)
    while len(rule) < most and (covered & ~bad).any() and (covered & bad).any():
        before = np.log2((covered & bad).sum() / covered.sum())
        best = (0.0, None)
        for name, column in values.items():
            cuts = np.unique(np.quantile(column[covered], np.linspace(0, 1, 65)[:-1]))
            for above in (True, False):
                for cut in cuts:
                    now = covered & ((column > cut) == above)
                    hits = (now & bad).sum()
                    if hits:
                        gain = hits * (np.log2(hits / now.sum()) - before)
                        if gain > best[0] + 1e-9:
                            best = (gain, Condition(name, above, float(cut)))
        if best[1] is None:
            break
        rule.append(best[1])
        covered = _met(rule, values, len(bad))
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, held: np.ndarray, max_rules: int = 12,
                max_conditions: int = 4, min_precision: float = 0.9, min_covered: int = 5) -> DecisionList:
    """Sequential covering. ``held`` marks the rows that prune and judge a rule rather than grow it.

    Learning ends when a new rule is right on less than ``min_precision`` of the held rows it
    covers, or covers fewer than ``min_covered`` bad ones.
    """
    rules: list[tuple[Condition, ...]] = []
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < max_rules:
        grow, prune = left & ~held, left & held
        if not (grow & bad).any() or not (prune & bad).any():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow], max_conditions)

        def worth(conditions: list[Condition]) -> tuple[float, int]:
            met = _met(conditions, values, len(bad)) & prune
            hits = int((met & bad).sum())
            return (2 * hits - int(met.sum())) / max(int(met.sum()), 1), hits

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        balance, hits = worth(rule) if rule else (0.0, 0)
        if (balance + 1) / 2 < min_precision or hits < min_covered:
            break
        rules.append(tuple(rule))
        left &= ~_met(rule, values, len(bad))
    return DecisionList(tuple(rules))


def fit(documents: DataFrame, labels: DataFrame, sample: int = 10_000) -> DecisionList:
    """Learn from ``labels.quality`` (1 is good), with at most ``sample`` labelled documents of each class.

    Only their statistics reach the driver. Without labels the list is empty and accepts all.
    """
    rows = labelled_sample(documents, labels, "quality", sample).select(
        "label", F.pmod(F.xxhash64("text"), F.lit(3)).alias("part"), text_statistics(F.col("text")).alias("s"))
    rows = staged(rows.select("label", "part", "s.*"), "quality_sample")
    frame = rows.selectExpr("label", "part", *(f"double({sql}) as {name}" for name, sql in FEATURES.items())).toPandas()
    frame = frame.sort_values(list(frame.columns))
    return learn_rules({name: frame[name].to_numpy() for name in FEATURES}, frame["label"].to_numpy() == 0,
                       frame["part"].to_numpy() == 0)

