"""Mixing sources to target weights, with DataFrame functions only.

Capped water-filling sets how much of each source the mix takes: shares follow the weights, no
source is repeated more often than allowed, and what a capped source leaves goes to the others.
Documents are then taken whole, as often as the target repeats their source completely, and once
more for those that come first in a seeded order, until the rest of the target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import WORD, staged

MAX_EPOCHS = 3
#: Parts into which the seeded order of a source is cut to find where its target is filled.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of the whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rank_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the rows of ``sources`` ordered by ``source``, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to the rows ``(source, source_size, weight)``.

    Targets sum to ``total`` where the caps allow it. None is above ``max_epochs`` times its source's size:
    each pass clamps those that would be and shares the rest by weight, until none is above. A
    source whose weight is null or not positive gets nothing.
    """
    sources = sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * level > cap
        taken, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        now = (total - (taken or 0.0)) / weight if weight else level
        if now <= level * (1 + 1e-12):
            break
        level = now
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


def _order(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def plan_mix(documents: DataFrame, weights: DataFrame | None = None, seed: int = 0,
             max_epochs: float = MAX_EPOCHS) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is taken, for a mix as large as all sources together.

    ``weights`` has ``source`` and ``weight``; by default ``rank_weights`` gives them. Returns the sizes
    ``(doc_id, source, size, place)`` and the plan ``(source, source_size, target, whole, until)``: a document
    is taken ``whole`` times, and once more if its ``place`` is at most ``until``. Rows that share an id share
    their place. An empty source, or one without words, has nothing to take.
    """
    sizes = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _order(seed).alias("place")), "sizes")
    # Partial sums of each source by slices of the seeded order; few rows, however many documents.
    part = F.shiftrightunsigned("place", 52)
    slices = staged(sizes.groupBy("source", part.alias("slice")).agg(F.sum("size").alias("size")), "slices")
    sources = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = rank_weights(sources)
    else:
        given = weights.select(F.col("source").alias("weighted"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted")
    sources = staged(sources, "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    plan = staged(water_fill(sources, float(total), max_epochs).select(
        F.col("source").alias("of"), "source_size", "target", F.floor(epochs).alias("whole"),
        (F.col("target") - F.floor(epochs) * F.col("source_size")).alias("rest")), "plan")

    # The slice in which the running size passes the rest, then the place within it.
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edge = (slices.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
            .join(plan, F.col("source").eqNullSafe(F.col("of")))
            .where("before < rest and rest <= before + size and rest > 0").select("of", "slice", "before", "rest"))
    edge = staged(edge, "edges")
    # Signed places in the order of their bits, so that the slices follow each other.
    inside = (sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("slice")))
              .groupBy("of", "before", "rest", "place").agg(F.sum("size").alias("size")))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("place")) + F.col("before")
    # A document that crosses the edge is taken if more than half of it lies before.
    until = (inside.withColumn("middle", running - F.col("size") / 2).where("middle < rest")
             .groupBy("of").agg(F.max("place").alias("last")))
    edges = (edge.join(until.withColumnRenamed("of", "of_last"), F.col("of").eqNullSafe(F.col("of_last")), "left")
             .select(F.col("of").alias("of_edge"), "slice", "last"))
    plan = plan.join(edges, F.col("of").eqNullSafe(F.col("of_edge")), "left").drop("of_edge", "rest")
    return sizes, staged(plan, "plan")


def copies(place: Column) -> Column:
    """How often the mix takes a document with this place, joined with the plan's row of its source."""
    part = F.shiftrightunsigned(place, 52)
    more = (part < F.col("slice")) | ((part == F.col("slice")) & (place <= F.col("last")))
    return (F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")).cast("int")


def mix_sizes(documents: DataFrame, weights: DataFrame | None = None, seed: int = 0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target`` and ``taken``, its words in the mix, repeats counted."""
    sizes, plan = plan_mix(documents, weights, seed, max_epochs)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("place"))).alias("taken"))


def mix(documents: DataFrame, weights: DataFrame | None = None, seed: int = 0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed documents, with their own columns; a document taken n times comes n times.

    The plan has one row per source. It is a stored table of known size, so Spark sends it to the
    documents as long as it is small, and the texts stay where they are.
    """
    _, plan = plan_mix(documents, weights, seed, max_epochs)
    names = documents.columns
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.col("source").alias("from"), _order(seed).alias("place"))
    taken = rows.join(plan, F.col("from").eqNullSafe(F.col("of"))).where(copies(F.col("place")) > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), copies(F.col("place"))))).select("row.*")
