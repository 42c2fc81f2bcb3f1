"""Helpers that several text operators share: staged tables, words, and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import shared_scratch

#: A word is a run of anything but ASCII white space. ``bytes.split()`` cuts at the same bytes.
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not a recomputation, and tells
    the optimizer the real size, so that it broadcasts only what it has measured to be small.
    """
    path = shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(document: Column, parts: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(document.cast("string"), F.lit("")).cast("binary")) % parts


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has two bigint columns ``a`` and ``b``. Returns one row ``(id, component)`` for each
    id in a link between different ids; ``component`` is the smallest id that links reach.
    Repeated links, loops and links with a null end change nothing.

    Alternates two steps until no link changes: every node hands its larger neighbours to its
    smallest one, then every node hands its smaller neighbours to the smallest. Each step needs
    only a minimum for each node, joined back to its links, so that a node with very many links
    is summed before the shuffle and its join can be split (with plain equality Spark would keep the sums where they are
    and could not split it).
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and a <> b").distinct(), "links")
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
        lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        large = (both.where("near > node").join(lowest.withColumnRenamed("node", "of"), F.col("node").eqNullSafe(F.col("of")))
                 .select(F.col("near").alias("hi"), F.col("low").alias("lo")).distinct())
        large = staged(large, "links")
        lowest = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))
        joined = large.join(lowest, F.col("hi").eqNullSafe(F.col("node")))
        small = (joined.select("hi", F.col("low").alias("lo"))
                 .union(joined.where("lo > low").select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
                 .distinct())
        small = staged(small, "links")
        # A forest of stars: no node is both the upper end of one link and the lower end of another,
        # and none has two lower ends.
        tops = small.select("hi")
        if small.count() == tops.distinct().count() and not small.join(tops.distinct().withColumnRenamed("hi", "top"),
                                                                        F.col("lo") == F.col("top"), "left_semi").take(1):
            break
        edges = small
    return small.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        small.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Documents with a 0/1 ``label``, at most ``size`` of each class, as ``(doc_id, text, label)``.

    An id with both labels counts as 1. The choice follows a hash of the id, so reruns agree. Only the chosen ids are broadcast, whose
    number ``size`` bounds; the documents are not shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        chosen = part if chosen is None else chosen.union(part)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
