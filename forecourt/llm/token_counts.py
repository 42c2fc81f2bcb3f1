"""Token counts with a digest cache.

The cache is a table of counts by the digest of a text and the digest of the tokenizer that counted
it. A text is encoded only if no earlier run, and no other document of this one, has its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tokens import encoder

SCHEMA = "digest binary, tokenizer binary, n_tokens bigint"


def as_given(text: Column) -> Column:
    """The text itself; null is empty."""
    return F.coalesce(text, F.lit(""))


def _tokenizer_digest(path: str) -> bytes:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).digest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache stored in ``path``; empty if nothing is stored there yet."""
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str,
                 normalize: Callable[[Column], Column] = as_given) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``, for its whole normalised text.

    ``tokenizer`` is a tokenizer file that all executors can read. New counts are appended to the folder
    ``cache``. Copies of a text are encoded once. If a run fails before it has appended, the next
    one encodes again; rows that two runs append are counted once.
    """
    spark = documents.sparkSession
    version = F.lit(_tokenizer_digest(tokenizer))

    @F.arrow_udf("bigint")
    def lengths(texts: pa.Array) -> pa.Array:
        encode, counts = encoder(tokenizer), []
        for start in range(0, len(texts), 256):
            counts += [len(ids) // 4 for ids in encode(texts[start:start + 256].to_pylist())]
        return pa.array(counts, pa.int64())

    content = normalize(F.col("text"))
    digest = F.unhex(F.sha2(content.cast("binary"), 256))
    known = read_cache(spark, cache).where(F.col("tokenizer") == version)
    texts = documents.select(digest.alias("digest"), content.alias("content"))
    misses = texts.join(known, "digest", "left_anti").groupBy("digest").agg(F.first("content").alias("content"))
    misses.select("digest", version.alias("tokenizer"), lengths("content").alias("n_tokens")).write.mode("append").parquet(cache)

    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy(F.col("digest").alias("of")).agg(F.max("n_tokens").alias("n_tokens"))
    return (documents.select("doc_id", F.octet_length(content).cast("long").alias("n_bytes"), digest.alias("digest"))
            # Null-safe, so that Spark can split the rows of a text with very many copies.
            .join(counts, F.col("digest").eqNullSafe(F.col("of"))).select("doc_id", "n_bytes", "n_tokens"))
