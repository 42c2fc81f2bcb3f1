"""Jobs over the tables of a corpus; each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import html_text, mixing, mixing_lm, packing, quality_rules, simhash, token_counts, toxicity, vectors
from forecourt.llm.common import fold, table
from forecourt.llm.top_k import top_k
from forecourt.session import shared_folder

TOKEN_LIMIT = 512


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is over the limit. Later runs count only texts that are new."""
    counts = token_counts.count_tokens(table(spark, source_dir, "documents"), _tokenizer(), shared_folder(spark, "token_cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the base checks and the learned rules keep it."""
    documents = table(spark, source_dir, "documents")
    rules = quality_rules.fit(documents, table(spark, source_dir, "labels"))
    found = documents.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        quality_rules.base_failed().alias("base_failed"),
                        rules.keeps().alias("kept"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), _tokenizer())


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    groups = simhash.near_duplicates(table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    return mixing.mix_sizes(table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the documents of fold 0."""
    documents = table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit(documents, table(spark, source_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The links of every vector to others of cosine 0.9 or more, and its group."""
    return vectors.near_duplicates(table(spark, source_dir, "embeddings"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language model scores of every document, learned without the documents of fold 1."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scores = mixing_lm.score_documents(table(spark, source_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner products for every fiftieth id."""
    return top_k(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
