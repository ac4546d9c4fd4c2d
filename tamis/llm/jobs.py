"""The operators applied to the corpus tables under a folder, one function per job.

Each function takes a session and the folder, runs its operator over the whole table with
production parameters and returns identifiers, counts and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm import (
    context_tree, decontaminate, divergence, language, line_dedup, mixing, ngram_join, phrases,
    token_counts, token_files, top_k, warc,
)
from tamis.llm import personal_data as personal
from tamis.session import run_path
from tamis.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors by inner product for every fiftieth vector."""
    return top_k.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def token_lengths(spark: SparkSession, root: str, tokenizer_path: str | None = None,
                  limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = _table(spark, root, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return (token_counts.count_tokens(documents.withColumn("n_bytes", n_bytes), path)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def token_archive(spark: SparkSession, root: str, tokenizer_path: str | None = None,
                  end_id: int = 2, out: str | None = None) -> DataFrame:
    """Write the token ids of every document to token files, then look each document up there."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = out or run_path(spark, "token_files")
    documents = _table(spark, root, "documents").select("doc_id", "text")
    token_files.write_token_files(documents, path, out, end_id)
    found = token_files.find_documents(documents, out)
    return found.select(F.col("key").alias("doc_id"), "start",
                        F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words lie from those of the other sources, and its typical words."""
    return divergence.audit_sources(_table(spark, root, "documents"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that stand out most."""
    return phrases.mine_phrases(_table(spark, root, "documents").select("text", "lang"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because others hold them, and a digest of the rest."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, root, "documents")
    held_out = language.held_out("doc_id", 5, 0)
    samples = language.language_samples(documents.where(~held_out))
    found = language.identify_language(documents.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def archived_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every page to WARC archives and list the records as they read back."""
    out = out or run_path(spark, "archives")
    files = warc.write_archives(_table(spark, root, "pages"), out)
    return warc.read_archives(files, out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The training mixture of all sources, none read more than twice."""
    documents = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents).drop("text")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    held_out = language.held_out("doc_id", 7, 2)
    scores = context_tree.score_texts(_table(spark, root, "documents"), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, with its similarity and place."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(documents, _table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the fixed kinds, and all spans."""
    found = personal.find_personal_data(_table(spark, root, "documents"))
    counts = [personal.count_kind("base", kind).alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts,
                        F.sha2(personal.span_text("base"), 256).alias("base_sha256"),
                        personal.span_text("spans").alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    found = ngram_join.join_similar(_table(spark, root, "documents"), size=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"))
