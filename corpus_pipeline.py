"""Prepare a corpus for training a language model, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the same
columns; the last one returns the training mixture. Stages hand over through Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm import decontaminate, language, line_dedup, mixing, ngram_join
from tamis.session import stage
from tamis.sources.tables import table_path

# A text of one or two clean words may suit two languages equally well, which gives 0.5. It is kept;
# more doubt rejects it.
LEAST_CONFIDENCE = 0.4


def identify_language(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents in no recognisable language; fill in the language where it is missing."""
    samples = language.language_samples(documents)
    found = language.identify_language(documents, samples, min_score=LEAST_CONFIDENCE)
    return found.where("accepted").withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Take lines that many documents share out of all but one; drop documents left empty."""
    cleaned = line_dedup.drop_repeated_lines(documents)
    kept = cleaned.where((F.col("n_dropped") == 0) | (F.trim("text", F.lit(line_dedup.BLANKS)) != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(
        documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = ngram_join.join_similar(documents)
    repeated = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias("doc_id"))
    return documents.join(repeated.hint("merge"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    found = decontaminate.find_leaks(documents, benchmark)
    return found.where(F.size("leaks") == 0).select(documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The training mixture, with every document at least once and no source over twice."""
    return mixing.mix_sources(documents, max_passes=2.0)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    documents = spark.read.parquet(table_path(root, "documents"))
    for name, step in STAGES:
        documents = stage(step(spark, documents, root), f"pipeline_{name.replace(' ', '_')}")
    return documents
