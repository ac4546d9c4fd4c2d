"""Removal of lines that many documents share, with a store of seen lines that grows in batches.

The store is a set of runs: tables sorted by line hash, one row per line with the number of
documents holding it and the last of them. A new batch of documents adds a run of its own;
when a level has ``FANOUT`` runs they are merged into one run of the next level, so a line is
rewritten only a logarithmic number of times. A batch is cleaned by merge-joining its line
hashes with the runs. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.session import run_path, stage

FANOUT = 4
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, A-Z in lower case and other letters unchanged."""
    bare = F.trim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(documents: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` code points: ``doc``, ``position``, its hash."""
    lines = documents.select(F.col(key).alias("doc"),
                             F.posexplode(split_lines(F.col(text))).alias("position", "line"))
    keys = lines.select("doc", "position", line_key(F.col("line")).alias("line"))
    return (keys.where(F.char_length("line") >= min_chars)
            .select("doc", "position", F.xxhash64("line").alias("line_hash"),
                    F.hash("line").alias("line_check")))


class LineRuns:
    """Levelled sorted runs of line hashes in shared storage."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = []

    def _write(self, lines: DataFrame, level: int) -> None:
        path = run_path(self.spark, "line_runs")
        lines.sortWithinPartitions(*HASH).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self.spark.read.schema(lines.schema).parquet(path))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merge(full), level + 1)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Add the hashed lines of new documents as a run."""
        own = lines.groupBy(*HASH, "doc").agg(F.lit(1).alias("one"))
        self._write(own.groupBy(*HASH).agg(F.count("one").alias("docs"),
                                           F.max("doc").alias("last")), 0)

    def lines(self) -> DataFrame:
        """Every line seen so far, once, over all runs."""
        return self._merge([run for level in self.levels for run in level])

    def repeated(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """Those of ``lines`` that ``min_docs`` documents hold, except in the last document."""
        shared = self.lines().where(F.col("docs") >= min_docs).withColumnRenamed("last", "keeper")
        return (lines.join(shared.hint("merge"), HASH)
                .where(F.col("doc") < F.col("keeper")).select("doc", "position"))


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted 0-based positions ``dropped``, in linear time."""
    def gap(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.coalesce(F.get(dropped, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), gap))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``documents`` with ``text`` cleaned, and ``n_lines`` and ``n_dropped`` added.

    A line is compared without outer blanks and with A-Z in lower case. Lines of at least
    ``min_chars`` code points that ``min_docs`` documents hold are dropped from all of them but
    the one with the largest key, which keeps every copy. Other lines stay in order. A NULL or
    empty text is one empty line. Repeated rows are one document and lose the same lines, so rows
    that share a key must share their text. Existing columns of the added names are replaced, and names starting with ``_tamis_`` are reserved. The documents enter the store of lines in ``batches`` parts.
    """
    part = F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int")
    path = run_path(documents.sparkSession, "document_lines")
    found = hashed_lines(documents, key, text, min_chars).withColumn("batch", part)
    found.write.partitionBy("batch").parquet(path)
    lines = documents.sparkSession.read.schema(found.schema).parquet(path)
    runs = LineRuns(documents.sparkSession)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    dropped = stage(runs.repeated(lines, min_docs).groupBy("doc").agg(
        F.array_sort(F.collect_set("position")).alias("_tamis_dropped")), "repeated_lines")
    # One plan at every size: the documents meet their dropped lines in a merge join.
    dropped = dropped.withColumnRenamed("doc", "_tamis_doc").hint("merge")
    rest = documents.drop("n_lines", "n_dropped")
    joined = rest.join(dropped, F.col(key) == F.col("_tamis_doc"), "left").drop("_tamis_doc")
    whole = split_lines(F.col(text))
    return joined.withColumns({
        text: F.when(F.col("_tamis_dropped").isNull(), F.coalesce(F.col(text), F.lit("")))
        .otherwise(F.array_join(without_positions(whole, F.col("_tamis_dropped")), "\n")),
        "n_lines": F.size(whole).cast("bigint"),
        "n_dropped": F.coalesce(F.size("_tamis_dropped"), F.lit(0)).cast("bigint"),
    }).drop("_tamis_dropped")
