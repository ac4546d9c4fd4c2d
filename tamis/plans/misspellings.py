"""Find names that look like misspellings of a far more frequent one.

Two names at most two edits apart share a third: cut one into three parts, and an edit can't have
touched them all. The other name holds the untouched part at most two places off. So each frequent
name is stored under its three parts and every name looks up its own few substrings, which joins on
equal text instead of comparing all names with each other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.sources.tables import read_table

EDITS = 2
TIMES = 10  # how many times as many rows the right spelling has
NAMES = (("planes", "manufacturer"), ("invoice_lines", "Description"))


def _cut(length: Column, part: Column) -> Column:
    """Where a part of a text of some length begins, counted from 0."""
    return F.floor(length * part / (EDITS + 1)).cast("int")


def _numbers(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def likely_misspelt(names: DataFrame) -> DataFrame:
    """Each suspect of ``name, name_rows`` with its likely right spelling.

    Letters A-Z count as a-z, other characters as they are. The nearest name with ``TIMES`` as many
    rows is taken, among equals the most frequent, then the first in byte order.
    """
    names = names.withColumn("text", F.translate("name", string.ascii_uppercase,
                                                 string.ascii_lowercase))
    parts = (names.where(F.col("name_rows") >= TIMES)
             .select(F.col("name").alias("suggestion"), F.col("name_rows").alias("suggestion_rows"),
                     F.col("text").alias("right"), F.char_length("text").alias("length"),
                     _numbers(0, EDITS).alias("part")))
    begin, end = _cut(F.col("length"), F.col("part")), _cut(F.col("length"), F.col("part") + 1)
    parts = parts.withColumn("piece", F.substring(F.col("right"), begin + 1, end - begin))

    looked = (names.select("*", _numbers(-EDITS, EDITS).alias("longer"))
              .withColumn("length", F.char_length("text") + F.col("longer")).where("length >= 0")
              .select("*", _numbers(0, EDITS).alias("part"))
              .select("*", _numbers(-EDITS, EDITS).alias("moved"))
              .withColumn("at", begin + F.col("moved")))
    looked = (looked.where((F.col("at") >= 0) & (F.col("at") + end - begin <= F.char_length("text")))
              .withColumn("piece", F.substring(F.col("text"), F.col("at") + 1, end - begin))
              .select("name", "name_rows", "text", "length", "part", "piece").distinct())

    near = looked.join(parts, ["length", "part", "piece"]).where(
        (F.col("suggestion_rows") >= F.col("name_rows") * TIMES) & (F.col("name") != F.col("suggestion")))
    near = near.withColumn("distance", F.levenshtein("text", "right")).where(F.col("distance") <= EDITS)
    best = near.groupBy("name", "name_rows").agg(F.min(F.struct(
        "distance", (-F.col("suggestion_rows")).alias("fewer"), "suggestion")).alias("best"))
    return best.select("name", "best.suggestion", "best.distance", "name_rows",
                       (-F.col("best.fewer")).alias("suggestion_rows"))


def names_misspelt(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft makers and product descriptions that look misspelt, with the likely right spelling."""
    found = []
    for table, column in NAMES:
        names = (read_table(spark, root, table).where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("name")).agg(F.count("*").alias("name_rows")))
        found.append(likely_misspelt(names).select(F.lit(column).alias("column_name"), "*"))
    return found[0].unionByName(found[1])
