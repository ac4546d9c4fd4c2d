"""Writers for stage tables and flag extracts, and a read-back check.

Stages hand over through Parquet, one path per stage and table. A job may ask for a fixed
number of output files; that is done with a shuffle (``repartition``) so the work upstream of
the write keeps its parallelism instead of collapsing into one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Answers written at the same time by ``write_answers``. Each is its own Spark job; running a
# few at once overlaps their scheduling and lets small jobs share the executors.
CONCURRENT_WRITES = 8


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing earlier output; return the path.

    Jobs call it only with folders they name themselves (``out/audited/flights``,
    ``out/answers/NAME``), never with a caller's ``out`` itself, so a rerun replaces the job's
    own output and nothing else.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return path


def write_flags_csv(df: DataFrame, path: str, prefix: str = "qa_",
                    files: int | None = None) -> str:
    """Write only the flag columns (names starting with ``prefix``) as CSV with a header."""
    flags = df.select([c for c in df.columns if c.startswith(prefix)])
    out = flags.repartition(files) if files else flags
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def _same_schema(left: DataFrame, right: DataFrame) -> bool:
    def shape(df: DataFrame) -> list:
        return [(f.name, f.dataType) for f in df.schema]
    return shape(left) == shape(right)


def _differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Marker rows: one if ``left`` has a row ``right`` lacks (as multisets), one per side.

    Two multisets are equal when they have the same size and one holds nothing the other
    lacks, so one distributed ``exceptAll`` and two counts decide it; no rows reach the
    driver.
    """
    extra = left.exceptAll(right).limit(1).select(F.lit(1).alias("d"), F.lit(0).alias("side"))
    sizes = (left.select(F.lit(0).alias("d"), F.lit(1).alias("side"))
             .unionByName(right.select(F.lit(0).alias("d"), F.lit(-1).alias("side"))))
    return extra.unionByName(sizes)


def _are_equal() -> F.Column:
    return (F.coalesce(F.sum("d"), F.lit(0)) == 0) & (F.coalesce(F.sum("side"), F.lit(0)) == 0)


def same_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One-row DataFrame with ``same``: equal column names, types and rows as a multiset."""
    if not _same_schema(left, right):
        return left.sparkSession.range(1).select(F.lit(False).alias("same"))
    return _differences(left, right).agg(_are_equal().alias("same"))


def row_hashes(columns: list[str]) -> list[Column]:
    """Two hashes of a row that together tell different rows apart, also by where they are NULL."""
    cells = [F.col(f"`{c}`") for c in columns]
    missing = [c.isNull() for c in cells]
    return [F.xxhash64(*cells, *missing), F.xxhash64(F.lit(1), *missing, *cells)]


def _digest(df: DataFrame) -> list[Column]:
    """The number of rows, and sums of their hashes that don't depend on the order of the rows.

    Each hash is summed in two halves, which fit a bigint for over two billion rows.
    """
    halves = [half for h in row_hashes(df.columns)
              for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    return [F.count("*").alias("rows"),
            *[F.coalesce(F.sum(half), F.lit(0)).alias(f"sum{i}") for i, half in enumerate(halves)]]


def roundtrip(spark: SparkSession, df: DataFrame, path: str,
              files: int | None = None) -> DataFrame:
    """Write ``df`` to ``path``, read it back and report ``rows`` read and ``same``.

    Rows are summed up while they are written and again from the files, so ``df`` is computed once and
    no row is moved to be compared.
    """
    out = df.repartition(files) if files else df
    written = Observation()
    write_parquet(out.observe(written, *_digest(df)), path)
    back = spark.read.parquet(path)
    if not _same_schema(df, back):
        return back.agg(F.count("*").alias("rows")).withColumn("same", F.lit(False))
    same = [F.col(name) == F.lit(value) for name, value in written.get.items()]
    return back.agg(*_digest(back)).select("rows", reduce(Column.__and__, same).alias("same"))


def write_answers(spark: SparkSession, answers: Mapping[str, DataFrame], out: str,
                  concurrent: int = CONCURRENT_WRITES) -> DataFrame:
    """Write each named answer to ``out/NAME`` and return (report, rows) read back.

    Answers are independent jobs, submitted from a few threads at once.
    """
    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        return write_parquet(df, f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        paths = dict(zip(answers, pool.map(write, answers.items())))
    parts = [spark.read.parquet(path).agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("report"), "rows") for name, path in paths.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
