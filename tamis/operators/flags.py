"""Summaries of flag columns.

All of these scan their input once. Histograms and drill-downs unpivot the flag columns into
rows inside the scan stage and aggregate partially before the shuffle, so the shuffle carries
one row per distinct (flag, code) and partition rather than one per input row. The issue
matrix is a single global aggregate of conditional counts, reshaped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Issue families reported by the quality report, by the first letter of a code.
REPORTED_FAMILIES = ("F", "I", "M", "S", "T")


def _pairs(items: Sequence[tuple[str, Column]], name: str, value: str) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(k).alias(name), v.cast("string").alias(value)) for k, v in items
    ]))


def flag_histogram(df: DataFrame, flags: Sequence[str], labels: dict[str, str] | None = None
                   ) -> DataFrame:
    """Rows per (flag_column, code), the clean NULL code included; columns ``n`` last.

    ``labels`` adds constant columns in front, such as the table name.
    """
    labels = labels or {}
    long = df.select(_pairs([(f, F.col(f)) for f in flags], "flag_column", "code"))
    counted = long.groupBy("flag_column", "code").agg(F.count("*").alias("n"))
    return counted.select(*[F.lit(v).alias(k) for k, v in labels.items()],
                          "flag_column", "code", "n")


def flag_drilldown(df: DataFrame, pairs: Sequence[tuple[str, str]], code: str | None = None
                   ) -> DataFrame:
    """Flagged rows per (flag_column, code, value) for each (flag, value column) pair.

    Clean rows are left out. ``code`` keeps one code only.
    """
    triples = F.inline(F.array(*[
        F.struct(F.lit(flag).alias("flag_column"), F.col(flag).alias("code"),
                 F.col(value).cast("string").alias("value"))
        for flag, value in pairs
    ]))
    long = df.select(triples).where(F.col("code").isNotNull())
    if code is not None:
        long = long.where(F.col("code") == code)
    return long.groupBy("flag_column", "code", "value").agg(F.count("*").alias("n"))


def issue_matrix(df: DataFrame, flags: Sequence[str],
                 families: Sequence[str] = REPORTED_FAMILIES) -> DataFrame:
    """One dense row per flag column: ``Var`` and a count per issue family.

    The family of a code is its first letter. All counts come from one aggregate with
    ``len(flags) * len(families)`` conditional counts, and the one-row result is unpivoted
    with ``stack``; the input is scanned once.
    """
    measures = []
    for f in flags:
        fam = F.substring(F.col(f), 1, 1)
        for letter in families:
            measures.append(F.count_if(fam == letter).alias(f"{f}__{letter}"))
    wide = df.agg(*measures)
    stack_args = ", ".join(
        f"'{f}', " + ", ".join(f"`{f}__{letter}`" for letter in families) for f in flags
    )
    names = ", ".join(["Var", *families])
    return wide.selectExpr(f"stack({len(flags)}, {stack_args}) as ({names})")


def family_counts(matrix: DataFrame, families: Sequence[str] = REPORTED_FAMILIES) -> DataFrame:
    """Long form of an issue matrix: (Var, family, n) with zero counts left out."""
    long = matrix.select("Var", _pairs([(f, F.col(f)) for f in families], "family", "n"))
    return (long.where(F.col("n").cast("bigint") > 0)
            .select("Var", "family", F.col("n").cast("bigint").alias("n")))


def arg_max(df: DataFrame, label: str, value: str) -> DataFrame:
    """The row with the greatest ``value``; a tie goes to the greatest ``label``.

    One partial/final aggregate of ``max(struct(value, label))``: no sort, no shuffle of rows.
    """
    best = df.agg(F.max(F.struct(F.col(value), F.col(label))).alias("best"))
    return best.select(F.col("best")[label].alias(label), F.col("best")[value].alias(value))


def residual_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` meeting each named condition, as (check, n); one scan."""
    wide = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return wide.select(_pairs([(k, F.col(k)) for k in checks], "check", "n")).select(
        "check", F.col("n").cast("bigint").alias("n"))
