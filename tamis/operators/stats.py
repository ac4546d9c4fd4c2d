"""Correlation and column profiles.

Both are global or per-column aggregates with partial aggregation, so every task reduces
its share to a few numbers before anything moves.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pearson(x: Column, y: Column) -> Column:
    """Sample Pearson r; NULL for fewer than two rows or a zero variance.

    ``covar_samp`` and ``var_samp`` use Spark's streaming (Welford) updates, which stay exact
    for a constant column, and ``try_divide`` turns a zero denominator into NULL instead of
    an ANSI error.
    """
    return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``r`` over rows where both are non-NULL, ``n_pairs``, and ``r_zero_filled``.

    ``r_zero_filled`` counts every NULL as 0 over all rows, as a plain ``DataFrame.corr`` on
    data with zeros for missing values would.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xp = F.when(both, F.col(x).cast("double"))
    yp = F.when(both, F.col(y).cast("double"))
    xz = F.coalesce(F.col(x).cast("double"), F.lit(0.0))
    yz = F.coalesce(F.col(y).cast("double"), F.lit(0.0))
    return df.agg(
        _pearson(xp, yp).alias("r"),
        F.count_if(both).cast("bigint").alias("n_pairs"),
        _pearson(xz, yz).alias("r_zero_filled"),
    )


# Binary logarithm of the registers of a column's sketch; about 1% typical error, and exact for
# the few values of a category column.
SKETCH_BITS = 14


def _cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` to (column_name, v) text cells, inside the scan stage."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
        for c in columns
    ])))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table_name, column_name): ``rows``, ``nulls`` and ``distinct_approx``.

    Each table is scanned once. Its cells are aggregated per column name, so a task keeps one small
    sketch of distinct non-NULL values per column however many rows or columns there are. Values
    are prefixed, because a sketch ignores empty text.
    """
    parts = [_cells(df, df.columns).groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(
            F.concat(F.lit("v"), "v"), F.lit(SKETCH_BITS))), F.lit(0)).alias("distinct_approx"),
    ).select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "distinct_approx")
        for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
