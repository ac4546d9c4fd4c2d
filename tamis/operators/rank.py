"""Top rows overall and per group.

``top_rows`` is a sort with a limit, which Spark runs as a per-partition top-k followed by a
merge of k rows per partition. ``top_per_group`` keeps the best row of each group with one
partial/final aggregate of ``min(struct(sort keys, payload))`` instead of a window: each task
reduces its rows to one per group before the shuffle, so a group holding a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tamis.session import stage


@dataclass(frozen=True)
class Order:
    """One sort key: ascending or descending, NULLs first or last."""

    column: str
    descending: bool = False
    nulls_last: bool = True

    def sort_expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def sort_by(df: DataFrame, order: Sequence[Order]) -> DataFrame:
    return df.orderBy(*[o.sort_expr() for o in order])


def top_rows(df: DataFrame, order: Sequence[Order], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (fewer when the input is smaller)."""
    return sort_by(df, order).limit(k)


def count_below(df: DataFrame, column: str) -> DataFrame:
    """``column`` and ``below``: for each distinct value, how many rows of ``df`` hold a smaller one.

    NULL is the smallest value. Equal values are counted first and the distinct ones dealt out in
    ranges, so that each task adds up its own range and only one total per range is gathered.
    """
    order = F.col(column).asc_nulls_first()
    held = df.groupBy(column).agg(F.count("*").alias("n")).repartitionByRange(order)
    held = stage(held.withColumn("range", F.spark_partition_id()), "value_ranges")
    totals = held.groupBy("range").agg(F.sum("n").alias("total"))
    before = F.sum("total").over(Window.orderBy("range")) - F.col("total")
    inside = F.sum("n").over(Window.partitionBy("range").orderBy(order)) - F.col("n")
    return (held.withColumn("inside", inside).join(totals.withColumn("before", before), "range")
            .select(column, (F.col("before") + F.col("inside")).alias("below")))


def _ascending_keys(df: DataFrame, order: Sequence[Order]) -> list[Column]:
    """Non-NULL struct fields whose ascending order is ``order``.

    Each key becomes a NULL indicator followed by its value; descending keys are negated, so
    they must be numeric.
    """
    fields = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, o in enumerate(order):
        c = F.col(o.column)
        null_rank = c.isNull() if o.nulls_last else c.isNotNull()
        fields.append(null_rank.alias(f"_n{i}"))
        if o.descending:
            if not isinstance(types[o.column], NumericType):
                raise TypeError(f"descending per-group key {o.column} must be numeric")
            fields.append((-c).alias(f"_v{i}"))
        else:
            fields.append(c.alias(f"_v{i}"))
    return fields


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
                  payload: Sequence[str]) -> DataFrame:
    """For each group of ``keys``, the ``payload`` of its first row in ``order``.

    Ties beyond ``order`` are broken by the payload columns, ascending.
    """
    fields = _ascending_keys(df, order)
    fields += [F.col(p).alias(f"_p{i}") for i, p in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[f"_p{i}"].alias(p) for i, p in enumerate(payload)])
