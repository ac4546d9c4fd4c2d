"""Totals over everything that happened to a key up to a point in time.

A window over the whole history of a key puts it in one task, however long it is. Here histories are
cut into months: a window inside each month, and a total of each month that is carried into the
later ones. Only the monthly totals of a key, a few rows, ever meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH, CARRIED = "_month", "_carried"


def so_far(rows: DataFrame, keys: list[str], time: str, value: str, name: str,
           total: Callable[[Column], Column] = F.max,
           add: Callable[[Column, Column], Column] = F.greatest, earlier: bool = False) -> DataFrame:
    """Add ``name``: ``total`` of ``value`` over the rows of the same ``keys`` up to each row's time.

    Rows at the same time count. With ``earlier`` only rows before this one do, and no two rows of a
    key may share a time. ``add`` puts two totals together; with the default, the latest of values
    that begin with their time. Rows with a NULL key or time must be left out before.
    """
    rows = rows.withColumn(MONTH, F.year(time) * 12 + F.month(time))
    month = Window.partitionBy(*keys, MONTH).orderBy(time)
    until = (month.rowsBetween(Window.unboundedPreceding, -1) if earlier
             else month.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy(*keys, MONTH).agg(total(F.col(value)).alias(CARRIED))
               .withColumn(CARRIED, total(F.col(CARRIED)).over(before)))
    own = rows.withColumn(name, total(F.col(value)).over(until))
    both = F.coalesce(add(F.col(name), F.col(CARRIED)), F.col(name), F.col(CARRIED))
    return own.join(carried, [*keys, MONTH]).withColumn(name, both).drop(MONTH, CARRIED)
