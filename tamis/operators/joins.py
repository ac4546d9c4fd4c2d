"""Lookups, group statistics and star joins.

Every join here is a left outer equi-join, so a fact row is never lost and a NULL key matches
nothing. No join is forced to broadcast: dimension sides are small and adaptive execution
switches a join to broadcast once it has measured the side it would ship
(``spark.sql.autoBroadcastJoinThreshold``). When a dimension is not small, the join stays a
shuffled join, and adaptive skew handling splits hot fact keys such as a busy origin airport.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Rename every column to ``name + suffix``."""
    return df.toDF(*[f"{c}{suffix}" for c in df.columns])


def group_statistic(df: DataFrame, keys: Sequence[str], measure: Column, name: str
                    ) -> DataFrame:
    """``keys`` plus one aggregate column ``name`` per distinct non-NULL key combination."""
    cond = None
    for k in keys:
        test = F.col(k).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond).groupBy(*keys).agg(measure.alias(name))


def attach_group_statistic(df: DataFrame, keys: Sequence[str], measure: Column, name: str
                           ) -> DataFrame:
    """Add column ``name``: the aggregate ``measure`` over the rows sharing ``keys``.

    Aggregate first, then join back on the keys. The aggregate has one row per group, so the
    join ships little and cannot multiply rows; rows with a NULL key get NULL.
    """
    stats = group_statistic(df, keys, measure, name)
    return df.join(stats, list(keys), "left")


@dataclass(frozen=True)
class Role:
    """A dimension playing one role in a star: join ``fact_key`` to ``dim_key``."""

    dim: DataFrame
    fact_key: str
    dim_key: str
    suffix: str


def star_join(fact: DataFrame, fact_suffix: str, roles: Sequence[Role]) -> DataFrame:
    """Left-join the fact to each dimension role, tagging every column with its role suffix.

    A fact row without a match keeps one row with NULL dimension columns; a dimension key
    present k times yields k rows, as in any equi-join.
    """
    out = suffix_columns(fact, fact_suffix)
    for role in roles:
        dim = suffix_columns(role.dim, role.suffix)
        out = out.join(
            dim,
            out[f"{role.fact_key}{fact_suffix}"] == dim[f"{role.dim_key}{role.suffix}"],
            "left",
        )
    return out
