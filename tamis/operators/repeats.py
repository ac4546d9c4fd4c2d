"""Tell rows that share their key with others from those that don't, without moving whole rows.

Where few rows are repeated, grouping whole rows moves and holds a table only to give it back
nearly unchanged. Here hashes of the keys are counted first, and most rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.session import stage

KEYS_HELD = 1 << 21  # repeated keys that every task may hold, in about 100 MB
ROWS_A_TASK = 1 << 19
DIGEST = "_digest"


def split_repeated(rows: DataFrame, keys: Sequence[str], within: Column | None = None,
                   ) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``keys`` no other row has, and all that may be repeated.

    NULL equals NULL. Rows that share their keys are always in the second part, beside a few that
    only seem to, so it is to be grouped by ``keys``. Rows outside ``within`` take no part and are in
    the first. With very many repeated keys the second part is everything within, dealt by ``keys``
    so that no task gets more than its share.
    """
    columns = [F.col(f"`{c}`") for c in keys]
    digest = F.xxhash64(*columns)
    hashed = rows.withColumn(DIGEST, digest if within is None else F.when(within, digest))
    repeated = stage(hashed.where(F.col(DIGEST).isNotNull()).groupBy(DIGEST).agg(F.count("*").alias("n"))
                     .where("n > 1").select(DIGEST), "repeated_keys")
    if repeated.count() <= KEYS_HELD:
        held = F.broadcast(repeated)
        alone, several = (hashed.join(held, DIGEST, how) for how in ("left_anti", "left_semi"))
    else:
        alone, several = hashed.where(F.col(DIGEST).isNull()), hashed.where(F.col(DIGEST).isNotNull())
        several = several.repartition(rows.count() // ROWS_A_TASK + 1, *columns)
    return alone.drop(DIGEST), several.drop(DIGEST)
