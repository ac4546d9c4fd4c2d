"""Find the groups of people, by any combination of attributes, with unusual shares of high incomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.plans.census import HIGH_INCOME, cleaned
from tamis.session import stage

ATTRIBUTES = ("workclass", "education", "marital_status", "occupation", "relationship", "race",
              "sex", "native_country")


def unusual_groups(people: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, least: int = 30,
                   percent: int = 1, top: int = 50) -> DataFrame:
    """The ``top`` groups, and their ties, whose share of high incomes differs most from everyone's.

    A group has one value for each of some attributes, at least ``least`` people and ``percent``
    percent of all; groups that an attribute doesn't narrow down are left out. NULL stands for an
    attribute that doesn't set the group. From cleaned census rows.

    People are counted by profile first, without values too rare for any group. The cube over all
    combinations then reads a few profiles instead of all people.
    """
    counts = (F.count("*").alias("people"), F.count_if(F.col("income").contains(HIGH_INCOME)).alias("high"))
    profiles = stage(people.groupBy(*attributes).agg(*counts), "census_profiles")
    total, high = profiles.agg(F.sum("people"), F.sum("high")).first()
    if not total:
        total = high = 0
    enough = (F.col("people") >= least) & (100 * F.col("people") >= percent * total)
    sums = (F.sum("people").alias("people"), F.sum("high").alias("high"))
    for c in attributes:
        common = profiles.groupBy(c).agg(F.sum("people").alias("people")).where(enough)
        common = F.broadcast(common.select(F.col(c).alias("value")))  # at most 100 / percent values
        profiles = profiles.join(common, F.col(c) == F.col("value"), "left").drop(c).withColumnRenamed("value", c)
    profiles = profiles.groupBy(*attributes).agg(*sums)
    # A cell is named by its values in order; one that is not set has none.
    used = [F.grouping(c) == 0 for c in attributes]
    cells = profiles.cube(*attributes).agg(*sums, F.array(*used).alias("used")).where(enough)
    for i, c in enumerate(attributes):
        cells = cells.where(F.col(c).isNotNull() | ~F.col("used")[i])
    groups = stage(cells.select(F.array(*attributes).alias("cell"), "people", "high"), "census_groups")
    places = F.sequence(F.lit(0), F.lit(len(attributes) - 1))
    wider = groups.select("cell", "people", F.explode(F.filter(
        places, lambda i: F.get("cell", i).isNotNull())).alias("left_out"))
    wider = wider.select("cell", "people", F.transform("cell", lambda v, i: F.when(
        i != F.col("left_out"), v)).alias("wider"))
    same = wider.join(groups.select(F.col("cell").alias("wider"), F.col("people").alias("more")), "wider")
    same = same.where(F.exists("wider", lambda v: v.isNotNull()) & (F.col("people") == F.col("more")))
    # The distance from everyone's share, times all people: whole numbers up to the last division.
    distance = F.abs(F.col("high") * total - F.col("people") * high) / F.col("people")
    named = groups.where(F.exists("cell", lambda v: v.isNotNull())).join(
        same.select("cell"), "cell", "left_anti").withColumn("distance", distance)
    named = stage(named, "census_named_groups")
    last = named.orderBy(F.desc("distance")).limit(top).agg(F.min("distance")).first()[0]
    share = F.col("high") / F.col("people")
    return named.where(F.col("distance") >= F.lit(last)).select(
        *[F.col("cell")[i].alias(c) for i, c in enumerate(attributes)], "people",
        F.col("high").alias("high_income"), share.alias("share"),
        (share - F.lit(high / total if total else None)).alias("difference"))


def ce_income_subgroups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of people who earn much more or much less often over 50K than everyone."""
    return unusual_groups(cleaned(spark, root))
