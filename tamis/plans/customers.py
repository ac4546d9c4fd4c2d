"""Follow customers through their purchases: returns and their sales, customers who come back, and
products bought one after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.parse import day_first_timestamp
from tamis.operators.history import so_far
from tamis.plans.retail import CANCELLED, cleaned
from tamis.session import stage
from tamis.sources.tables import read_table


def _cancelled() -> Column:
    return F.coalesce(F.upper(F.substring("InvoiceNo", 1, 1)) == CANCELLED, F.lit(False))


def _dated(raw: DataFrame) -> DataFrame:
    """Lines of known customers with a quantity and a readable date."""
    lines = raw.withColumn("at", day_first_timestamp("InvoiceDate"))
    return lines.where(F.col("CustomerID").isNotNull() & F.col("Quantity").isNotNull()
                       & F.col("at").isNotNull())


def _node(level: Column, prefix: Column) -> Column:
    return level.cast("bigint") * (1 << 33) + prefix


def _ranges_below(units: Column) -> Column:
    """Ranges of numbers that hold ``units`` and lie above some other number.

    ``units`` is above a number if the first bit in which they differ is set in ``units``. So there is
    a range for each set bit, named by the bits down to it, and one for ``units`` itself.
    """
    held = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda b: F.getbit(units, b) == 1)
    ranges = F.transform(held, lambda b: _node(b, F.call_function("shiftright", units, b)))
    return F.array_append(ranges, _node(F.lit(-1), units))


def _ranges_from(units: Column) -> Column:
    """The ranges that together hold ``units`` and every larger number, none of them twice."""
    clear = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda b: F.getbit(units, b) == 0)
    ranges = F.transform(clear, lambda b: _node(b, F.call_function("shiftright", units, b) + 1))
    return F.array_append(ranges, _node(F.lit(-1), units))


def matched_returns(raw: DataFrame) -> DataFrame:
    """The latest sale each returned item can come from, from raw invoice lines.

    The sale is of the same customer and product, no later than the return and of at least as many
    units; of several at one time, the smallest invoice number. Returns without one keep NULL, and
    repeated lines count once.

    Sales and returns form one history for each range of units, in which a return takes the latest
    sale before it. Sales and returns are never paired, however many a customer has.
    """
    lines = _dated(raw)
    key = ["CustomerID", "StockCode"]
    units = F.abs(F.col("Quantity").cast("bigint"))
    returns = lines.where((F.col("Quantity") < 0) & _cancelled()).select(
        *key, "at", F.struct("InvoiceNo", "Quantity").alias("returned"),
        F.explode(_ranges_from(units)).alias("range")).distinct()
    sales = (lines.where("Quantity > 0")
             .select(*key, "at", "InvoiceNo", F.explode(_ranges_below(units)).alias("range"))
             .groupBy(*key, "range", "at").agg(F.min("InvoiceNo").alias("invoice"))
             .select(*key, "range", "at", F.struct("at", "invoice").alias("sale")))
    found = so_far(returns.unionByName(sales, allowMissingColumns=True), [*key, "range"], "at",
                   "sale", "latest").where(F.col("returned").isNotNull())
    # Each range has its own latest sale; of those at the same time, the smallest number counts.
    back = F.timestamp_diff("SECOND", F.col("latest.at"), F.col("at"))
    best = found.groupBy(*key, "at", "returned").agg(
        F.min(F.when(F.col("latest").isNotNull(), F.struct(
            back.alias("back"), "latest.invoice", "latest.at"))).alias("sale"))
    return best.select(
        "returned.InvoiceNo", "StockCode", "CustomerID", F.col("at").alias("returned_at"),
        "returned.Quantity", F.col("sale.invoice").alias("sale_invoice"),
        F.col("sale.at").alias("sold_at"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many of the customers won in each month buy again in each later month.

    From cleaned invoice lines, without cancellations. Lines are reduced to one row for each
    customer and month, with the customer's first month beside it.
    """
    months = lines.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()
                         & ~_cancelled()).select(
        "CustomerID", F.trunc("InvoiceDate", "month").alias("month")).distinct()
    active = months.groupBy("CustomerID").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counted = (active.select("cohort", F.explode("months").alias("month"))
               .groupBy("cohort", "month").agg(F.count("*").alias("customers")))
    sizes = counted.where("month = cohort").select("cohort", F.col("customers").alias("cohort_size"))
    return counted.join(sizes, "cohort").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"),
        "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def purchase_sequences(raw: DataFrame, least: int = 10, share: float = 0.25) -> DataFrame:
    """Products that many customers buy one after another, each on a later date than the one before.

    A sequence counts when at least ``least`` customers, and ``share`` of all, follow it. Sequences
    grow by one product a round. Each customer who follows one is kept with the earliest date at
    which it is complete, as whatever can come next comes after that one. A product that too few buy
    is left out at once, so a customer's purchases are at most the frequent products' dates.
    """
    bought = stage(_dated(raw).where("Quantity > 0").select(
        F.col("CustomerID").alias("customer"), F.col("StockCode").alias("product"), "at").distinct(),
        "purchases")
    total = bought.agg(F.count_distinct("customer")).first()[0]
    enough = F.col("customers") >= max(least, share * total)

    def frequent(followed: DataFrame) -> DataFrame:
        return followed.groupBy("products").agg(F.count("*").alias("customers")).where(enough)

    first = bought.groupBy("customer", F.array("product").alias("products")).agg(F.min("at").alias("done"))
    popular = frequent(first)
    followed = stage(first.join(popular, "products", "left_semi"), "sequences")
    later = stage(bought.join(popular.select(F.col("products")[0].alias("product")), "product",
                              "left_semi"), "popular_purchases")
    found = popular.limit(0)
    while not followed.isEmpty():
        longer = (followed.join(later, "customer").where("at > done")
                  .groupBy("customer", F.array_append("products", F.col("product")).alias("products"))
                  .agg(F.min("at").alias("done")))
        longer = stage(longer, "longer_sequences")
        counted = stage(frequent(longer), "frequent_sequences")
        found = found.unionByName(counted)
        followed = stage(longer.join(counted, "products", "left_semi"), "sequences")
    return found


def rt_returns_matched(spark: SparkSession, root: str) -> DataFrame:
    """The sale that each returned item comes from, and the returns that match none."""
    return matched_returns(read_table(spark, root, "invoice_lines"))


def rt_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """What share of each month's new customers buys again later."""
    return cohort_retention(cleaned(spark, root))


def rt_purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """What many customers buy next, and after that."""
    return purchase_sequences(read_table(spark, root, "invoice_lines"))
