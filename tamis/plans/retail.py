"""Online retail: clean raw invoice lines and answer revenue, product and customer questions.

``clean_invoice_lines`` parses decimal-comma prices into exact decimals, day-first dates into
timestamps without zone, clamps quantities at zero (keeping the original in ``QuantityRaw``)
and prices each line. Money stays ``decimal`` throughout, so sums do not depend on how rows
fall into partitions. Every question is a grouped aggregate with partial aggregation; the
"for each month, the best X" questions reduce each task's rows to one candidate per month
before the shuffle instead of ranking whole months in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.parse import comma_decimal, day_first_timestamp
from tamis.operators.rank import asc, count_below, desc, sort_by, top_per_group, top_rows
from tamis.session import run_path, stage
from tamis.sources.sinks import write_answers, write_parquet
from tamis.sources.tables import read_table

# Stock codes of gift vouchers start with this text.
GIFT_PREFIX = "gift_0001"
# Stock code of sample lines.
SAMPLE_CODE = "S"
# Manual adjustments: stock codes starting with M, except postage-and-packing pads.
MANUAL_PREFIX = "M"
PADS_CODE = "PADS"


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """Typed invoice lines: decimal prices, timestamps, clamped quantities, line totals."""
    quantity = F.when(F.col("Quantity") >= 0, F.col("Quantity")).otherwise(F.lit(0))
    price = comma_decimal("UnitPrice", 18, 4)
    return raw.select(
        "InvoiceNo", "StockCode", "Description",
        quantity.alias("Quantity"),
        F.col("Quantity").alias("QuantityRaw"),
        day_first_timestamp("InvoiceDate").alias("InvoiceDate"),
        price.alias("UnitPrice"),
        "CustomerID", "Country",
    ).withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice"))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_invoice_lines(read_table(spark, root, "invoice_lines"))


def retail_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the invoice lines, write them to ``out/invoice_lines`` and return that table."""
    out = out or run_path(spark, "retail")
    path = write_parquet(cleaned(spark, root), f"{out}/invoice_lines")
    return spark.read.parquet(path)


def _month() -> Column:
    return F.month("InvoiceDate")


def _hour() -> Column:
    return F.hour("InvoiceDate")


def gift_total(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("StockCode").startswith(GIFT_PREFIX)).agg(
        F.sum("TotalPrice").cast("decimal(38,4)").alias("gift_revenue"))


def gift_by_month(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("StockCode").startswith(GIFT_PREFIX))
            .groupBy(_month().alias("month"))
            .agg(F.sum("TotalPrice").cast("decimal(38,4)").alias("gift_revenue")))


def code_s_total(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("StockCode") == SAMPLE_CODE).agg(
        F.sum("TotalPrice").cast("decimal(38,4)").alias("samples_revenue"))


def top_product(lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("Description").agg(
        F.sum("Quantity").cast("bigint").alias("Quantity"))
    return top_rows(totals, [desc("Quantity"), asc("Description")], 1)


def top_product_by_month(lines: DataFrame) -> DataFrame:
    totals = lines.groupBy(_month().alias("month"), "Description").agg(
        F.sum("Quantity").cast("bigint").alias("Quantity"))
    return top_per_group(totals, ["month"], [desc("Quantity"), asc("Description")],
                         ["Description", "Quantity"])


def _rounded_revenue(lines: DataFrame, key, name: str) -> DataFrame:
    return lines.groupBy(key.alias(name)).agg(
        F.round(F.sum("TotalPrice"), 2).cast("decimal(38,2)").alias("revenue"))


def top_hour(lines: DataFrame) -> DataFrame:
    return top_rows(_rounded_revenue(lines, _hour(), "hour"), [desc("revenue"), asc("hour")], 1)


def top_month(lines: DataFrame) -> DataFrame:
    return top_rows(_rounded_revenue(lines, _month(), "month"),
                    [desc("revenue"), asc("month")], 1)


def top_code_by_month(lines: DataFrame) -> DataFrame:
    totals = lines.groupBy(_month().alias("month"), "StockCode").agg(
        F.sum("TotalPrice").cast("decimal(38,4)").alias("revenue"))
    return top_per_group(totals, ["month"], [desc("revenue"), asc("StockCode")],
                         ["StockCode", "revenue"])


def lines_by_country(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("Country").agg(F.count("TotalPrice").alias("lines"))
    return sort_by(counts, [desc("lines"), asc("Country")])


def returns_by_country(lines: DataFrame) -> DataFrame:
    code = F.col("StockCode")
    returns = lines.where(code.startswith(MANUAL_PREFIX) & (code != PADS_CODE)
                          & (F.col("QuantityRaw") < 0))
    counts = returns.groupBy("Country").agg(F.count("TotalPrice").alias("lines"))
    return sort_by(counts, [desc("lines"), asc("Country")])


def invoice_max_price(lines: DataFrame) -> DataFrame:
    top = lines.groupBy("InvoiceNo").agg(F.max("UnitPrice").alias("max_unit_price"))
    return sort_by(top, [desc("max_unit_price"), asc("InvoiceNo")])


def invoice_lines(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("InvoiceNo").agg(F.count("UnitPrice").alias("lines"))
    return sort_by(counts, [desc("lines"), asc("InvoiceNo")])


def customer_lines(lines: DataFrame) -> DataFrame:
    counts = (lines.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
              .agg(F.count("UnitPrice").alias("lines")))
    return sort_by(counts, [desc("lines"), asc("CustomerID")])


def country_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Revenue per country and month of the year; lines without a readable date form a group."""
    return lines.groupBy("Country", _month().alias("month")).agg(
        F.sum("TotalPrice").cast("decimal(38,4)").alias("revenue"))


# Share of all baskets, in percent, that a pair of products must reach.
PAIR_PERCENT = 1


def bought_together(raw: DataFrame, percent: int = PAIR_PERCENT) -> DataFrame:
    """Pairs of products that at least ``percent`` percent of all baskets hold, with their lift.

    A basket is an invoice with its lines of positive quantity. A pair cannot be more frequent than
    either product, so rare products are left out before products are paired; what is left of a
    basket has at most as many products as are frequent overall.
    """
    items = stage(raw.where(F.col("Quantity") > 0).select("InvoiceNo", "StockCode").distinct(),
                  "basket_items")
    total = items.agg(F.count_distinct("InvoiceNo")).first()[0]
    enough = 100 * F.col("baskets") >= percent * total
    held = items.groupBy("StockCode").agg(F.count("*").alias("baskets")).where(enough)
    held = stage(held, "frequent_products")
    kept = items.join(held, "StockCode", "left_semi")
    first = kept.select("InvoiceNo", F.col("StockCode").alias("code_a"))
    second = kept.select("InvoiceNo", F.col("StockCode").alias("code_b"))
    pairs = (first.join(second, "InvoiceNo").where(F.col("code_a") < F.col("code_b"))
             .groupBy("code_a", "code_b").agg(F.count("*").alias("baskets")).where(enough))
    in_a = held.select(F.col("StockCode").alias("code_a"), F.col("baskets").alias("a"))
    in_b = held.select(F.col("StockCode").alias("code_b"), F.col("baskets").alias("b"))
    lift = F.col("baskets") * float(total) / (F.col("a").cast("double") * F.col("b"))
    return pairs.join(in_a, "code_a").join(in_b, "code_b").select(
        "code_a", "code_b", "baskets", lift.alias("lift"))


CANCELLED = "C"  # first letter of the numbers of cancelled invoices, in either case
SCORES = 5


def customer_scores(lines: DataFrame) -> DataFrame:
    """How recently, how often and for how much each known customer bought, scored from 1 to 5.

    A score tells which fifth of all customers does worse on that measure, so equal values get
    equal scores. Customers without a readable date are the least recent.
    """
    number = F.col("InvoiceNo")
    cancelled = number.startswith(CANCELLED) | number.startswith(CANCELLED.lower())
    sold = lines.where(F.col("CustomerID").isNotNull() & ~F.coalesce(cancelled, F.lit(False)))
    customers = stage(sold.groupBy("CustomerID").agg(
        F.max("InvoiceDate").cast("date").alias("latest"),
        F.count_distinct("InvoiceNo").alias("frequency"),
        F.coalesce(F.sum("TotalPrice"), F.lit(0)).cast("decimal(38,4)").alias("monetary")), "customers")
    total, today = customers.agg(F.count("*"), F.max("latest")).first()
    scored = customers
    for value, score in (("latest", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        below = count_below(customers, value).withColumnRenamed(value, "value")
        points = 1 + F.floor(SCORES * F.col("below") / F.lit(total))
        scored = (scored.join(below, F.col(value).eqNullSafe(F.col("value")))
                  .withColumn(score, points.cast("int")).drop("value", "below"))
    recency = F.date_diff(F.lit(today).cast("date"), "latest")
    return scored.select("CustomerID", recency.alias("recency_days"), "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def unreadable(raw: DataFrame) -> DataFrame:
    """Raw lines with ``bad_price`` and ``bad_date``: text is given but cleaning cannot read it."""
    return raw.withColumns({
        "bad_price": F.col("UnitPrice").isNotNull() & comma_decimal("UnitPrice", 18, 4).isNull(),
        "bad_date": F.col("InvoiceDate").isNotNull() & day_first_timestamp("InvoiceDate").isNull(),
    })


QUESTIONS = {
    "rt_gift_total": gift_total,
    "rt_gift_by_month": gift_by_month,
    "rt_code_s_total": code_s_total,
    "rt_top_product": top_product,
    "rt_top_product_by_month": top_product_by_month,
    "rt_top_hour": top_hour,
    "rt_top_month": top_month,
    "rt_top_code_by_month": top_code_by_month,
    "rt_lines_by_country": lines_by_country,
    "rt_returns_by_country": returns_by_country,
    "rt_invoice_max_price": invoice_max_price,
    "rt_invoice_lines": invoice_lines,
    "rt_customer_lines": customer_lines,
}


def _job(question):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return question(cleaned(spark, root))
    job.__doc__ = question.__doc__
    return job


rt_gift_total = _job(gift_total)
rt_gift_by_month = _job(gift_by_month)
rt_code_s_total = _job(code_s_total)
rt_top_product = _job(top_product)
rt_top_product_by_month = _job(top_product_by_month)
rt_top_hour = _job(top_hour)
rt_top_month = _job(top_month)
rt_top_code_by_month = _job(top_code_by_month)
rt_lines_by_country = _job(lines_by_country)
rt_returns_by_country = _job(returns_by_country)
rt_invoice_max_price = _job(invoice_max_price)
rt_invoice_lines = _job(invoice_lines)
rt_customer_lines = _job(customer_lines)


rt_country_revenue_by_month = _job(country_revenue_by_month)
rt_customer_rfm = _job(customer_scores)


def rt_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products often bought on the same invoice, for recommendations and bundles."""
    return bought_together(read_table(spark, root, "invoice_lines"))


def retail_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the raw lines into ``out/accepted`` and ``out/rejected``; return the rejected ones.

    Rejected lines have a price or date that cleaning cannot read and would drop from revenue.
    """
    out = out or run_path(spark, "retail_quarantine")
    lines = unreadable(read_table(spark, root, "invoice_lines"))
    bad = F.col("bad_price") | F.col("bad_date")
    write_parquet(lines.where(~bad).drop("bad_price", "bad_date"), f"{out}/accepted")
    return spark.read.parquet(write_parquet(lines.where(bad), f"{out}/rejected"))


def retail_answers(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the cleaned lines; return the answer to each question by name."""
    lines = retail_clean(spark, root, f"{out}/cleaned")
    return {name: question(lines) for name, question in QUESTIONS.items()}


def retail_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole retail job: clean once, persist, answer all thirteen questions.

    Each answer is written to ``out/answers/NAME``; returns (report, rows).
    """
    out = out or run_path(spark, "retail_report")
    return write_answers(spark, retail_answers(spark, root, out), f"{out}/answers")
