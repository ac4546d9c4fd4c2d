"""Show how far the numbers of an extract move from month to month, to notice faulty extracts.

Each month of a column is summarised once, in a quantile sketch of a few kilobytes that is stored.
Sketches of the same month merge, so a later extract adds its own and no earlier one is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.plans.aviation_repair import typed_flights
from tamis.plans.retail import clean_invoice_lines
from tamis.session import run_path, source_key
from tamis.sources.sinks import write_parquet
from tamis.sources.tables import read_table

FLIGHT_NUMBERS = ("dep_delay", "arr_delay", "air_time", "distance")
INVOICE_NUMBERS = {"Quantity": "QuantityRaw", "UnitPrice": "UnitPrice"}
# Months are compared at this many quantiles each, so a share is off by up to 0.00125, and by about
# 0.003 more when the sketch had to thin out its values.
POINTS = 400
SKETCH_SIZE = 1000


def month_summaries(rows: DataFrame, table: str, date: Column, numbers: dict[str, Column]) -> DataFrame:
    """Rows, values and a quantile sketch for each month and each of ``numbers``, in one scan."""
    dated = rows.select(F.trunc(date, "month").alias("month"),
                        *[c.cast("double").alias(name) for name, c in numbers.items()])
    columns = F.array(*[F.struct(
        F.lit(name).alias("column_name"), F.count(name).alias("known"),
        F.kll_sketch_agg_double(name, SKETCH_SIZE).alias("sketch")) for name in numbers])
    found = dated.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count("*").alias("rows"), columns.alias("columns"))
    return found.select(F.lit(table).alias("table_name"), "month", "rows", F.inline("columns"))


def extract_summaries(flights: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """The summaries of raw flights and invoice lines; missing flight times are not filled in."""
    return month_summaries(
        typed_flights(flights), "flights", F.col("dep_datetime"), {c: F.col(c) for c in FLIGHT_NUMBERS}
    ).unionByName(month_summaries(
        clean_invoice_lines(invoice_lines), "invoice_lines", F.col("InvoiceDate"),
        {name: F.col(c) for name, c in INVOICE_NUMBERS.items()}))


def monthly_drift(summaries: DataFrame) -> DataFrame:
    """How far each month's values lie from those of the month before.

    ``drift`` is the greatest difference between the shares of values up to any number, from 0 to 1,
    and NULL where either month has no value.
    """
    key = ["table_name", "column_name"]
    months = summaries.groupBy(*key, "month").agg(
        F.sum("rows").alias("rows"), F.sum("known").alias("known"),
        F.kll_merge_agg_double(F.when(F.col("known") > 0, F.col("sketch"))).alias("sketch"))
    before = months.where("known > 0").select(
        *key, F.add_months("month", 1).alias("month"), F.col("sketch").alias("earlier"))
    ranks = F.lit([(i + 0.5) / POINTS for i in range(POINTS)])
    both = (months.join(before, [*key, "month"], "left")
            .withColumn("comparable", (F.col("known") > 0) & F.col("earlier").isNotNull())
            .withColumns({name: F.when(F.col("comparable"), F.kll_sketch_get_quantile_double(c, ranks))
                          for name, c in (("now", "sketch"), ("then", "earlier"))}))

    def up_to(points: str, x: Column) -> Column:
        return F.size(F.filter(points, lambda p: p <= x))

    drift = F.array_max(F.transform(F.array_distinct(F.concat("now", "then")), lambda x: F.abs(
        up_to("now", x) - up_to("then", x)))) / POINTS
    return both.select("table_name", "column_name", "month", "rows",
                       (F.col("rows") - F.col("known")).alias("missing"),
                       F.when(F.col("comparable"), drift).alias("drift"))


def extracts_monthly_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summarise the extracts in ``root`` and compare all months summarised in ``out`` so far.

    Give the same ``out`` for each new extract; one that is given again replaces its own summaries.
    """
    out = out or run_path(spark, "month_summaries")
    summaries = extract_summaries(read_table(spark, root, "flights"),
                                  read_table(spark, root, "invoice_lines"))
    write_parquet(summaries, f"{out}/extract={source_key(root)}")
    return monthly_drift(spark.read.schema(summaries.schema).parquet(out))
