"""CSV extracts, quarantined invoice lines and jobs called twice, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tamis.plans.crime import crime_rate_errors
from tamis.plans.retail import retail_clean, retail_quarantine
from tamis.sources.tables import (
    CSV_FORMAT, INVOICE_LINES_SCHEMA, PLANES_SCHEMA, read_csv_exact, text_schema,
)


def _lines(spark, root):
    rows = [("1", "A", "a", 1, "1/2/2011 9:05", "2,5", 7, "X"),
            ("2", "A", "a", 1, "31/2/2011 9:05", "2,5", 7, "X"),
            ("3", "A", "a", 1, "1/2/2011 9:05", "1.234,5", 7, "X"),
            ("3", "A", "a", 1, "1/2/2011 9:05", "1.234,5", 7, "X"),
            ("4", "A", "a", 1, "1/2/2011 9:05\n", "", 7, "X"),
            ("5", "A", "a", 1, None, None, 7, "X")]
    spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).write.parquet(f"{root}/invoice_lines.parquet")


def test_quarantine_splits_the_lines(spark, scratch):
    _lines(spark, scratch)
    rejected = retail_quarantine(spark, scratch, f"{scratch}/out")
    assert sorted((r.InvoiceNo, r.bad_price, r.bad_date) for r in rejected.collect()) == [
        ("2", False, True), ("3", True, False), ("3", True, False), ("4", True, True)]
    accepted = spark.read.parquet(f"{scratch}/out/accepted")
    assert sorted(r.InvoiceNo for r in accepted.collect()) == ["1", "5"]
    assert accepted.columns == INVOICE_LINES_SCHEMA.names


def test_a_second_call_leaves_the_first_result_readable(spark, scratch):
    _lines(spark, scratch)
    first = retail_clean(spark, scratch)
    retail_clean(spark, scratch)
    assert first.count() == 6


# Made-up cells that careless readers and writers change.
AWKWARD = [None, "", " ", " a ", "\ta\t", "a,b", '"', 'a "b" c', '""', "\\", "a\\", '\\"', "a\nb", "a\r\nb",
           "a\rb", "\n", "#a", "NULL", "null", "\u00e9\U0001f600", "-5", "'", ",", "\\N"]


def test_csv_extracts_keep_every_value(spark, scratch):
    n = len(AWKWARD)
    rows = [tuple(AWKWARD[(i + j) % n] for j in range(9)) for i in range(n)] + [(None,) * 9] * 2
    spark.createDataFrame(rows, PLANES_SCHEMA).write.options(**CSV_FORMAT).csv(f"{scratch}/planes")
    for schema in (PLANES_SCHEMA, None):
        read = read_csv_exact(spark, f"{scratch}/planes", schema)
        assert read.schema == PLANES_SCHEMA
        assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, rows))


def test_csv_extracts_with_other_headers_fail(spark, scratch):
    spark.createDataFrame([("a", "b")], "y string, x string").write.options(**CSV_FORMAT).csv(
        f"{scratch}/t")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_exact(spark, f"{scratch}/t", text_schema(["x", "y"])).collect()


def test_crime_model_learns_a_linear_rate(spark):
    rows = spark.range(400).select(
        F.lit("Elm").alias("communityname"), F.lit("1").alias("state"), F.lit("?").alias("county"),
        F.lit("?").alias("community"), F.concat(F.lit(" "), F.col("id") % 4).alias("fold"),
        F.when(F.col("id") % 9 > 0, F.col("id") * 37 % 101 / 100).cast("string").alias("x"), F.lit("?").alias("unknown"))
    rows = rows.withColumn("ViolentCrimesPerPop", F.coalesce("x", F.lit("?")))
    found = crime_rate_errors(rows).orderBy("fold").collect()
    assert [r.fold for r in found] == ["0", "1", "2", "3"]
    assert all(r.rmse < r.baseline_rmse / 2 and r.n_train + r.n_test == 355 for r in found)
    alone = crime_rate_errors(rows.where(F.col("fold") == " 0")).collect()
    assert [(r.n_train, r.rmse, r.baseline_rmse) for r in alone] == [(0, None, None)]
    assert crime_rate_errors(rows.limit(0)).collect() == []
