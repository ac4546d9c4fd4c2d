"""Readers and writers: CSV extracts with and without a schema, flag CSV, fixed schemas.

All rows here are made up for the tests, malformed values included on purpose.
"""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tamis.plans import crime
from tamis.sources import sinks
from tamis.sources.sinks import roundtrip, same_rows, write_flags_csv, write_parquet
from tamis.sources.tables import (
    INVOICE_LINES_SCHEMA,
    read_csv_text,
    read_csv_typed,
    read_table,
)


def test_typed_csv_turns_bad_cells_into_null(spark, scratch):
    path = f"{scratch}/invoices.csv"
    with open(path, "w") as f:
        f.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,"
                "Country\n536365,85123A,bolt,6,1/12/2010 8:26,\"2,55\",17850,France\n"
                "536366,S,ring,two,1/12/2010 8:28,1,,France\n")
    rows = read_csv_typed(spark, path, INVOICE_LINES_SCHEMA).orderBy("InvoiceNo").collect()
    assert [(r["Quantity"], r["UnitPrice"], r["CustomerID"]) for r in rows] == [
        (6, "2,55", 17850), (None, "1", None)]


def test_text_csv_keeps_every_column_as_text(spark, scratch):
    path = f"{scratch}/communities.csv"
    with open(path, "w") as f:
        f.write("communityname,population,PolicOperBudg\nElmtown,0.2,?\nAshcity, 0.5 ,\n")
    df = read_csv_text(spark, path)
    assert [t for _, t in df.dtypes] == ["string", "string", "string"]
    ranked = crime.rank_by_max(crime.clean_communities(df), "population").collect()
    assert [(r["communityname"], r["population"]) for r in ranked] == [
        ("Ashcity", 0.5), ("Elmtown", 0.2)]


def test_flag_csv_holds_only_flags(spark, scratch):
    df = spark.createDataFrame([("PDX", None, None), ("PD", "F", None)],
                               "faa string, qa_faa string, qa_name string")
    write_flags_csv(df, f"{scratch}/flags", files=1)
    lines = open(glob.glob(f"{scratch}/flags/*.csv")[0]).read().splitlines()
    assert lines[0] == "qa_faa,qa_name" and sorted(lines[1:]) == [",", "F,"]


def test_same_rows_counts_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert same_rows(a, a).collect()[0]["same"] is True
    assert same_rows(a, b).collect()[0]["same"] is False
    assert same_rows(a, b.limit(2)).collect()[0]["same"] is False


def test_roundtrip_compares_the_rows_it_wrote(spark, scratch):
    drawn = spark.range(50).select(F.expr("uuid()").alias("drawn at each reading"))
    assert roundtrip(spark, drawn, f"{scratch}/once").collect() == [(50, True)]
    assert roundtrip(spark, drawn.limit(0), f"{scratch}/none", files=1).collect() == [(0, True)]


@pytest.mark.parametrize("stored", [
    [(None, "x"), ("y", "y")], [("x", None)], [("x", None), ("y", "y"), ("y", "y")], [("x", None), ("y", "z")]])
def test_roundtrip_notices_other_rows(spark, scratch, monkeypatch, stored):
    rows = spark.createDataFrame([("x", None), ("y", "y")], "a string, b string")

    def write_others(df, path, files=None):
        write_parquet(df, f"{path}_asked", files)
        return write_parquet(spark.createDataFrame(stored, df.schema), path)

    monkeypatch.setattr(sinks, "write_parquet", write_others)
    assert roundtrip(spark, rows, f"{scratch}/rows").collect() == [(len(stored), False)]


def test_fixed_schema_rejects_drifted_types(spark, scratch):
    spark.createDataFrame([(1, 2)], "faa int, name int").write.parquet(
        f"{scratch}/airports.parquet")
    with pytest.raises(Exception):
        read_table(spark, scratch, "airports").collect()
