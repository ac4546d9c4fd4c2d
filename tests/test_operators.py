"""General operators: histograms, issue matrix, arg-max, top per group, correlation,
column profiles, and the Parquet round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from tamis.operators.flags import (
    arg_max,
    family_counts,
    flag_drilldown,
    flag_histogram,
    issue_matrix,
    residual_counts,
)
from tamis.operators.joins import Role, attach_group_statistic, star_join
from tamis.operators.rank import asc, desc, top_per_group, top_rows
from tamis.operators.stats import column_profile, correlation
from tamis.sources.sinks import roundtrip


def test_histogram_counts_clean_rows(spark):
    df = spark.createDataFrame([(None,), (None,), ("M",)], "qa_a string")
    out = {(r["code"], r["n"]) for r in flag_histogram(df, ["qa_a"], {"table_name": "t"})
           .collect()}
    assert out == {(None, 2), ("M", 1)}


def test_issue_matrix_is_dense(spark):
    df = spark.createDataFrame([("MD", None), ("MA", None), ("FD", None), ("TR", None),
                                ("C", None), (None, None)], "qa_a string, qa_b string")
    rows = {r["Var"]: r for r in issue_matrix(df, ["qa_a", "qa_b"]).collect()}
    a = rows["qa_a"]
    assert (a["F"], a["I"], a["M"], a["S"], a["T"]) == (1, 0, 2, 0, 1)
    assert tuple(rows["qa_b"][k] for k in "FIMST") == (0, 0, 0, 0, 0)
    long = {(r["Var"], r["family"]): r["n"] for r in
            family_counts(issue_matrix(df, ["qa_a", "qa_b"])).collect()}
    assert long == {("qa_a", "F"): 1, ("qa_a", "M"): 2, ("qa_a", "T"): 1}


def test_issue_matrix_scans_once(spark):
    df = spark.range(10).select(F.lit("M").alias("qa_a"), F.lit(None).cast("string")
                                .alias("qa_b"))
    plan = issue_matrix(df, ["qa_a", "qa_b"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range") == 1


def test_arg_max_tie_goes_to_greatest_label(spark):
    df = spark.createDataFrame([("qa_a", 3), ("qa_b", 3), ("qa_c", 1)], "Var string, M long")
    assert arg_max(df, "Var", "M").collect()[0].asDict() == {"Var": "qa_b", "M": 3}


def test_drilldown_leaves_out_clean_rows(spark):
    df = spark.createDataFrame([("F", "9"), ("F", "9"), (None, "EB"), ("M", None)],
                               "qa_carrier string, carrier string")
    out = {(r["code"], r["value"], r["n"]) for r in
           flag_drilldown(df, [("qa_carrier", "carrier")]).collect()}
    assert out == {("F", "9", 2), ("M", None, 1)}


def test_residual_counts(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    out = {r["check"]: r["n"] for r in
           residual_counts(df, {"negative": F.col("x") < 0, "missing": F.col("x").isNull()})
           .collect()}
    assert out == {"negative": 1, "missing": 1}


def test_group_statistic_ignores_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 5)], "k string, v int")
    out = sorted(attach_group_statistic(df, ["k"], F.avg("v"), "mean").collect(),
                 key=lambda r: (r["k"] is None, r["v"]))
    assert [r["mean"] for r in out] == [2.0, 2.0, None]


def test_star_join_multiplies_repeated_keys(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 1), ("c", 2)], "key string, v int")
    out = star_join(fact, "_f", [Role(dim, "k", "key", "_d")])
    assert out.columns == ["k_f", "key_d", "v_d"]
    assert sorted((r["k_f"] or "", r["v_d"] or 0) for r in out.collect()) == [
        ("", 0), ("a", 1), ("a", 1), ("b", 0)]


def test_top_per_group_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, "ring", 5), (1, "bolt", 5), (1, None, 5), (2, None, 7), (2, "nut", 3),
         (3, "x", None), (3, "y", 1)],
        "g int, name string, q long")
    out = {r["g"]: (r["name"], r["q"]) for r in
           top_per_group(df, ["g"], [desc("q"), asc("name")], ["name", "q"]).collect()}
    assert out == {1: ("bolt", 5), 2: (None, 7), 3: ("y", 1)}


def test_top_rows_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 1)], "k string, n long")
    assert [r["k"] for r in top_rows(df, [desc("n"), asc("k")], 2).collect()] == ["a", "b"]


def test_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (9.0, None), (None, 5.0)],
                               "x double, y double")
    row = correlation(df, "x", "y").collect()[0]
    assert round(row["r"], 6) == 0.993399
    assert row["n_pairs"] == 3
    assert round(row["r_zero_filled"], 6) == -0.601938


def test_correlation_undefined_is_null(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (1.0, 7.0)], "x double, y double")
    row = correlation(const, "x", "y").collect()[0]
    assert row["r"] is None and row["r_zero_filled"] is None and row["n_pairs"] == 3
    single = spark.createDataFrame([(1.0, 2.0), (None, 4.0)], "x double, y double")
    assert correlation(single, "x", "y").collect()[0]["r"] is None


def test_profile_exact_for_few_values(spark):
    small = spark.createDataFrame([(i % 7, f"v{i % 50}", None if i % 3 else "x")
                                   for i in range(3000)], "a int, b string, c string")
    many = spark.range(20000).select(F.col("id").cast("string").alias("u"))
    out = {(r["table_name"], r["column_name"]): r for r in
           column_profile({"small": small, "many": many}).collect()}
    assert out[("small", "a")]["distinct_approx"] == 7
    assert out[("small", "b")]["distinct_approx"] == 50
    assert out[("small", "c")]["distinct_approx"] == 1
    assert out[("small", "c")]["nulls"] == 2000
    assert out[("small", "a")]["rows"] == 3000
    estimate = out[("many", "u")]["distinct_approx"]
    assert abs(estimate - 20000) / 20000 < 0.05


def test_roundtrip_reports_same(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string")
    row = roundtrip(spark, df, f"{scratch}/t").collect()[0]
    assert (row["rows"], row["same"]) == (3, True)
    row = roundtrip(spark, df, f"{scratch}/t", files=1).collect()[0]
    assert row["same"] is True


def test_number_text_is_strict(spark):
    from tamis.functions.parse import decimal_or_null, integer_or_null

    df = spark.createDataFrame([("NaN",), ("Infinity",), ("1e3",), (" 1",), ("1.",), ("-2",)],
                               "t string")
    out = df.select(decimal_or_null("t").alias("d"), integer_or_null("t").alias("i")).collect()
    assert [r["d"] for r in out] == [None, None, None, None, 1.0, -2.0]
    assert [r["i"] for r in out] == [None, None, None, None, None, -2]


def test_only_rows_that_may_be_repeated_are_set_apart(spark, monkeypatch):
    from tamis.operators import repeats

    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f"), (3, "x")],
                                 "k int, v string")

    def found(within=None):
        return [sorted(r.v for r in part.collect()) for part in repeats.split_repeated(rows, ["k"], within)]
    assert found() == [["c"], ["a", "b", "d", "e", "f", "x"]]
    assert found(F.col("v") != "x") == [["c", "f", "x"], ["a", "b", "d", "e"]]
    # With more repeated keys than a task may hold, all rows that take part are dealt by their keys.
    monkeypatch.setattr(repeats, "KEYS_HELD", 1)
    monkeypatch.setattr(repeats, "ROWS_A_TASK", 2)
    assert found(F.col("v") != "x") == [["x"], ["a", "b", "c", "d", "e", "f"]]
    assert repeats.split_repeated(rows, ["k"])[1].groupBy("k").count().where("count = 2").count() == 3
