"""Flag counts, predicted delays and the report from CSV, with answers worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tamis.plans import aviation_rules
from tamis.plans.aviation_reports import flag_counts, most_flagged, quality_matrix
from tamis.plans.delays import arrival_delay_errors
from tamis.plans.report import report_from_csv
from tamis.sources.tables import FLIGHT_COLUMNS


def _flagged(spark, keys, table, rows):
    """Rows of ``keys`` and one flag of ``table``; its other flags are clean."""
    flags = aviation_rules.flags_of(table)
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*keys, flags[0]]))
    return df.withColumns({f: F.lit(None).cast("string") for f in flags[1:]}), flags[0]


def test_flags_are_counted_as_in_the_joined_table(spark):
    flights, late = _flagged(spark, ["origin", "dest", "tailnum"], "flights", [
        ("A", "B", "N1", "MD"), ("A", "B", None, "MA"), ("X", "A", "N2", None), (None, "B", "N1", "FD")])
    # A stands twice, so each flight from or to it counts twice.
    airports, code = _flagged(spark, ["faa"], "airports", [("A", "IX"), ("A", None), ("B", "MN"), (None, "MN")])
    planes, tail = _flagged(spark, ["tailnum"], "planes", [("N1", "TR"), ("N3", "S"), (None, "TR")])
    counts = flag_counts(flights, airports, planes)
    assert {tuple(r) for r in counts.collect()} == {
        (f"{late}_flights", "M", 4), (f"{late}_flights", "F", 1),
        (f"{code}_airports_origin", "I", 2), (f"{code}_airports_dest", "I", 1),
        (f"{code}_airports_dest", "M", 5), (f"{tail}_planes", "T", 3)}
    matrix = {r["Var"]: tuple(r)[1:] for r in quality_matrix(counts).collect()}
    assert len(matrix) == 34
    assert matrix[f"{late}_flights"] == (1, 0, 4, 0, 0)
    assert sum(map(any, matrix.values())) == 4
    assert tuple(most_flagged(counts, "M").first()) == (f"{code}_airports_dest", 5)
    nothing = quality_matrix(flag_counts(flights.limit(0), airports, planes)).collect()
    assert len(nothing) == 34 and not any(any(tuple(r)[1:]) for r in nothing)


def _flights(spark, rows):
    given = "year string, dep_delay string, arr_delay string, dest string"
    fixed = {"month": "1", "day": "2", "hour": "3", "minute": "4", "origin": "A"}
    df = spark.createDataFrame(rows, given)
    return df.withColumns({c: F.lit(fixed.get(c)).cast("string") for c in FLIGHT_COLUMNS
                           if c not in df.columns})


def test_arrival_delays_are_predicted_from_earlier_years(spark):
    # Flights to B land 10 minutes early, those to C 10 minutes late.
    past = [("2020", str(d), str(d + shift), dest) for d in range(-5, 45)
            for dest, shift in (("B", -10), ("C", 10))]
    left_out = [("2021", "NA", "5", "B"), ("2021", "5", None, "B"), ("NA", "5", "5", "B")]
    new = [("2021", "7", "-3", "B"), ("2021", "7", "17", "C"), ("2021", "7", "7", "D")]
    row = arrival_delay_errors(_flights(spark, past + left_out + new)).collect()
    assert len(row) == 1
    n_train, n_test, rmse, baseline = row[0]
    assert (n_train, n_test) == (100, 3)
    # A route's own mean of 50 flights is trusted to 50 / (50 + 20).
    assert rmse == pytest.approx(math.sqrt(2 / 3) * 10 * 20 / 70)
    assert baseline == pytest.approx(math.sqrt(200 / 3))


def test_arrival_delays_without_earlier_years(spark):
    one = _flights(spark, [("2021", "7", "4", "B")])
    assert [tuple(r) for r in arrival_delay_errors(one).collect()] == [(0, 1, None, 3.0)]
    assert [tuple(r) for r in arrival_delay_errors(one.limit(0)).collect()] == [(0, 0, None, None)]
