"""Aircraft and airports through time, on flights made up for the tests with answers worked by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tamis.operators.history import so_far
from tamis.plans import rotations
from tamis.plans.aviation_repair import repair_flights
from tamis.sources.tables import FLIGHTS_SCHEMA


def flight(day, clock, tail, origin, dest, delay="0", air="60", late="0", month="1", dep=""):
    hour, minute = clock.split(":")
    return ("2022", month, str(day), dep or f"{hour}{minute}", delay, "1200", late, "AA", tail, "1",
            origin, dest, air, "300", hour, minute)


def at(day, hour, minute=0, month=1):
    return datetime(2022, month, day, hour, minute)


def made(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def test_rotation_breaks(spark):
    flights = made(spark, [
        flight(1, "08:00", "N1", "PDX", "SEA"),
        flight(1, "10:00", "N1", "SEA", "LAX"),
        flight(1, "10:00", "N1", "SEA", "LAX"),               # sent twice
        flight(2, "09:00", "N1", "SFO", "PDX"),               # was in LAX
        flight(3, "09:00", "N1", "JFK", "BOS", dep="NA"),     # cancelled
        flight(5, "09:00", "N1", "PDX", "SEA", month="3"),    # from the right airport, months later
        flight(9, "09:00", "N1", "LAX", "SEA", month="12"),   # was in SEA, months later
        flight(1, "09:00", "NA", "PDX", "SEA"), flight(2, "09:00", "NA", "LAX", "SEA"),
        flight(1, "09:00", "N2", "PDX", "SEA"), flight(1, "09:00", "N2", "PDX", "BOS"),
        flight(1, "12:00", "N2", "BOS", "SEA"), flight(1, "12:00", "N2", "JFK", "SEA"),
    ])
    found = {tuple(r) for r in rotations.rotation_breaks(flights).collect()}
    assert found == {
        ("N1", at(2, 9), "SFO", at(1, 10), "LAX"),
        ("N1", at(9, 9, month=12), "LAX", at(5, 9, month=3), "SEA"),
        ("N2", at(1, 12), "JFK", at(1, 9), "BOS"),
    }


def test_delay_passed_on(spark):
    flights = made(spark, [
        flight(1, "08:00", "N1", "PDX", "SEA", air="60", late="25"),             # lands 9:00
        flight(1, "07:30", "N1", "LAX", "SEA", air="90", late="40"),             # lands 9:00 too
        flight(1, "08:50", "N1", "SEA", "BOS", delay="10", air="NA"),            # leaves 9:00
        flight(2, "08:00", "N1", "BOS", "PDX", delay="5", month="6"),            # months later
        flight(1, "08:00", "N2", "BOS", "PDX", delay="5"),                       # never landed before
        flight(1, "09:30", "", "BOS", "PDX", delay="5"),
    ])
    found = {tuple(r) for r in rotations.delay_passed_on(repair_flights(flights)).collect()}
    assert found == {
        ("N1", at(1, 8, 50), "SEA", "BOS", 10, at(1, 9), 40),
        ("N1", at(2, 8, month=6), "BOS", "PDX", 5, at(1, 9), 40),
        ("N2", at(1, 8), "BOS", "PDX", 5, None, None),
    }


def test_delay_passed_on_parses_flights_once(spark, scratch):
    made(spark, [flight(1, "08:00", "N1", "PDX", "SEA", delay="5")]).write.parquet(f"{scratch}/flights")
    raw = spark.read.parquet(f"{scratch}/flights")
    found = rotations.delay_passed_on(repair_flights(raw))
    assert found.count() == 1
    assert not set(raw.inputFiles()) & set(found.inputFiles())


def test_busiest_moment(spark):
    flights = made(spark, [
        flight(31, "23:30", "N1", "PDX", "SEA", air="90"),              # lands 1:00 in February
        flight(1, "00:10", "N2", "PDX", "SEA", month="2"),              # until 1:10
        flight(1, "01:00", "N3", "PDX", "SEA", month="2"),              # leaves as N1 lands
        flight(1, "01:00", "N3", "PDX", "SEA", month="2"),              # sent twice
        flight(1, "01:00", "N4", "PDX", "XXX"), flight(1, "01:00", "N4", "PDX", "LAX", air="0"),
    ])
    airports = spark.createDataFrame([("SEA",), ("SEA",), ("LAX",), (None,)], "faa string")
    found = [tuple(r) for r in rotations.busiest_moment(flights, airports).collect()]
    assert found == [("SEA", 2, at(1, 0, 10, month=2))]


def test_busiest_moment_moves_no_whole_rows(spark):
    flights = made(spark, [flight(1, "08:00", "N1", "PDX", "SEA")])
    found = rotations.busiest_moment(flights, spark.createDataFrame([("SEA",)], "faa string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(dest#" in plan and "hashpartitioning(year#" not in plan


def test_fewest_legs(spark):
    pairs = ["AB", "BC", "CD", "AC", "DA", "EE", "AX", "AB"]
    flights = made(spark, [flight(1, "08:00", "N1", *p) for p in pairs])
    airports = spark.createDataFrame([(c,) for c in "ABCDE"], "faa string")
    found = {"".join(map(str, r)) for r in rotations.fewest_legs(flights, airports).collect()}
    assert found == {"AB1", "BC1", "CD1", "AC1", "DA1", "AD2", "BD2", "CA2", "DB2", "DC2", "BA3", "CB3"}
    assert rotations.fewest_legs(made(spark, []), airports).count() == 0


def test_histories_carry_over_months(spark):
    rows = spark.createDataFrame(
        [("a", at(d, 1, month=m), 1) for m in (1, 2, 7) for d in (3, 3, 9)], "k string, t timestamp_ntz, v int")
    found = so_far(rows, ["k"], "t", "v", "n", F.sum, lambda a, b: a + b)
    assert sorted(r["n"] for r in found.collect()) == [2, 2, 3, 5, 5, 6, 8, 8, 9]
