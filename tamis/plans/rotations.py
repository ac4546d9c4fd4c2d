"""Follow aircraft and airports through time: broken rotations, delays passed on, busiest moments
and the fewest flights between two airports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.parse import is_na
from tamis.operators.history import so_far
from tamis.plans.aviation_repair import repair_flights
from tamis.session import stage
from tamis.sources.sinks import row_hashes
from tamis.sources.tables import read_table


def _known(column: str) -> Column:
    return ~is_na(column) & (F.col(column) != "")


def _minutes_after(time: str, minutes: str) -> Column:
    return F.col(time) + F.make_dt_interval(mins=F.col(minutes))


def rotation_breaks(flights: DataFrame) -> DataFrame:
    """Departures from another airport than the aircraft last flew to, from raw flights.

    Cancelled flights and rows without aircraft, airports or time are left out. Flights of an aircraft
    at the same time are taken together, so that its history has one row for each time.
    """
    legs = repair_flights(flights.where(~is_na("dep_time"))).where(
        F.col("dep_datetime").isNotNull() & _known("tailnum") & _known("origin") & _known("dest"))
    moments = legs.groupBy("tailnum", "dep_datetime").agg(
        F.collect_set("origin").alias("origins"), F.collect_set("dest").alias("dests"))
    moments = moments.withColumn("here", F.struct("dep_datetime", "dests"))
    found = so_far(moments, ["tailnum"], "dep_datetime", "here", "last", earlier=True)
    return (found.where(F.col("last").isNotNull())
            .select("tailnum", "dep_datetime", F.explode("origins").alias("origin"), "last")
            .where(~F.array_contains("last.dests", F.col("origin")))
            .select("tailnum", "dep_datetime", "origin",
                    F.col("last.dep_datetime").alias("last_departure"),
                    F.array_min("last.dests").alias("last_dest")))


def with_takeoff(flights: DataFrame) -> DataFrame:
    """Repaired flights with ``takeoff`` and ``landing``, which is NULL without a positive air time."""
    timed = flights.where(F.col("dep_datetime").isNotNull()).withColumn(
        "takeoff", _minutes_after("dep_datetime", "dep_delay"))
    return timed.withColumn("landing", F.when(F.col("air_time") > 0,
                                              _minutes_after("takeoff", "air_time")))


def delay_passed_on(flights: DataFrame) -> DataFrame:
    """Late departures with the same aircraft's latest landing before, from repaired flights.

    Landings and late departures form one history, in which each departure takes the latest landing
    up to its own time. The history reads the flights several times, so their times are written first.
    """
    columns = ["dep_datetime", "origin", "dest", "dep_delay"]
    timed = stage(with_takeoff(flights.where(_known("tailnum"))).select(
        "tailnum", *columns, "arr_delay", "takeoff", "landing"), "takeoffs")
    late = timed.where("dep_delay > 0").select(
        "tailnum", F.col("takeoff").alias("time"), F.struct(*columns).alias("flight"))
    landings = timed.where(F.col("landing").isNotNull()).select(
        "tailnum", F.col("landing").alias("time"),
        F.struct("landing", "arr_delay").alias("landed"))
    found = so_far(late.unionByName(landings, allowMissingColumns=True), ["tailnum"], "time",
                   "landed", "last")
    return found.where(F.col("flight").isNotNull()).select(
        "tailnum", *[f"flight.{c}" for c in columns], F.col("last.landing").alias("prev_landing"),
        F.col("last.arr_delay").alias("prev_arr_delay"))


def busiest_moment(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The most flights under way to each airport at once and when that was first so, from raw tables.

    Takeoffs add one and landings take one away; the running sum is the number under way. Repeated rows
    count once; two hashes stand for the columns that matter for nothing else.
    """
    hashed = flights.withColumns(dict(zip(("hash1", "hash2"), row_hashes(flights.columns))))
    under_way = (with_takeoff(repair_flights(hashed, ["hash1", "hash2"]))
                 .where(F.col("landing").isNotNull())
                 .select("dest", "takeoff", "landing", "hash1", "hash2").distinct())
    known = airports.select("faa").where(F.col("faa").isNotNull()).distinct()
    changes = under_way.select(F.col("dest").alias("faa"), F.explode(F.array(
        F.struct(F.col("takeoff").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("landing").alias("time"), F.lit(-1).alias("change")))).alias("at"))
    changes = (changes.join(known, "faa", "left_semi").groupBy("faa", F.col("at.time").alias("time"))
               .agg(F.sum("at.change").alias("change")))
    counted = so_far(changes, ["faa"], "time", "change", "n", F.sum, lambda a, b: a + b)
    best = counted.groupBy("faa").agg(F.min(F.struct(-F.col("n"), "time")).alias("best"))
    return best.select("faa", (-F.col("best.col1")).alias("most_under_way"),
                       F.col("best.time").alias("first_at"))


def fewest_legs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The fewest flights from each airport to every other that can be reached.

    Each round extends the pairs found last by one flight and keeps those not reached before. Flights
    are reduced to connections first, so the rounds grow with the airports only.
    """
    known = airports.select(F.col("faa").alias("dest")).where(F.col("dest").isNotNull()).distinct()
    connections = stage(
        flights.select("origin", "dest").where(F.col("origin") != F.col("dest")).distinct()
        .join(known, "dest", "left_semi")
        .join(known.withColumnRenamed("dest", "origin"), "origin", "left_semi")
        .select("origin", "dest"), "connections")
    onward = connections.select(F.col("origin").alias("stop"), F.col("dest").alias("next"))
    newest = connections.withColumn("legs", F.lit(1))
    reached, legs = newest, 1
    while not newest.isEmpty():
        legs += 1
        further = (newest.join(onward, F.col("dest") == F.col("stop"))
                   .where(F.col("origin") != F.col("next"))
                   .select("origin", F.col("next").alias("dest")).distinct())
        newest = stage(further.join(reached, ["origin", "dest"], "left_anti")
                       .withColumn("legs", F.lit(legs)), "reached_airports")
        reached = reached.unionByName(newest)
    return reached


def fl_rotation_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Where an aircraft departs from another airport than it last flew to: records are missing."""
    return rotation_breaks(read_table(spark, root, "flights"))


def fl_delay_passed_on(spark: SparkSession, root: str) -> DataFrame:
    """How late the same aircraft landed before each late departure."""
    return delay_passed_on(repair_flights(read_table(spark, root, "flights")))


def fl_busiest_moment(spark: SparkSession, root: str) -> DataFrame:
    """When the most aircraft were under way to each airport."""
    return busiest_moment(read_table(spark, root, "flights"), read_table(spark, root, "airports"))


def fl_fewest_legs(spark: SparkSession, root: str) -> DataFrame:
    """How many flights it takes at least from each airport to every other."""
    return fewest_legs(read_table(spark, root, "flights"), read_table(spark, root, "airports"))
