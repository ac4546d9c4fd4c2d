"""Predict how late a flight lands from what is known when it departs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.plans.aviation_repair import typed_flights
from tamis.sources.tables import read_table

# Flights a route must have before its own mean counts more than that of all routes. The mean of a
# few flights is mostly chance.
ROUTE_WEIGHT = 20
ERRORS = "n_train bigint, n_test bigint, rmse double, baseline_rmse double"


def arrival_delay_errors(raw: DataFrame) -> DataFrame:
    """Error of the predicted arrival delays in the latest year, learned from all earlier years.

    The prediction is a line over the departure delay, shifted by what flights of the route usually
    gain or lose on it. ``baseline_rmse`` is the error of expecting the departure delay itself. Rows
    without both delays or a departure date are left out. An error is NULL without rows to test on,
    ``rmse`` also without rows to learn from.
    """
    flights = (typed_flights(raw).dropna(subset=["dep_delay", "arr_delay", "dep_datetime"])
               .select("origin", "dest", "dep_delay", "arr_delay", F.year("dep_datetime").alias("year")))
    latest, = flights.agg(F.max("year")).first()
    if latest is None:
        return raw.sparkSession.createDataFrame([(0, 0, None, None)], ERRORS)
    train, test = flights.where(F.col("year") < latest), flights.where(F.col("year") == latest)
    n_train, slope, mean_dep, mean_arr = train.agg(
        F.count("*"), F.regr_slope("arr_delay", "dep_delay"), F.avg("dep_delay"), F.avg("arr_delay")).first()
    guess = F.lit(None).cast("double")
    if n_train:
        # Without different departure delays there is no slope, and the mean is the best guess.
        line = mean_arr + F.lit(slope or 0.0) * (F.col("dep_delay") - mean_dep)
        routes = train.groupBy("origin", "dest").agg(
            (F.sum(F.col("arr_delay") - line) / (F.count("*") + ROUTE_WEIGHT)).alias("shift"))
        test = test.join(routes, ["origin", "dest"], "left")
        guess = line + F.coalesce("shift", F.lit(0.0))
    return test.agg(
        F.lit(n_train).cast("bigint").alias("n_train"), F.count("*").alias("n_test"),
        F.sqrt(F.avg((F.col("arr_delay") - guess) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("arr_delay") - F.col("dep_delay")) ** 2)).alias("baseline_rmse"))


def fl_arrival_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """How well arrival delays can be told at departure."""
    return arrival_delay_errors(read_table(spark, root, "flights"))
