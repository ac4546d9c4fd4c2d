"""Plan shapes: filters and projections reach the scan, no Python evaluation, no cartesian
product, and group statistics are aggregated before they are joined."""

from __future__ import annotations

from pyspark.sql import functions as F

from tamis.jobs import JOBS
from tamis.sources.tables import FLIGHT_COLUMNS
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_report_reads_only_needed_columns(spark):
    df = JOBS["fl_top_dest_by_flights"](spark, scale_dir("sf0.001"))
    plan = _plan(df)
    flights_scan = [line for line in plan.splitlines() if "flights.parquet" in line]
    assert flights_scan, plan
    assert all("dep_delay" not in line and "carrier" not in line for line in flights_scan)


def test_filter_pushed_to_scan(spark):
    from tamis.plans import retail

    df = retail.gift_total(retail.cleaned(spark, scale_dir("sf0.001")))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(StockCode), StringStartsWith(StockCode,gift_0001)]" in plan


def test_stored_route_statistic_spares_flights_a_shuffle(spark):
    from tamis.plans import aviation
    from tamis.sources.sinks import same_rows
    from tests.conftest import odd_dir

    root = odd_dir() or scale_dir("sf0.001")
    stored = aviation.flights_enrich(spark, root)
    assert same_rows(stored, aviation.processed(spark, root, "flights")).collect()[0]["same"] is True
    plan = _plan(stored)
    assert "BroadcastHashJoin [origin" in plan
    assert "hashpartitioning(origin" not in plan


def test_many_files_are_read_without_an_exchange(spark, scratch):
    rows = spark.range(30).select(*[F.lit("1").alias(c) for c in FLIGHT_COLUMNS])
    rows.repartition(3).write.parquet(f"{scratch}/flights.parquet")
    assert "Exchange" not in _plan(JOBS["flights_audit_times"](spark, scratch))
