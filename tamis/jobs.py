"""Catalog of the jobs by name, and a command line to run one.

    python -m tamis.jobs NAME ROOT [--out PATH] [--store FOLDER] [--show N]

runs job NAME over the raw tables in ROOT and writes its result as Parquet to PATH (or shows
the first N rows). Jobs that store tables of their own put them into FOLDER.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tamis.plans import (
    aviation, census, crime, customers, delays, dependencies, drift, extracts, misspellings, record_keys,
    report, retail, rotations, subgroups,
)
from tamis.streaming.flight_audit import flights_audit_histogram_stream, flights_audit_stream
from tamis.streaming.flight_corrections import flights_corrections_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "aviation_audit": aviation.aviation_audit,
    "airports_audit": aviation.airports_audit,
    "planes_audit": aviation.planes_audit,
    "planes_audit_specs": aviation.planes_audit_specs,
    "flights_audit_schedule": aviation.flights_audit_schedule,
    "flights_audit_route": aviation.flights_audit_route,
    "flights_audit_times": aviation.flights_audit_times,
    "flights_audit_stream": flights_audit_stream,
    "aviation_transform": aviation.aviation_transform,
    "airports_transform": aviation.airports_transform,
    "airports_classify": aviation.airports_classify,
    "planes_repair": aviation.planes_repair,
    "planes_recode": aviation.planes_recode,
    "flights_repair": aviation.flights_repair,
    "flights_enrich": aviation.flights_enrich,
    "flight_star_view": aviation.flight_star_view,
    "stage_tables_roundtrip": aviation.stage_tables_roundtrip,
    "aviation_report": aviation.aviation_report,
    "aviation_quality_report": aviation.aviation_quality_report,
    "qr_family_counts": aviation.qr_family_counts,
    "qr_most_missing": aviation.qr_most_missing,
    "qr_most_format": aviation.qr_most_format,
    "qr_most_interval": aviation.qr_most_interval,
    "flag_drilldown": aviation.flag_drilldown_report,
    "repair_residuals": aviation.repair_residuals,
    "column_profile_approx": aviation.column_profile_approx,
    **{name: getattr(aviation, name) for name in aviation.BUSINESS_REPORTS},
    "retail_clean": retail.retail_clean,
    "retail_report": retail.retail_report,
    **{name: getattr(retail, name) for name in retail.QUESTIONS},
    "rt_country_revenue_by_month": retail.rt_country_revenue_by_month,
    "rt_customer_rfm": retail.rt_customer_rfm,
    "rt_bought_together": retail.rt_bought_together,
    "retail_quarantine": retail.retail_quarantine,
    "extracts_csv_load": extracts.load_csv_extracts,
    "extracts_report": report.report_from_csv,
    "extracts_dedup": extracts.extracts_dedup,
    "flights_broken_keys": extracts.flights_broken_keys,
    "extracts_smallest_keys": record_keys.extracts_smallest_keys,
    "extracts_column_dependencies": dependencies.extracts_column_dependencies,
    "names_misspelt": misspellings.names_misspelt,
    "fl_rotation_breaks": rotations.fl_rotation_breaks,
    "fl_delay_passed_on": rotations.fl_delay_passed_on,
    "fl_busiest_moment": rotations.fl_busiest_moment,
    "fl_fewest_legs": rotations.fl_fewest_legs,
    "fl_arrival_delay_model": delays.fl_arrival_delay_model,
    "flights_audit_histogram_stream": flights_audit_histogram_stream,
    "rt_returns_matched": customers.rt_returns_matched,
    "rt_cohort_retention": customers.rt_cohort_retention,
    "rt_purchase_sequences": customers.rt_purchase_sequences,
    "ce_income_subgroups": subgroups.ce_income_subgroups,
    "extracts_monthly_drift": drift.extracts_monthly_drift,
    "flights_corrections_stream": flights_corrections_stream,
    "crime_report": crime.crime_report,
    **{name: getattr(crime, name) for name in crime.RANKED_MEASURES},
    **{name: getattr(crime, name) for name in crime.CORRELATED_PAIRS},
    "cr_largest_share_column": crime.cr_largest_share_column,
    "cr_crime_rate_model": crime.cr_crime_rate_model,
    "communities_flag_counts": crime.communities_flag_counts,
    "communities_audit": crime.communities_audit,
    "census_clean": census.census_clean,
    "ce_high_income_by_workclass": census.ce_high_income_by_workclass,
    "ce_income_classifier": census.ce_income_classifier,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one audit, repair or report job.")
    parser.add_argument("name", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the raw tables as NAME.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--store", help="folder for the tables that the job itself stores")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    place = {"out": args.store} if args.store else {}
    if place and "out" not in inspect.signature(JOBS[args.name]).parameters:
        parser.error(f"{args.name} stores no tables")
    spark = SparkSession.builder.appName(f"tamis-{args.name}").getOrCreate()
    result = JOBS[args.name](spark, args.root, **place)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
