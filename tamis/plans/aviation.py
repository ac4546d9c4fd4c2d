"""Aviation jobs: audit, repair and report on the airports, planes and flights extracts.

Each function takes a ``SparkSession`` and the folder ``root`` holding the raw tables and
returns a lazy ``DataFrame``. Jobs that persist tables write under ``out`` (by default a
folder in the session's shared checkpoint directory), one path per stage and table, and read
their own output back, so later steps start from the files rather than recomputing lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions.parse import is_na
from tamis.functions.rules import apply_rules
from tamis.operators.flags import flag_drilldown, flag_histogram, residual_counts
from tamis.operators.stats import column_profile
from tamis.plans import aviation_repair as repair
from tamis.plans import aviation_reports as reports
from tamis.plans import aviation_rules as rules
from tamis.session import output_path, run_path, stage
from tamis.sources.sinks import roundtrip, write_answers, write_flags_csv, write_parquet
from tamis.sources.tables import read_table

TABLES = ("airports", "planes", "flights")


def raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table)


# ---------------------------------------------------------------- audits


def airports_audit(spark: SparkSession, root: str) -> DataFrame:
    return apply_rules(raw(spark, root, "airports"), rules.airport_rules())


def planes_audit(spark: SparkSession, root: str) -> DataFrame:
    return apply_rules(raw(spark, root, "planes"), rules.plane_rules())


def planes_audit_specs(spark: SparkSession, root: str) -> DataFrame:
    return apply_rules(raw(spark, root, "planes"), rules.plane_spec_rules())


def flights_audit_schedule(spark: SparkSession, root: str) -> DataFrame:
    return apply_rules(raw(spark, root, "flights"), rules.flight_schedule_rules())


def flights_audit_route(spark: SparkSession, root: str) -> DataFrame:
    return apply_rules(raw(spark, root, "flights"), rules.flight_route_rules())


def flights_audit_times(spark: SparkSession, root: str) -> DataFrame:
    return apply_rules(raw(spark, root, "flights"), rules.flight_time_rules())


def audited(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw aviation table with every flag of its rules appended."""
    return rules.audit(raw(spark, root, table), table)


def write_audited(spark: SparkSession, root: str, out: str, files: int | None = None
                  ) -> dict[str, str]:
    """Write each audited table as Parquet and its flags as CSV; return the Parquet paths."""
    paths = {}
    for table in TABLES:
        df = audited(spark, root, table)
        paths[table] = write_parquet(df, f"{out}/audited/{table}", files)
        write_flags_csv(spark.read.parquet(paths[table]), f"{out}/audited_flags_csv/{table}",
                        files=files)
    return paths


def aviation_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit all three tables, persist them, and count each flag code per table.

    Output: (table_name, flag_column, code, n) for every code that occurs, NULL included.
    The counts are taken from the written tables, so the audit runs once.
    """
    out = out or run_path(spark, "aviation")
    paths = write_audited(spark, root, out)
    parts = [
        flag_histogram(spark.read.parquet(paths[t]), rules.flags_of(t), {"table_name": t})
        for t in TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- transforms


def airports_transform(spark: SparkSession, root: str) -> DataFrame:
    return repair.type_airports(raw(spark, root, "airports"))


def airports_classify(spark: SparkSession, root: str) -> DataFrame:
    return repair.process_airports(raw(spark, root, "airports"))


def planes_repair(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_planes(raw(spark, root, "planes"), repair.REPORT_YEAR)


def planes_recode(spark: SparkSession, root: str) -> DataFrame:
    return repair.process_planes(raw(spark, root, "planes"))


def flights_repair(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_flights(raw(spark, root, "flights"))


def flights_enrich(spark: SparkSession, root: str) -> DataFrame:
    return processed_flights(spark, root)


PROCESSORS = {
    "airports": repair.process_airports,
    "planes": repair.process_planes,
    "flights": repair.process_flights,
}


def processed(spark: SparkSession, root: str, table: str) -> DataFrame:
    return PROCESSORS[table](raw(spark, root, table))


def processed_flights(spark: SparkSession, root: str, store: bool = False) -> DataFrame:
    """Processed flights whose route statistic is written first and read back.

    Spark then knows how large the statistic is and broadcasts it where it fits, so the flights
    need not be shuffled by route. With ``store`` the repaired flights are written first too. Jobs
    that return all columns then parse them once, and the generated code of their later steps stays
    short enough for the JVM to compile.
    """
    repaired = repair.repair_flights(raw(spark, root, "flights"))
    if store:
        repaired = stage(repaired, "repaired_flights")
    return repair.enrich_flights(repaired, stage(repair.route_air_time(repaired), "route_air_time"))


def write_processed(spark: SparkSession, root: str, out: str, files: int | None = None
                    ) -> dict[str, str]:
    """Write processed airports, planes and flights under ``out/processed``."""
    paths = {}
    for t in TABLES:
        df = processed_flights(spark, root) if t == "flights" else processed(spark, root, t)
        paths[t] = write_parquet(df, f"{out}/processed/{t}", files)
    return paths


def aviation_transform(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write processed airports, planes and flights; report rows and columns of each."""
    out = out or run_path(spark, "aviation")
    paths = write_processed(spark, root, out)
    parts = []
    for t in TABLES:
        back = spark.read.parquet(paths[t])
        parts.append(back.agg(F.count("*").alias("rows")).select(
            F.lit(t).alias("table_name"), "rows", F.lit(len(back.columns)).alias("n_columns")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- stage tables


def stage_tables_roundtrip(spark: SparkSession, root: str, out: str | None = None,
                           files: int | None = None) -> DataFrame:
    """Persist the six stage tables under one root and check each reads back unchanged."""
    out = out or output_path(spark, "stage_tables", root)
    stages = [(step, build, t) for step, build in (("audited", audited), ("processed", processed))
              for t in TABLES]

    def check(item) -> DataFrame:
        step, build, t = item
        df = processed_flights(spark, root) if (step, t) == ("processed", "flights") else build(
            spark, root, t)
        checked = roundtrip(spark, df, f"{out}/{step}/{t}", files)
        return checked.select(F.lit(step).alias("stage"), F.lit(t).alias("table_name"),
                              "rows", "same")

    # The six writes are independent Spark jobs; a few threads submit them together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = list(pool.map(check, stages))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- star views


def flight_star(spark: SparkSession, root: str, flights: DataFrame) -> DataFrame:
    return reports.star(flights, processed(spark, root, "airports"),
                        processed(spark, root, "planes"))


def flight_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Processed flights joined to origin and destination airports and to planes."""
    return flight_star(spark, root, processed_flights(spark, root, store=True))


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each of the 34 flags is set when flights are joined to airports and planes."""
    return reports.flag_counts(audited(spark, root, "flights"), audited(spark, root, "airports"),
                               audited(spark, root, "planes"))


def _on_star(report, air_time: bool = False):
    """A job that asks ``report`` of the flight star, passing on the report's own arguments.

    Only reports on filled air times need the route statistic; for the others the planner drops
    its join, so it is not computed beforehand.
    """
    def job(spark: SparkSession, root: str, **arguments) -> DataFrame:
        flights = (processed_flights if air_time else
                   lambda spark, root: processed(spark, root, "flights"))(spark, root)
        return report(flight_star(spark, root, flights), **arguments)
    job.__doc__ = report.__doc__
    return job


fl_airports_by_region = _on_star(reports.airports_by_region)
fl_max_altitude_drop = _on_star(reports.max_altitude_drop)
fl_avg_delays = _on_star(reports.avg_delays)
fl_avg_delay_by_region = _on_star(reports.avg_delay_by_region)
fl_total_delay_by_year = _on_star(reports.total_delay_by_year)
fl_total_delay_by_year_region = _on_star(reports.total_delay_by_year_region)
fl_avg_air_time = _on_star(reports.avg_air_time, air_time=True)
fl_avg_air_time_by_region = _on_star(reports.avg_air_time_by_region, air_time=True)
fl_avg_air_time_by_route = _on_star(reports.avg_air_time_by_route, air_time=True)
fl_total_air_time_by_year = _on_star(reports.total_air_time_by_year, air_time=True)
fl_total_air_time_by_region = _on_star(reports.total_air_time_by_region, air_time=True)
fl_avg_distance = _on_star(reports.avg_distance)
fl_avg_distance_by_region = _on_star(reports.avg_distance_by_region)
fl_avg_distance_by_route = _on_star(reports.avg_distance_by_route)
fl_total_distance_by_year = _on_star(reports.total_distance_by_year)
fl_total_distance_by_region = _on_star(reports.total_distance_by_region)
fl_avg_seats_by_route = _on_star(reports.avg_seats_by_route)
fl_total_seats_by_year = _on_star(reports.total_seats_by_year)
fl_top_dest_by_flights = _on_star(reports.top_dest_by_flights)
fl_top_dest_by_seats = _on_star(reports.top_dest_by_seats)
fl_farthest_from_origin = _on_star(reports.farthest_from_origin)
fl_flights_by_month_dest = _on_star(reports.flights_by_month_dest)
fl_top_model = _on_star(reports.top_model)
fl_flights_by_dest_model = _on_star(reports.flights_by_dest_model)
fl_avg_engines_by_haul = _on_star(reports.avg_engines_by_haul, air_time=True)
fl_top_season = _on_star(reports.top_season)
fl_flights_by_dest_season = _on_star(reports.flights_by_dest_season)
fl_top_delay_categories = _on_star(reports.top_delay_categories)
fl_delay_category_by_route = _on_star(reports.delay_category_by_route)
fl_delay_quantiles_by_region = _on_star(reports.delay_quantiles_by_region)

BUSINESS_REPORTS = {
    "fl_airports_by_region": reports.airports_by_region,
    "fl_max_altitude_drop": reports.max_altitude_drop,
    "fl_avg_delays": reports.avg_delays,
    "fl_avg_delay_by_region": reports.avg_delay_by_region,
    "fl_total_delay_by_year": reports.total_delay_by_year,
    "fl_total_delay_by_year_region": reports.total_delay_by_year_region,
    "fl_avg_air_time": reports.avg_air_time,
    "fl_avg_air_time_by_region": reports.avg_air_time_by_region,
    "fl_avg_air_time_by_route": reports.avg_air_time_by_route,
    "fl_total_air_time_by_year": reports.total_air_time_by_year,
    "fl_total_air_time_by_region": reports.total_air_time_by_region,
    "fl_avg_distance": reports.avg_distance,
    "fl_avg_distance_by_region": reports.avg_distance_by_region,
    "fl_avg_distance_by_route": reports.avg_distance_by_route,
    "fl_total_distance_by_year": reports.total_distance_by_year,
    "fl_total_distance_by_region": reports.total_distance_by_region,
    "fl_avg_seats_by_route": reports.avg_seats_by_route,
    "fl_total_seats_by_year": reports.total_seats_by_year,
    "fl_top_dest_by_flights": reports.top_dest_by_flights,
    "fl_top_dest_by_seats": reports.top_dest_by_seats,
    "fl_farthest_from_origin": reports.farthest_from_origin,
    "fl_flights_by_month_dest": reports.flights_by_month_dest,
    "fl_top_model": reports.top_model,
    "fl_flights_by_dest_model": reports.flights_by_dest_model,
    "fl_avg_engines_by_haul": reports.avg_engines_by_haul,
    "fl_top_season": reports.top_season,
    "fl_flights_by_dest_season": reports.flights_by_dest_season,
    "fl_top_delay_categories": reports.top_delay_categories,
    "fl_delay_category_by_route": reports.delay_category_by_route,
    "fl_delay_quantiles_by_region": reports.delay_quantiles_by_region,
}


# ---------------------------------------------------------------- quality reports


def aviation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.quality_matrix(flag_counts(spark, root))


def qr_family_counts(spark: SparkSession, root: str) -> DataFrame:
    return flag_counts(spark, root)


def qr_most_missing(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_flagged(flag_counts(spark, root), "M")


def qr_most_format(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_flagged(flag_counts(spark, root), "F")


def qr_most_interval(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_flagged(flag_counts(spark, root), "I")


# Flight flags shown next to the raw value they judged.
DRILLDOWN_PAIRS = [
    ("qa_carrier", "carrier"),
    ("qa_tailnum", "tailnum"),
    ("qa_flight", "flight"),
    ("qa_distance_airtime", "air_time"),
]


def flag_drilldown_report(spark: SparkSession, root: str, code: str | None = None
                          ) -> DataFrame:
    """Flagged flights per (flag_column, code, value) for four flag/value pairs."""
    flights = apply_rules(raw(spark, root, "flights"),
                          rules.flight_route_rules() + rules.flight_time_rules())
    return flag_drilldown(flights, DRILLDOWN_PAIRS, code)


def repair_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Bad values left after the repairs; four of the seven are zero by construction."""
    airports = processed(spark, root, "airports")
    planes = processed(spark, root, "planes")
    flights = processed_flights(spark, root)
    parts = [
        residual_counts(airports, {
            "airports_alt_negative": F.col("alt") < 0,
            "airports_dst_unknown": F.col("dst") == "U",
        }),
        residual_counts(planes, {"planes_year_missing": F.col("year").isNull()}),
        residual_counts(flights, {
            "flights_dep_time_missing": is_na("dep_time"),
            "flights_delay_missing": F.col("dep_delay").isNull() | F.col("arr_delay").isNull(),
            "flights_air_time_missing": F.col("air_time").isNull(),
            "flights_arr_time_missing": is_na("arr_time"),
        }),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


PROFILED_TABLES = ("airports", "planes", "flights", "invoice_lines", "communities", "census")


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every column of the six raw tables."""
    return column_profile({t: read_table(spark, root, t) for t in PROFILED_TABLES})


# ---------------------------------------------------------------- whole report stage


def aviation_answers(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the stage tables and what the questions read of them; return each answer by name.

    The questions share two tables: the counts of all flags, and the flight star with only the
    columns that some question reads.
    """
    # The audited and processed stages do not depend on each other, nor do the two shared tables:
    # each pair is written by two concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        audited_job = pool.submit(write_audited, spark, root, out)
        processed_job = pool.submit(write_processed, spark, root, out)
        audited_paths, processed_paths = audited_job.result(), processed_job.result()
    a = {t: spark.read.parquet(p) for t, p in audited_paths.items()}
    p = {t: spark.read.parquet(q) for t, q in processed_paths.items()}
    star = reports.star(p["flights"], p["airports"], p["planes"]).select(*reports.REPORT_COLUMNS)
    with ThreadPoolExecutor(max_workers=2) as pool:
        counts_job = pool.submit(write_parquet,
                                 reports.flag_counts(a["flights"], a["airports"], a["planes"]),
                                 f"{out}/views/flag_counts")
        star_job = pool.submit(write_parquet, star, f"{out}/views/flight_star")
        counts = spark.read.parquet(counts_job.result())
        star_view = spark.read.parquet(star_job.result())
    return {
        "aviation_quality_report": reports.quality_matrix(counts),
        "qr_family_counts": counts,
        "qr_most_missing": reports.most_flagged(counts, "M"),
        "qr_most_format": reports.most_flagged(counts, "F"),
        "qr_most_interval": reports.most_flagged(counts, "I"),
    } | {name: report(star_view) for name, report in BUSINESS_REPORTS.items()}


def aviation_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the report stage end to end and write every answer into ``out/answers/NAME``.

    Returns (report, rows).
    """
    out = out or run_path(spark, "aviation_report")
    return write_answers(spark, aviation_answers(spark, root, out), f"{out}/answers")
