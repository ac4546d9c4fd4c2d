"""Flight business reports and cross-table quality reports over the flight star.

The flight star joins each flight to its origin airport, destination airport and aircraft;
every column carries its role suffix. Reports read it as a whole: the origin is
``faa_airports_origin``, the destination ``faa_airports_dest``, the region the destination's
``region_airports_dest``, and year and month come from ``dep_datetime_flights``. A flight to
an unknown airport lands in the NULL group; a repeated dimension key multiplies flights.

Each report is a filter and a grouped aggregate with partial aggregation, and, where it names
a winner, an ordered limit or a per-group arg-max. Catalyst prunes the star to the columns a
report reads, so a fact-only measure still ships only the join keys of the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.operators.flags import REPORTED_FAMILIES, arg_max
from tamis.operators.joins import Role, star_join
from tamis.operators.rank import asc, desc, sort_by, top_rows
from tamis.plans import aviation_rules

FACT_SUFFIX = "_flights"
ORIGIN_SUFFIX = "_airports_origin"
DEST_SUFFIX = "_airports_dest"
PLANE_SUFFIX = "_planes"


def star(flights: DataFrame, airports: DataFrame, planes: DataFrame) -> DataFrame:
    """Left-join flights to airports as origin and as destination, and to planes."""
    return star_join(flights, FACT_SUFFIX, [
        Role(airports, "origin", "faa", ORIGIN_SUFFIX),
        Role(airports, "dest", "faa", DEST_SUFFIX),
        Role(planes, "tailnum", "tailnum", PLANE_SUFFIX),
    ])


# The columns of the star that the business reports read.
REPORT_COLUMNS = (
    "faa_airports_origin", "alt_airports_origin", "faa_airports_dest", "alt_airports_dest",
    "region_airports_dest", "dep_datetime_flights", "dep_delay_flights", "arr_delay_flights",
    "air_time_flights", "distance_flights", "haul_duration_flights", "dep_season_flights",
    "dep_delay_category_flights", "model_planes", "engines_planes", "seats_planes",
)

# Star columns by meaning.


def _origin() -> Column:
    return F.col("faa_airports_origin")


def _dest() -> Column:
    return F.col("faa_airports_dest")


def _region() -> Column:
    return F.col("region_airports_dest")


def _year() -> Column:
    return F.year("dep_datetime_flights")


def _month() -> Column:
    return F.month("dep_datetime_flights")


def _arr_delay() -> Column:
    return F.col("arr_delay_flights")


def _dep_delay() -> Column:
    return F.col("dep_delay_flights")


def _air_time() -> Column:
    return F.col("air_time_flights")


def _distance() -> Column:
    return F.col("distance_flights")


def _seats() -> Column:
    return F.col("seats_planes")


def _positive(c: Column) -> Column:
    return F.when(c > 0, c)


# ---------------------------------------------------------------- business questions


def airports_by_region(s: DataFrame) -> DataFrame:
    """Distinct destinations per region; the NULL destination counts as one."""
    return s.groupBy(_region().alias("region")).agg(
        (F.count_distinct(_dest()) + F.max(F.when(_dest().isNull(), 1).otherwise(0))
         ).cast("bigint").alias("airports"))


def max_altitude_drop(s: DataFrame) -> DataFrame:
    return s.agg(F.max(F.col("alt_airports_origin") - F.col("alt_airports_dest"))
                 .cast("int").alias("max_altitude_drop"))


def avg_delays(s: DataFrame) -> DataFrame:
    return s.agg(F.avg(_positive(_arr_delay())).alias("avg_arr_delay"),
                 F.avg(_positive(_dep_delay())).alias("avg_dep_delay"))


def avg_delay_by_region(s: DataFrame) -> DataFrame:
    return s.where(_arr_delay() > 0).groupBy(_region().alias("region")).agg(
        F.avg(_arr_delay()).alias("avg_arr_delay"))


def total_delay_by_year(s: DataFrame) -> DataFrame:
    return s.where(_arr_delay() > 0).groupBy(_year().alias("year")).agg(
        F.sum(_arr_delay()).cast("bigint").alias("total_arr_delay"))


def total_delay_by_year_region(s: DataFrame) -> DataFrame:
    return s.where(_arr_delay() > 0).groupBy(_year().alias("year"), _region().alias("region")).agg(
        F.sum(_arr_delay()).cast("bigint").alias("total_arr_delay"))


def _measure(s: DataFrame, keys: list[Column], fn, value: Column, name: str,
             cast: str) -> DataFrame:
    grouped = s.groupBy(*keys) if keys else s
    return grouped.agg(fn(value).cast(cast).alias(name))


def _route() -> list[Column]:
    return [_origin().alias("origin"), _dest().alias("dest")]


def avg_air_time(s: DataFrame) -> DataFrame:
    return _measure(s, [], F.avg, _air_time(), "avg_air_time", "double")


def avg_air_time_by_region(s: DataFrame) -> DataFrame:
    return _measure(s, [_region().alias("region")], F.avg, _air_time(), "avg_air_time", "double")


def avg_air_time_by_route(s: DataFrame) -> DataFrame:
    return _measure(s, _route(), F.avg, _air_time(), "avg_air_time", "double")


def total_air_time_by_year(s: DataFrame) -> DataFrame:
    return _measure(s, [_year().alias("year")], F.sum, _air_time(), "total_air_time", "bigint")


def total_air_time_by_region(s: DataFrame) -> DataFrame:
    return _measure(s, [_region().alias("region")], F.sum, _air_time(), "total_air_time", "bigint")


def avg_distance(s: DataFrame) -> DataFrame:
    return _measure(s, [], F.avg, _distance(), "avg_distance", "double")


def avg_distance_by_region(s: DataFrame) -> DataFrame:
    return _measure(s, [_region().alias("region")], F.avg, _distance(), "avg_distance", "double")


def avg_distance_by_route(s: DataFrame) -> DataFrame:
    return _measure(s, _route(), F.avg, _distance(), "avg_distance", "double")


def total_distance_by_year(s: DataFrame) -> DataFrame:
    return _measure(s, [_year().alias("year")], F.sum, _distance(), "total_distance", "bigint")


def total_distance_by_region(s: DataFrame) -> DataFrame:
    return _measure(s, [_region().alias("region")], F.sum, _distance(), "total_distance", "bigint")


def avg_seats_by_route(s: DataFrame) -> DataFrame:
    return _measure(s, _route(), F.avg, _seats(), "avg_seats", "double")


def total_seats_by_year(s: DataFrame) -> DataFrame:
    return _measure(s, [_year().alias("year")], F.sum, _seats(), "total_seats", "bigint")


def _count(s: DataFrame, keys: list[Column]) -> DataFrame:
    return s.groupBy(*keys).agg(F.count("*").alias("flights"))


def top_dest_by_flights(s: DataFrame) -> DataFrame:
    counts = _count(s, [_dest().alias("dest")])
    return top_rows(counts, [desc("flights"), asc("dest")], 1)


def top_dest_by_seats(s: DataFrame) -> DataFrame:
    seats = s.groupBy(_dest().alias("dest")).agg(F.sum(_seats()).cast("bigint").alias("seats"))
    return top_rows(seats, [desc("seats"), asc("dest")], 1)


# The origin the farthest-flight question asks about unless told otherwise.
DEFAULT_ORIGIN = "PDX"


def farthest_from_origin(s: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    rows = s.where(_origin() == F.lit(origin)).select(
        _origin().alias("origin"), _dest().alias("dest"), _distance().alias("distance"))
    return top_rows(rows, [desc("distance"), asc("dest")], 1)


def flights_by_month_dest(s: DataFrame) -> DataFrame:
    return _count(s, [_month().alias("month"), _dest().alias("dest")])


def top_model(s: DataFrame) -> DataFrame:
    counts = _count(s, [F.col("model_planes").alias("model")])
    return top_rows(counts, [desc("flights"), asc("model")], 1)


def flights_by_dest_model(s: DataFrame) -> DataFrame:
    counts = _count(s, [_dest().alias("dest"), F.col("model_planes").alias("model")])
    return sort_by(counts, [desc("flights"), asc("dest"), asc("model")])


def avg_engines_by_haul(s: DataFrame) -> DataFrame:
    return s.groupBy(F.col("haul_duration_flights").alias("haul")).agg(
        F.avg("engines_planes").alias("avg_engines"))


def top_season(s: DataFrame) -> DataFrame:
    counts = _count(s, [F.col("dep_season_flights").alias("season")])
    return top_rows(counts, [desc("flights"), asc("season")], 1)


def flights_by_dest_season(s: DataFrame) -> DataFrame:
    counts = _count(s, [_dest().alias("dest"), F.col("dep_season_flights").alias("season")])
    return sort_by(counts, [desc("flights"), asc("dest"), asc("season")])


def top_delay_categories(s: DataFrame, k: int = 2) -> DataFrame:
    counts = _count(s, [F.col("dep_delay_category_flights").alias("category")])
    return top_rows(counts, [desc("flights"), asc("category")], k)


def delay_category_by_route(s: DataFrame) -> DataFrame:
    counts = _count(s, [*_route(), F.col("dep_delay_category_flights").alias("category")])
    return sort_by(counts, [desc("flights"), asc("origin"), asc("dest"), asc("category")])


# Relative rank error allowed to the quantile sketch: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def delay_quantiles_by_region(s: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of positive arrival delays per region.

    ``percentile_approx`` keeps a mergeable quantile summary per task and group, so the
    shuffle carries summaries, not delays; every answer is one of the group's delays.
    """
    q = F.percentile_approx(_arr_delay(), [0.5, 0.9], QUANTILE_ACCURACY)
    return (s.where(_arr_delay() > 0).groupBy(_region().alias("region"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("region", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


# ---------------------------------------------------------------- quality over the star


def star_flag_columns() -> list[str]:
    return ([f"{f}{FACT_SUFFIX}" for f in aviation_rules.flags_of("flights")]
            + [f"{f}{ORIGIN_SUFFIX}" for f in aviation_rules.flags_of("airports")]
            + [f"{f}{DEST_SUFFIX}" for f in aviation_rules.flags_of("airports")]
            + [f"{f}{PLANE_SUFFIX}" for f in aviation_rules.flags_of("planes")])


def _flag_families(rows: DataFrame, flags: list[str], suffix: str) -> DataFrame:
    """(Var, family, n) for every flag that is set in ``rows``, which stand for ``n`` rows each."""
    each = F.inline(F.array(*[F.struct(F.lit(f"{f}{suffix}").alias("Var"),
                                       F.substring(f, 1, 1).alias("family")) for f in flags]))
    return rows.select(each, "n").where(F.col("family").isin(*REPORTED_FAMILIES))


def flag_counts(flights: DataFrame, airports: DataFrame, planes: DataFrame) -> DataFrame:
    """How often each flag has a code of each family in the flight star, as (Var, family, n).

    The star of the audited tables is counted without building it. A flight stands in it once for
    every combination of its matches, so flights are summed up by their flags, by airport and by
    aircraft, each weighted with the number of its other matches. Only such sums meet the flags of
    airports and aircraft. Flags that are never set have no row.
    """
    roles = {"origin": (airports, "faa", "airports", ORIGIN_SUFFIX),
             "dest": (airports, "faa", "airports", DEST_SUFFIX),
             "tailnum": (planes, "tailnum", "planes", PLANE_SUFFIX)}
    legs = flights
    for key, (dim, dim_key, _, _) in roles.items():
        matches = dim.groupBy(F.col(dim_key).alias(key)).agg(F.count("*").alias(f"{key}_matches"))
        legs = legs.join(matches, key, "left")

    def stands_for(*keys: str) -> Column:
        return F.sum(reduce(mul, [F.coalesce(f"{k}_matches", F.lit(1)) for k in keys])).alias("n")

    flags = aviation_rules.flags_of("flights")
    parts = [_flag_families(legs.groupBy(*flags).agg(stands_for(*roles)), flags, FACT_SUFFIX)]
    for key, (dim, dim_key, table, suffix) in roles.items():
        used = legs.groupBy(key).agg(stands_for(*[k for k in roles if k != key]))
        flags = aviation_rules.flags_of(table)
        there = dim.select(F.col(dim_key).alias(key), *flags)
        parts.append(_flag_families(used.join(there, key), flags, suffix))
    return reduce(DataFrame.unionByName, parts).groupBy("Var", "family").agg(F.sum("n").alias("n"))


def quality_matrix(counts: DataFrame, families: Sequence[str] = REPORTED_FAMILIES) -> DataFrame:
    """Issue matrix of ``flag_counts``: one row per flag column with its count per family, or 0."""
    none = counts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(flag).alias("Var"), F.lit("").alias("family"), F.lit(0).cast("bigint").alias("n"))
        for flag in star_flag_columns()])))
    return counts.unionByName(none).groupBy("Var").agg(*[
        F.sum(F.when(F.col("family") == family, F.col("n")).otherwise(0)).alias(family)
        for family in families])


def most_flagged(counts: DataFrame, family: str) -> DataFrame:
    """The flag column with the greatest count of ``family``; ties to the greatest name."""
    return arg_max(quality_matrix(counts, [family]), "Var", family)
