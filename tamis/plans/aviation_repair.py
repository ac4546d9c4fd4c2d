"""Repair and enrich the raw aviation extracts into the processed stage tables.

Processed airports: ``type_airports`` then ``classify_airports`` (11 columns).
Processed planes: ``repair_planes`` then ``recode_planes`` (13 columns).
Processed flights: ``repair_flights`` then ``enrich_flights`` (18 columns).

Every step keeps each input row, repeats and late arrivals included. Row-wise steps are one
projection each. The two steps that need group statistics (plane build years by maker and
model, expected air time by route) aggregate first and join the small result back, which
avoids shuffling the whole table by a possibly hot key the way a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.functions.parse import decimal_or_null, integer_or_null, is_na
from tamis.functions.rules import first_match
from tamis.functions.text import (
    clock_text, contains_any, keyword_class, minutes_after_clock, minutes_text,
)
from tamis.operators.joins import group_statistic

# ---------------------------------------------------------------- airports

# Longitude bands, in degrees.
ALASKA_BELOW = -124.0
OFFSHORE_ABOVE = -50.0
WEST_EAST_SPLIT = -95.0
# Time zones (hours from UTC) whose airports observe daylight saving code A.
DST_A_TZ = (-7, -5)


def type_airports(raw: DataFrame) -> DataFrame:
    """Cast airport text, floor negative altitudes, repair ``dst`` and add ``region``."""
    typed = raw.select(
        "faa", "name",
        decimal_or_null("lat").alias("lat"),
        decimal_or_null("lon").alias("lon"),
        integer_or_null("alt").alias("alt"),
        integer_or_null("tz").alias("tz"),
        "dst",
    )
    alt = F.when(F.col("alt") < 0, F.lit(0)).otherwise(F.col("alt"))
    dst_by_tz = F.when(F.col("tz").between(*DST_A_TZ), F.lit("A")).otherwise(F.col("dst"))
    dst = F.when(dst_by_tz == "U", F.lit("A")).otherwise(dst_by_tz)
    lon = F.col("lon")
    region = first_match([
        (lon < ALASKA_BELOW, "ALASKA"),
        (lon > OFFSHORE_ABOVE, "OFFSHORE"),
        (lon.between(ALASKA_BELOW, WEST_EAST_SPLIT), "MAINLAND-WEST"),
        ((lon > WEST_EAST_SPLIT) & (lon <= OFFSHORE_ABOVE), "MAINLAND-EAST"),
    ])
    return typed.select("faa", "name", "lat", "lon", alt.alias("alt"), "tz",
                        dst.alias("dst"), region.alias("region"))


# Keywords in airport names, case-sensitive, tested in order.
AIRPORT_KINDS = [
    (["Airport", "Tradeport", "Heliport", "Arpt"], "AP"),
    (["Aerodrome"], "AD"),
    (["airpark", "Aero Park"], "AK"),
    (["Field", "Fld"], "FL"),
]
MILITARY_KEYWORDS = [
    "Base", "Aaf", "AFs", "Ahp", "Afb", "LRRS", "Lrrs", "Arb", "Naf", "NAS", "Nas", "Jrb",
    "Ns", "As", "Cgas", "Angb",
]
ADMINISTRATION_LEVELS = [
    (["International", "Intl", "Intercontinental"], "I"),
    (["National", "Natl"], "N"),
    (["Regional", "Reigonal", "Rgnl", "County", "Metro", "Metropolitan"], "R"),
    (["Municipal", "Muni", "City"], "M"),
]


def classify_airports(airports: DataFrame) -> DataFrame:
    """Add ``type``, ``military`` and ``administration`` from keywords in ``name``."""
    return airports.withColumns({
        "type": keyword_class("name", AIRPORT_KINDS),
        "military": F.coalesce(contains_any("name", MILITARY_KEYWORDS), F.lit(False)),
        "administration": keyword_class("name", ADMINISTRATION_LEVELS),
    })


def process_airports(raw: DataFrame) -> DataFrame:
    return classify_airports(type_airports(raw))


# ---------------------------------------------------------------- planes

# A build year of 0 stands for this year in the extract.
ZERO_YEAR_MEANS = 1996
# The year the registered jobs compute plane ages against, so results do not change with
# the day they run; ``repair_planes`` defaults to the current year.
REPORT_YEAR = 2024
# Cruise speed estimate from seat count when the speed is unknown.
SEATS_PER_SPEED_UNIT = 0.36


def impute_from_groups(df: DataFrame, target: str, levels: list[list[str]],
                       measure=F.min) -> DataFrame:
    """Fill NULL ``target`` from the first group level that has a value.

    Each level is a list of key columns, finest first. For each level the statistic
    ``measure(target)`` is aggregated over non-NULL keys and left-joined back; a row takes the
    first non-NULL statistic. Known values never change and NULL keys match nothing.
    """
    out = df
    fills = []
    for i, keys in enumerate(levels):
        name = f"__fill{i}"
        stats = group_statistic(df.where(F.col(target).isNotNull()), keys,
                                measure(F.col(target)), name)
        out = out.join(stats, keys, "left")
        fills.append(F.col(name))
    filled = F.coalesce(F.col(target), *fills)
    return out.withColumn(target, filled).drop(*[f"__fill{i}" for i in range(len(levels))])


def repair_planes(raw: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Cast plane text, fix year 0, impute missing years, add ``age``, fill ``speed``.

    ``age`` counts from ``as_of_year``, by default the year of the current date.
    """
    typed = raw.select(
        "tailnum",
        integer_or_null("year").alias("year"),
        "type", "manufacturer", "model",
        integer_or_null("engines").alias("engines"),
        integer_or_null("seats").alias("seats"),
        integer_or_null("speed").alias("speed"),
        "engine",
    )
    fixed = typed.withColumn(
        "year", F.when(F.col("year") == 0, F.lit(ZERO_YEAR_MEANS)).otherwise(F.col("year")))
    imputed = impute_from_groups(fixed, "year", [["manufacturer", "model"], ["manufacturer"]])
    as_of = F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    speed = F.ceil(F.coalesce(F.col("speed").cast("double"),
                              F.col("seats") / F.lit(SEATS_PER_SPEED_UNIT))).cast("bigint")
    return imputed.select(
        "tailnum", "year", "type", "manufacturer", "model", "engines", "seats",
        speed.alias("speed"), "engine",
        (as_of.cast("bigint") - F.col("year")).try_cast("int").alias("age"),
    )


PLANE_TYPE_CODES = [
    ("Fixed wing multi engine", "MULTI_ENG"),
    ("Fixed wing single engine", "SINGLE_ENG"),
    ("Rotorcraft", "ROTORCRAFT"),
]
# Maker aliases and the names they stand for.
MAKER_ALIASES = [
    ("AIRBUS INDUSTRIE", "AIRBUS"),
    ("BOMBARDIER INC", "BOMBARDIER"),
    ("CIRRUS DESIGN CORP", "CIRRUS"),
    ("BARKER JACK L", "BARKER JACK"),
    ("GULFSTREAM AEROSPACE", "GULFSTREAM"),
]
# Makers whose longer spellings (at least three more characters) fold into one name.
MAKER_STEMS = [
    ("MCDONNELL DOUGLAS...", "MCDONNELL DOUGLAS"),
    ("ROBINSON HELICOPT...", "ROBINSON HELICOPTER"),
]


def recode_planes(planes: DataFrame) -> DataFrame:
    """Recode type, maker aliases and engine kinds; add ``tailchar`` and ``model1``."""
    t = F.col("type")
    type_code = first_match([(t == raw, code) for raw, code in PLANE_TYPE_CODES])
    m = F.col("manufacturer")
    maker = first_match(
        [(m == alias, name) for alias, name in MAKER_ALIASES]
        + [(m.rlike(stem), name) for stem, name in MAKER_STEMS],
        default=m,
    )
    e = F.col("engine")
    engine_type = first_match([
        (e.contains("Turbo-"), F.upper(F.regexp_extract(e, r"(?s)Turbo-(.*)", 1))),
        (e == "4 Cycle", F.lit("CYCLE")),
    ], default=e)
    return planes.select(
        "tailnum", "year",
        type_code.alias("type"),
        maker.alias("manufacturer"),
        "model", "engines", "seats", "speed", "engine",
        F.regexp_replace("tailnum", r"[0-9N|]", "").alias("tailchar"),
        "age",
        F.trim(F.regexp_replace("model", r"\([^)]+\)", "")).alias("model1"),
        engine_type.alias("engine_type"),
    )


def process_planes(raw: DataFrame, as_of_year: int | None = REPORT_YEAR) -> DataFrame:
    return recode_planes(repair_planes(raw, as_of_year))


# ---------------------------------------------------------------- flights

FLIGHT_INT_COLUMNS = ["year", "month", "day", "dep_delay", "arr_delay", "air_time",
                      "distance", "hour", "minute"]


def typed_flights(raw: DataFrame) -> DataFrame:
    """Cast flight text, fill clock parts, wrap hour 24, build ``dep_datetime``."""
    typed = raw.withColumns({c: integer_or_null(c) for c in FLIGHT_INT_COLUMNS})
    hour0 = F.coalesce(F.col("hour"), F.lit(0))
    hour = F.when(hour0 == 24, F.lit(0)).otherwise(hour0)
    minute = F.coalesce(F.col("minute"), F.lit(0))
    return typed.withColumns({"hour": hour, "minute": minute}).withColumn(
        "dep_datetime", F.try_make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0)))


def repair_flights(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed flights with delays and departure clocks filled in, without the parts of their date.

    ``keep`` names further columns of ``raw`` to pass on.
    """
    dep_time = F.when(is_na("dep_time"), clock_text(F.col("hour"), F.col("minute"))).otherwise(
        F.col("dep_time"))
    return typed_flights(raw).select(
        "day",
        dep_time.alias("dep_time"),
        F.coalesce(F.col("dep_delay"), F.lit(0)).alias("dep_delay"),
        "arr_time",
        F.coalesce(F.col("arr_delay"), F.lit(0)).alias("arr_delay"),
        "carrier", "tailnum", "flight", "origin", "dest", "air_time", "distance",
        "dep_datetime", *keep,
    )


# Projected air time: 0.1 minute per mile plus 20 minutes.
PROJECTED_PER_MILE = 0.1
PROJECTED_BASE = 20.0
HAUL_BANDS = (20, 180, 300)
# Season starts, as (month, day, hour, minute), each year; a season ends where the next starts.
SPRING_START = (3, 20, 15, 33)
SPRING_END = (6, 21, 10, 14)
SUMMER_END = (9, 23, 2, 4)
FALL_END = (12, 21, 21, 48)
MAJOR_DELAY_ABOVE = 60


def _calendar_minute(ts: Column) -> Column:
    """Month, day, hour and minute of a timestamp as one comparable integer (MMDDHHmm)."""
    return F.month(ts) * 1000000 + F.dayofmonth(ts) * 10000 + F.hour(ts) * 100 + F.minute(ts)


def _key(month: int, day: int, hour: int, minute: int) -> int:
    return month * 1000000 + day * 10000 + hour * 100 + minute


def season(ts: Column) -> Column:
    """SPRING, SUMMER, FALL or WINTER by fixed calendar cut-offs; NULL is WINTER.

    Compared to the minute with inclusive ends: 06-21 10:14 is still SPRING.
    """
    k = _calendar_minute(ts)
    spring_end, summer_end, fall_end = _key(*SPRING_END), _key(*SUMMER_END), _key(*FALL_END)
    return first_match([
        (k.between(_key(*SPRING_START), spring_end), "SPRING"),
        ((k > spring_end) & (k <= summer_end), "SUMMER"),
        ((k > summer_end) & (k <= fall_end), "FALL"),
    ], default=F.lit("WINTER"))


def route_air_time(flights: DataFrame) -> DataFrame:
    """Mean observed air time per (origin, dest) with both known, truncated to int.

    One row per route: partial aggregation leaves each task a row per route it saw, so the
    shuffle is small even when one origin carries a third of the flights.
    """
    return group_statistic(
        flights.where(F.col("air_time").isNotNull()), ["origin", "dest"],
        F.avg("air_time"), "air_time_expected",
    ).select("origin", "dest", F.col("air_time_expected").cast("int").alias("air_time_expected"))


def enrich_flights(flights: DataFrame, routes: DataFrame | None = None) -> DataFrame:
    """Fill air and arrival times and add haul, season and delay classes (18 columns).

    ``routes`` is the route statistic of these flights (``route_air_time``) when the caller
    has already computed it, for example to broadcast it after checking its size.
    """
    projected = (F.lit(PROJECTED_PER_MILE) * F.col("distance") + F.lit(PROJECTED_BASE)
                 ).cast("int")
    routes = route_air_time(flights) if routes is None else routes
    with_route = flights.join(routes, ["origin", "dest"], "left")
    stage = with_route.withColumn("air_time_projected", projected)
    air = F.coalesce(F.col("air_time"),
                     F.greatest(F.col("air_time_projected"), F.col("air_time_expected")))
    stage = stage.withColumn("air_time", air)
    # A column of its own, as the text below reads it several times.
    stage = stage.withColumn("arrival", F.when(
        is_na("arr_time"), minutes_after_clock("dep_time", F.col("air_time"))))
    arr_time = F.when(is_na("arr_time"), minutes_text("arrival")).otherwise(F.col("arr_time"))
    a = F.col("air_time")
    short, medium = HAUL_BANDS[1], HAUL_BANDS[2]
    haul = first_match([
        (a.between(HAUL_BANDS[0], short), "SHORT-HAUL"),
        ((a > short) & (a <= medium), "MEDIUM-HAUL"),
        (a > medium, "LONG-HAUL"),
    ])
    d = F.col("dep_delay")
    delay_category = first_match([
        (d < 0, "ANTECIPATED"),
        (d == 0, "INTIME"),
        (d.between(1, MAJOR_DELAY_ABOVE), "MINOR"),
        (d > MAJOR_DELAY_ABOVE, "MAJOR"),
    ])
    return stage.select(
        "day", "dep_time", "dep_delay",
        arr_time.alias("arr_time"),
        "arr_delay", "carrier", "tailnum", "flight", "origin", "dest", "air_time", "distance",
        "dep_datetime", "air_time_projected", "air_time_expected",
        haul.alias("haul_duration"),
        season(F.col("dep_datetime")).alias("dep_season"),
        delay_category.alias("dep_delay_category"),
    )


def process_flights(raw: DataFrame) -> DataFrame:
    return enrich_flights(repair_flights(raw))
