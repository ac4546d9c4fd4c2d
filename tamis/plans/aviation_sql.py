"""DuckDB SQL stating what the aviation queries return, for checking the Spark jobs.

Each constant is one query over the raw tables registered as views (``airports``,
``planes``, ``flights``). Shared steps are CTE texts composed below: typed and processed
tables, the flight star and the audited tables. Written from the rules themselves rather than
from the Spark code, so the two sides do not share a mistake.
"""

from __future__ import annotations

# ---------------------------------------------------------------- expression helpers

INT_TEXT = r"[+-]?[0-9]+"
DEC_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def int_of(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{INT_TEXT}') THEN TRY_CAST({x} AS INTEGER) END)"


def dec_of(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{DEC_TEXT}') THEN TRY_CAST({x} AS DOUBLE) END)"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = 'NA')"


def any_of(x: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({x}, '{w}')" for w in words) + ")"


def days_in_month(y: str, m: str) -> str:
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    return (f"(CASE WHEN {m} = 2 THEN (CASE WHEN {leap} THEN 29 ELSE 28 END) "
            f"WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END)")


def timestamp_of(y: str, mo: str, d: str, h: str, mi: str) -> str:
    valid = (f"{y} IS NOT NULL AND {mo} BETWEEN 1 AND 12 AND {d} >= 1 "
             f"AND {d} <= {days_in_month(y, mo)} AND {h} BETWEEN 0 AND 23 "
             f"AND {mi} BETWEEN 0 AND 59")
    return f"(CASE WHEN {valid} THEN make_timestamp({y}, {mo}, {d}, {h}, {mi}, 0) END)"


# ---------------------------------------------------------------- audit flags

AIRPORT_FLAGS = {
    "qa_faa": "CASE WHEN faa IS NULL THEN 'M' WHEN length(faa) NOT BETWEEN 3 AND 5 THEN 'F' END",
    "qa_name": "CASE WHEN name IS NULL THEN 'M' END",
    "qa_lat": (f"CASE WHEN {missing('lat')} THEN 'M' WHEN {dec_of('lat')} IS NULL THEN 'A' "
               f"WHEN {dec_of('lat')} NOT BETWEEN -180 AND 180 THEN 'I' END"),
    "qa_lon": (f"CASE WHEN {missing('lon')} THEN 'M' WHEN {dec_of('lon')} IS NULL THEN 'A' "
               f"WHEN {dec_of('lon')} NOT BETWEEN -180 AND 180 THEN 'I' END"),
    "qa_alt": (f"CASE WHEN {missing('alt')} THEN 'M' WHEN {dec_of('alt')} IS NULL THEN 'A' "
               f"WHEN {dec_of('alt')} < 0 THEN 'I' END"),
    "qa_tz": (f"CASE WHEN {missing('tz')} THEN 'M' WHEN {dec_of('tz')} IS NULL THEN 'A' "
              f"WHEN {dec_of('tz')} NOT BETWEEN -11 AND 14 THEN 'I' END"),
    "qa_dst": ("CASE WHEN dst IS NULL THEN 'M' WHEN regexp_matches(dst, '[0-9]') THEN 'N' "
               "WHEN dst NOT IN ('E', 'A', 'S', 'O', 'Z', 'N', 'U') THEN 'C' END"),
}

_MAKERS = ("'AIRBUS', 'BARKER JACK', 'BELL', 'BOEING', 'BOMBARDIER', 'CANADAIR', 'CESSNA', "
           "'CIRRUS', 'EMBRAER', 'GULFSTREAM', 'KILDALL GARY', 'LAMBERT RICHARD', 'MARZ BARRY', "
           "'MCDONNELL DOUGLAS', 'PIPER', 'ROBINSON HELICOPTER', 'SIKORSKY'")

PLANE_FLAGS = {
    "qa_tailnum": ("CASE WHEN tailnum IS NULL THEN 'M' WHEN length(tailnum) <> 6 THEN 'S' "
                   "WHEN substr(tailnum, 1, 1) IN ('I', 'O', '0') THEN 'FE' "
                   "WHEN substr(tailnum, 1, 1) <> 'N' THEN 'FN' "
                   "WHEN NOT (regexp_matches(tailnum, '^N[1-9][0-9]{3}[^IO]') "
                   "OR regexp_matches(tailnum, '^N[1-9][0-9]{2}[^IO]{2}')) THEN 'F' END"),
    "qa_year": (f"CASE WHEN {int_of('year')} IS NULL THEN 'M' "
                f"WHEN {int_of('year')} <= 1950 THEN 'I' END"),
    "qa_type": ("CASE WHEN type IS NULL THEN 'M' WHEN type NOT IN ('Fixed wing multi engine', "
                "'Fixed wing single engine', 'Rotorcraft') THEN 'C' END"),
    "qa_manufacturer": (f"CASE WHEN manufacturer IS NULL THEN 'M' "
                        f"WHEN manufacturer NOT IN ({_MAKERS}) THEN 'C' END"),
    "qa_model": ("CASE WHEN model IS NULL THEN 'M' "
                 "WHEN (manufacturer = 'BOEING' AND NOT starts_with(model, '7')) "
                 "OR (manufacturer = 'AIRBUS' AND NOT starts_with(model, 'A')) "
                 "OR (manufacturer IN ('BOMBARDIER', 'CANADAIR') AND NOT starts_with(model, 'CL')) "
                 "OR (manufacturer = 'MCDONNELL DOUGLAS' AND NOT starts_with(model, 'MD') "
                 "AND NOT starts_with(model, 'DC')) THEN 'F' END"),
}


def _int_rule(c: str, lo: int, hi: int) -> str:
    return (f"CASE WHEN {missing(c)} THEN 'M' WHEN {int_of(c)} IS NULL THEN 'A' "
            f"WHEN {int_of(c)} NOT BETWEEN {lo} AND {hi} THEN 'I' END")


PLANE_SPEC_FLAGS = {
    "qa_engines": _int_rule("engines", 1, 4),
    "qa_seats": _int_rule("seats", 2, 500),
    "qa_speed": _int_rule("speed", 50, 150),
    "qa_engine": ("CASE WHEN engine IS NULL THEN 'M' WHEN engine NOT IN ('Turbo-fan', "
                  "'Turbo-jet', 'Turbo-prop', 'Turbo-shaft', '4 Cycle') THEN 'C' END"),
}

_CLOCK = "([0-9]|1[0-9]|2[0-3])[0-5][0-9]"

FLIGHT_SCHEDULE_FLAGS = {
    "qa_year_month_day": (
        f"CASE WHEN {int_of('year')} IS NULL THEN 'MY' WHEN {int_of('month')} IS NULL THEN 'MM' "
        f"WHEN {int_of('day')} IS NULL THEN 'MD' WHEN {int_of('year')} < 1950 THEN 'IY' "
        f"WHEN {int_of('month')} NOT BETWEEN 1 AND 12 THEN 'IM' "
        f"WHEN {int_of('day')} > 31 OR ({int_of('month')} = 2 AND {int_of('day')} > 29) "
        f"THEN 'ID' END"),
    "qa_hour_minute": (
        f"CASE WHEN {int_of('hour')} IS NULL THEN 'MH' WHEN {int_of('minute')} IS NULL THEN 'MM' "
        f"WHEN {int_of('hour')} NOT BETWEEN 0 AND 24 THEN 'IH' "
        f"WHEN {int_of('minute')} NOT BETWEEN 0 AND 59 THEN 'IM' END"),
    "qa_dep_arr": (
        f"CASE WHEN {missing('dep_time')} THEN 'MD' WHEN {missing('arr_time')} THEN 'MA' "
        f"WHEN NOT regexp_full_match(dep_time, '{_CLOCK}') THEN 'FD' "
        f"WHEN NOT regexp_full_match(arr_time, '{_CLOCK}') THEN 'FA' END"),
    "qa_dep_arr_delay": (
        f"CASE WHEN {int_of('dep_delay')} IS NULL THEN 'MD' "
        f"WHEN {int_of('arr_delay')} IS NULL THEN 'MA' END"),
}

FLIGHT_ROUTE_FLAGS = {
    "qa_carrier": ("CASE WHEN carrier IS NULL THEN 'M' "
                   "WHEN regexp_full_match(carrier, '[0-9]*') THEN 'F' END"),
    "qa_tailnum": (f"CASE WHEN {missing('tailnum')} THEN 'M' WHEN length(tailnum) <> 6 THEN 'S' "
                   "WHEN substr(tailnum, 1, 1) IN ('I', 'O', '0') THEN 'FE' "
                   "WHEN substr(tailnum, 1, 1) <> 'N' THEN 'FN' "
                   "WHEN NOT regexp_full_match(tailnum, 'N[0-9]{1,4}[A-Z]{1,2}') THEN 'F' END"),
    "qa_flight": ("CASE WHEN flight IS NULL THEN 'M' "
                  "WHEN NOT regexp_full_match(flight, '[0-9]{4}') THEN 'F' END"),
    "qa_origin_dest": ("CASE WHEN origin IS NULL THEN 'MO' WHEN dest IS NULL THEN 'MD' "
                       "WHEN NOT regexp_full_match(origin, '[A-Za-z0-9_]{3}') THEN 'FO' "
                       "WHEN NOT regexp_full_match(dest, '[A-Za-z0-9_]{3}') THEN 'FD' END"),
}

_AIR, _DIST = int_of("air_time"), int_of("distance")
FLIGHT_TIME_FLAGS = {
    "qa_air_time": (f"CASE WHEN {_AIR} IS NULL THEN 'M' "
                    f"WHEN {_AIR} NOT BETWEEN 20 AND 500 THEN 'I' END"),
    "qa_distance": (f"CASE WHEN {_DIST} IS NULL THEN 'M' "
                    f"WHEN {_DIST} NOT BETWEEN 50 AND 3000 THEN 'I' END"),
    "qa_distance_airtime": (
        f"CASE WHEN {_AIR} IS NULL THEN 'M' WHEN {_DIST} IS NULL THEN NULL "
        f"WHEN {_AIR} >= 0.1::DOUBLE * {_DIST} + 30 THEN 'TL' "
        f"WHEN {_AIR} <= 0.1::DOUBLE * {_DIST} + 10 THEN 'TS' ELSE 'TR' END"),
}

FLIGHT_FLAGS = {**FLIGHT_SCHEDULE_FLAGS, **FLIGHT_ROUTE_FLAGS, **FLIGHT_TIME_FLAGS}
ALL_PLANE_FLAGS = {**PLANE_FLAGS, **PLANE_SPEC_FLAGS}
FLAGS_BY_TABLE = {"airports": AIRPORT_FLAGS, "planes": ALL_PLANE_FLAGS, "flights": FLIGHT_FLAGS}


def audit_select(table: str, flags: dict[str, str]) -> str:
    cols = ", ".join(f"{expr} AS {name}" for name, expr in flags.items())
    return f"SELECT *, {cols} FROM {table}"


AIRPORTS_AUDIT_SQL = audit_select("airports", AIRPORT_FLAGS)
PLANES_AUDIT_SQL = audit_select("planes", PLANE_FLAGS)
PLANES_AUDIT_SPECS_SQL = audit_select("planes", PLANE_SPEC_FLAGS)
FLIGHTS_AUDIT_SCHEDULE_SQL = audit_select("flights", FLIGHT_SCHEDULE_FLAGS)
FLIGHTS_AUDIT_ROUTE_SQL = audit_select("flights", FLIGHT_ROUTE_FLAGS)
FLIGHTS_AUDIT_TIMES_SQL = audit_select("flights", FLIGHT_TIME_FLAGS)
FLIGHTS_AUDIT_ALL_SQL = audit_select("flights", FLIGHT_FLAGS)

AUDITED_CTES = ", ".join(
    f"a_{t} AS ({audit_select(t, flags)})" for t, flags in FLAGS_BY_TABLE.items())

FLAG_CODE_COUNTS_SQL = "WITH " + AUDITED_CTES + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f}' AS flag_column, {f} AS code, count(*) AS n "
    f"FROM a_{t} GROUP BY {f}"
    for t, flags in FLAGS_BY_TABLE.items() for f in flags
)

# ---------------------------------------------------------------- processed tables

_DST0 = "(CASE WHEN tz BETWEEN -7 AND -5 THEN 'A' ELSE dst END)"
TYPED_AIRPORTS_CTE = (
    "t_airports AS (SELECT faa, name, lat, lon, CASE WHEN alt < 0 THEN 0 ELSE alt END AS alt, tz, "
    f"CASE WHEN {_DST0} = 'U' THEN 'A' ELSE {_DST0} END AS dst, "
    "CASE WHEN lon < -124 THEN 'ALASKA' WHEN lon > -50 THEN 'OFFSHORE' "
    "WHEN lon BETWEEN -124 AND -95 THEN 'MAINLAND-WEST' "
    "WHEN lon > -95 AND lon <= -50 THEN 'MAINLAND-EAST' END AS region "
    f"FROM (SELECT faa, name, {dec_of('lat')} AS lat, {dec_of('lon')} AS lon, "
    f"{int_of('alt')} AS alt, {int_of('tz')} AS tz, dst FROM airports))"
)
PROCESSED_AIRPORTS_CTE = TYPED_AIRPORTS_CTE + (
    ", p_airports AS (SELECT *, "
    f"CASE WHEN {any_of('name', ['Airport', 'Tradeport', 'Heliport', 'Arpt'])} THEN 'AP' "
    f"WHEN {any_of('name', ['Aerodrome'])} THEN 'AD' "
    f"WHEN {any_of('name', ['airpark', 'Aero Park'])} THEN 'AK' "
    f"WHEN {any_of('name', ['Field', 'Fld'])} THEN 'FL' END AS type, "
    "coalesce(" + any_of('name', ['Base', 'Aaf', 'AFs', 'Ahp', 'Afb', 'LRRS', 'Lrrs', 'Arb',
                                  'Naf', 'NAS', 'Nas', 'Jrb', 'Ns', 'As', 'Cgas', 'Angb'])
    + ", false) AS military, "
    f"CASE WHEN {any_of('name', ['International', 'Intl', 'Intercontinental'])} THEN 'I' "
    f"WHEN {any_of('name', ['National', 'Natl'])} THEN 'N' "
    f"WHEN {any_of('name', ['Regional', 'Reigonal', 'Rgnl', 'County', 'Metro', 'Metropolitan'])}"
    " THEN 'R' "
    f"WHEN {any_of('name', ['Municipal', 'Muni', 'City'])} THEN 'M' END AS administration "
    "FROM t_airports)"
)

REPAIRED_PLANES_CTE = (
    "z_planes AS (SELECT tailnum, CASE WHEN y = 0 THEN 1996 ELSE y END AS year, type, "
    "manufacturer, model, engines, seats, speed, engine FROM (SELECT tailnum, "
    f"{int_of('year')} AS y, type, manufacturer, model, {int_of('engines')} AS engines, "
    f"{int_of('seats')} AS seats, {int_of('speed')} AS speed, engine FROM planes)), "
    "mm_years AS (SELECT manufacturer, model, min(year) AS y FROM z_planes "
    "WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY manufacturer, model), "
    "m_years AS (SELECT manufacturer, min(year) AS y FROM z_planes "
    "WHERE manufacturer IS NOT NULL GROUP BY manufacturer), "
    "r_planes AS (SELECT z.tailnum, CAST(coalesce(z.year, mm.y, m.y) AS INTEGER) AS year, "
    "z.type, z.manufacturer, z.model, z.engines, z.seats, "
    "CAST(ceil(coalesce(CAST(z.speed AS DOUBLE), z.seats / 0.36::DOUBLE)) AS BIGINT) AS speed, "
    "z.engine, CAST(2024 - coalesce(z.year, mm.y, m.y) AS INTEGER) AS age FROM z_planes z "
    "LEFT JOIN mm_years mm ON z.manufacturer = mm.manufacturer AND z.model = mm.model "
    "LEFT JOIN m_years m ON z.manufacturer = m.manufacturer)"
)
PROCESSED_PLANES_CTE = REPAIRED_PLANES_CTE + (
    ", p_planes AS (SELECT tailnum, year, "
    "CASE type WHEN 'Fixed wing multi engine' THEN 'MULTI_ENG' "
    "WHEN 'Fixed wing single engine' THEN 'SINGLE_ENG' WHEN 'Rotorcraft' THEN 'ROTORCRAFT' END "
    "AS type, "
    "CASE WHEN manufacturer = 'AIRBUS INDUSTRIE' THEN 'AIRBUS' "
    "WHEN manufacturer = 'BOMBARDIER INC' THEN 'BOMBARDIER' "
    "WHEN manufacturer = 'CIRRUS DESIGN CORP' THEN 'CIRRUS' "
    "WHEN manufacturer = 'BARKER JACK L' THEN 'BARKER JACK' "
    "WHEN manufacturer = 'GULFSTREAM AEROSPACE' THEN 'GULFSTREAM' "
    "WHEN regexp_matches(manufacturer, 'MCDONNELL DOUGLAS...') THEN 'MCDONNELL DOUGLAS' "
    "WHEN regexp_matches(manufacturer, 'ROBINSON HELICOPT...') THEN 'ROBINSON HELICOPTER' "
    "ELSE manufacturer END AS manufacturer, "
    "model, engines, seats, speed, engine, "
    "regexp_replace(tailnum, '[0-9N|]', '', 'g') AS tailchar, age, "
    r"trim(regexp_replace(model, '\([^)]+\)', '', 'g')) AS model1, "
    "CASE WHEN contains(engine, 'Turbo-') "
    "THEN upper(substr(engine, strpos(engine, 'Turbo-') + 6)) "
    "WHEN engine = '4 Cycle' THEN 'CYCLE' ELSE engine END AS engine_type FROM r_planes)"
)

_TS = timestamp_of("year", "month", "day", "hour", "minute")
REPAIRED_FLIGHTS_CTE = (
    "i_flights AS (SELECT "
    f"{int_of('year')} AS year, {int_of('month')} AS month, {int_of('day')} AS day, dep_time, "
    f"{int_of('dep_delay')} AS dep_delay, arr_time, {int_of('arr_delay')} AS arr_delay, "
    "carrier, tailnum, flight, origin, dest, "
    f"{int_of('air_time')} AS air_time, {int_of('distance')} AS distance, "
    f"coalesce({int_of('hour')}, 0) AS h0, coalesce({int_of('minute')}, 0) AS minute "
    "FROM flights), "
    "h_flights AS (SELECT *, CASE WHEN h0 = 24 THEN 0 ELSE h0 END AS hour FROM i_flights), "
    "r_flights AS (SELECT day, "
    f"CASE WHEN {missing('dep_time')} THEN printf('%d%02d', hour, minute) ELSE dep_time END "
    "AS dep_time, coalesce(dep_delay, 0) AS dep_delay, arr_time, "
    "coalesce(arr_delay, 0) AS arr_delay, carrier, tailnum, flight, origin, dest, air_time, "
    f"distance, {_TS} AS dep_datetime FROM h_flights)"
)

_DEP_MIN = ("(CASE WHEN regexp_full_match(dep_time, '[0-9]+') AND TRY_CAST(dep_time AS INTEGER) % 100 < 60 THEN "
            "(TRY_CAST(dep_time AS INTEGER) // 100) * 60 + TRY_CAST(dep_time AS INTEGER) % 100 END)")
_ARR_TOT = f"((({_DEP_MIN} + air_time) % 1440 + 1440) % 1440)"
_SEASON_KEY = ("(month(dep_datetime) * 1000000 + day(dep_datetime) * 10000 "
               "+ hour(dep_datetime) * 100 + minute(dep_datetime))")
PROCESSED_FLIGHTS_CTE = REPAIRED_FLIGHTS_CTE + (
    ", routes AS (SELECT origin, dest, CAST(trunc(avg(air_time)) AS INTEGER) AS expected "
    "FROM r_flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND air_time IS NOT NULL "
    "GROUP BY origin, dest), "
    "e_flights AS (SELECT f.*, CAST(trunc(0.1::DOUBLE * f.distance + 20) AS INTEGER) "
    "AS air_time_projected, r.expected AS air_time_expected FROM r_flights f "
    "LEFT JOIN routes r ON f.origin = r.origin AND f.dest = r.dest), "
    "g_flights AS (SELECT * REPLACE (coalesce(air_time, CASE "
    "WHEN air_time_projected IS NULL THEN air_time_expected "
    "WHEN air_time_expected IS NULL THEN air_time_projected "
    "ELSE greatest(air_time_projected, air_time_expected) END) AS air_time) FROM e_flights), "
    "p_flights AS (SELECT day, dep_time, dep_delay, "
    f"CASE WHEN {missing('arr_time')} THEN "
    f"(CASE WHEN {_ARR_TOT} IS NOT NULL THEN printf('%d%02d', {_ARR_TOT} // 60, {_ARR_TOT} % 60) END) "
    "ELSE arr_time END AS arr_time, "
    "arr_delay, carrier, tailnum, flight, origin, dest, air_time, distance, dep_datetime, "
    "air_time_projected, air_time_expected, "
    "CASE WHEN air_time BETWEEN 20 AND 180 THEN 'SHORT-HAUL' "
    "WHEN air_time > 180 AND air_time <= 300 THEN 'MEDIUM-HAUL' "
    "WHEN air_time > 300 THEN 'LONG-HAUL' END AS haul_duration, "
    f"CASE WHEN {_SEASON_KEY} BETWEEN 3201533 AND 6211014 THEN 'SPRING' "
    f"WHEN {_SEASON_KEY} > 6211014 AND {_SEASON_KEY} <= 9230204 THEN 'SUMMER' "
    f"WHEN {_SEASON_KEY} > 9230204 AND {_SEASON_KEY} <= 12212148 THEN 'FALL' "
    "ELSE 'WINTER' END AS dep_season, "
    "CASE WHEN dep_delay < 0 THEN 'ANTECIPATED' WHEN dep_delay = 0 THEN 'INTIME' "
    "WHEN dep_delay BETWEEN 1 AND 60 THEN 'MINOR' WHEN dep_delay > 60 THEN 'MAJOR' END "
    "AS dep_delay_category FROM g_flights)"
)

AIRPORTS_TRANSFORM_SQL = f"WITH {TYPED_AIRPORTS_CTE} SELECT * FROM t_airports"
AIRPORTS_CLASSIFY_SQL = f"WITH {PROCESSED_AIRPORTS_CTE} SELECT * FROM p_airports"
PLANES_REPAIR_SQL = f"WITH {REPAIRED_PLANES_CTE} SELECT * FROM r_planes"
PLANES_RECODE_SQL = f"WITH {PROCESSED_PLANES_CTE} SELECT * FROM p_planes"
FLIGHTS_REPAIR_SQL = f"WITH {REPAIRED_FLIGHTS_CTE} SELECT * FROM r_flights"
FLIGHTS_ENRICH_SQL = f"WITH {PROCESSED_FLIGHTS_CTE} SELECT * FROM p_flights"

PROCESSED_TABLE_SHAPES_SQL = (
    f"WITH {PROCESSED_AIRPORTS_CTE}, {PROCESSED_PLANES_CTE}, {PROCESSED_FLIGHTS_CTE} "
    "SELECT 'airports' AS table_name, count(*) AS rows, CAST(11 AS INTEGER) AS n_columns "
    "FROM p_airports UNION ALL SELECT 'planes', count(*), CAST(13 AS INTEGER) FROM p_planes "
    "UNION ALL SELECT 'flights', count(*), CAST(18 AS INTEGER) FROM p_flights"
)

STAGE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{t}' AS table_name, count(*) AS rows, true AS same FROM {t}"
    for stage in ("audited", "processed") for t in ("airports", "planes", "flights")
)

# ---------------------------------------------------------------- flight star

FLIGHT_COLUMNS = ["day", "dep_time", "dep_delay", "arr_time", "arr_delay", "carrier", "tailnum",
                  "flight", "origin", "dest", "air_time", "distance", "dep_datetime",
                  "air_time_projected", "air_time_expected", "haul_duration", "dep_season",
                  "dep_delay_category"]
AIRPORT_COLUMNS = ["faa", "name", "lat", "lon", "alt", "tz", "dst", "region", "type",
                   "military", "administration"]
PLANE_COLUMNS = ["tailnum", "year", "type", "manufacturer", "model", "engines", "seats",
                 "speed", "engine", "tailchar", "age", "model1", "engine_type"]

_STAR_SELECT = ", ".join(
    [f"f.{c} AS {c}_flights" for c in FLIGHT_COLUMNS]
    + [f"o.{c} AS {c}_airports_origin" for c in AIRPORT_COLUMNS]
    + [f"d.{c} AS {c}_airports_dest" for c in AIRPORT_COLUMNS]
    + [f"p.{c} AS {c}_planes" for c in PLANE_COLUMNS]
)
STAR_CTES = (
    f"{PROCESSED_AIRPORTS_CTE}, {PROCESSED_PLANES_CTE}, {PROCESSED_FLIGHTS_CTE}, "
    f"star AS (SELECT {_STAR_SELECT} FROM p_flights f "
    "LEFT JOIN p_airports o ON f.origin = o.faa LEFT JOIN p_airports d ON f.dest = d.faa "
    "LEFT JOIN p_planes p ON f.tailnum = p.tailnum)"
)
FLIGHT_STAR_VIEW_SQL = f"WITH {STAR_CTES} SELECT * FROM star"


def on_star(select: str) -> str:
    return f"WITH {STAR_CTES} {select}"


_REGION = "region_airports_dest"
_DEST = "faa_airports_dest"
_ORIGIN = "faa_airports_origin"
_YEAR = "CAST(year(dep_datetime_flights) AS INTEGER)"
_MONTH = "CAST(month(dep_datetime_flights) AS INTEGER)"
_POS_ARR = "CASE WHEN arr_delay_flights > 0 THEN arr_delay_flights END"

AIRPORTS_BY_REGION_SQL = on_star(
    f"SELECT {_REGION} AS region, CAST(count(DISTINCT {_DEST}) + "
    f"max(CASE WHEN {_DEST} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS airports "
    f"FROM star GROUP BY {_REGION}")
MAX_ALTITUDE_DROP_SQL = on_star(
    "SELECT CAST(max(alt_airports_origin - alt_airports_dest) AS INTEGER) AS max_altitude_drop "
    "FROM star")
AVG_DELAYS_SQL = on_star(
    f"SELECT avg({_POS_ARR}) AS avg_arr_delay, "
    "avg(CASE WHEN dep_delay_flights > 0 THEN dep_delay_flights END) AS avg_dep_delay FROM star")
AVG_DELAY_BY_REGION_SQL = on_star(
    f"SELECT {_REGION} AS region, avg(arr_delay_flights) AS avg_arr_delay FROM star "
    f"WHERE arr_delay_flights > 0 GROUP BY {_REGION}")
TOTAL_DELAY_BY_YEAR_SQL = on_star(
    f"SELECT {_YEAR} AS year, CAST(sum(arr_delay_flights) AS BIGINT) AS total_arr_delay "
    f"FROM star WHERE arr_delay_flights > 0 GROUP BY {_YEAR}")
TOTAL_DELAY_BY_YEAR_REGION_SQL = on_star(
    f"SELECT {_YEAR} AS year, {_REGION} AS region, "
    "CAST(sum(arr_delay_flights) AS BIGINT) AS total_arr_delay "
    f"FROM star WHERE arr_delay_flights > 0 GROUP BY {_YEAR}, {_REGION}")


def _grouped(keys: list[tuple[str, str]], agg: str, value: str, name: str, cast: str) -> str:
    sel = ", ".join(f"{expr} AS {alias}" for expr, alias in keys)
    grp = ", ".join(expr for expr, _ in keys)
    measure = f"CAST({agg}({value}) AS {cast}) AS {name}"
    if keys:
        return on_star(f"SELECT {sel}, {measure} FROM star GROUP BY {grp}")
    return on_star(f"SELECT {measure} FROM star")


_R = [(_REGION, "region")]
_ROUTE = [(_ORIGIN, "origin"), (_DEST, "dest")]
_Y = [(_YEAR, "year")]

AVG_AIR_TIME_SQL = _grouped([], "avg", "air_time_flights", "avg_air_time", "DOUBLE")
AVG_AIR_TIME_BY_REGION_SQL = _grouped(_R, "avg", "air_time_flights", "avg_air_time", "DOUBLE")
AVG_AIR_TIME_BY_ROUTE_SQL = _grouped(_ROUTE, "avg", "air_time_flights", "avg_air_time",
                                     "DOUBLE")
TOTAL_AIR_TIME_BY_YEAR_SQL = _grouped(_Y, "sum", "air_time_flights", "total_air_time",
                                      "BIGINT")
TOTAL_AIR_TIME_BY_REGION_SQL = _grouped(_R, "sum", "air_time_flights", "total_air_time",
                                        "BIGINT")
AVG_DISTANCE_SQL = _grouped([], "avg", "distance_flights", "avg_distance", "DOUBLE")
AVG_DISTANCE_BY_REGION_SQL = _grouped(_R, "avg", "distance_flights", "avg_distance", "DOUBLE")
AVG_DISTANCE_BY_ROUTE_SQL = _grouped(_ROUTE, "avg", "distance_flights", "avg_distance",
                                     "DOUBLE")
TOTAL_DISTANCE_BY_YEAR_SQL = _grouped(_Y, "sum", "distance_flights", "total_distance",
                                      "BIGINT")
TOTAL_DISTANCE_BY_REGION_SQL = _grouped(_R, "sum", "distance_flights", "total_distance",
                                        "BIGINT")
AVG_SEATS_BY_ROUTE_SQL = _grouped(_ROUTE, "avg", "seats_planes", "avg_seats", "DOUBLE")
TOTAL_SEATS_BY_YEAR_SQL = _grouped(_Y, "sum", "seats_planes", "total_seats", "BIGINT")

TOP_DEST_BY_FLIGHTS_SQL = on_star(
    f"SELECT {_DEST} AS dest, count(*) AS flights FROM star GROUP BY {_DEST} "
    "ORDER BY flights DESC, dest ASC NULLS LAST LIMIT 1")
TOP_DEST_BY_SEATS_SQL = on_star(
    f"SELECT {_DEST} AS dest, CAST(sum(seats_planes) AS BIGINT) AS seats FROM star "
    f"GROUP BY {_DEST} ORDER BY seats DESC NULLS LAST, dest ASC NULLS LAST LIMIT 1")
FARTHEST_FROM_PDX_SQL = on_star(
    f"SELECT {_ORIGIN} AS origin, {_DEST} AS dest, distance_flights AS distance FROM star "
    f"WHERE {_ORIGIN} = 'PDX' ORDER BY distance DESC NULLS LAST, dest ASC NULLS LAST LIMIT 1")
FLIGHTS_BY_MONTH_DEST_SQL = on_star(
    f"SELECT {_MONTH} AS month, {_DEST} AS dest, count(*) AS flights FROM star "
    f"GROUP BY {_MONTH}, {_DEST}")
TOP_MODEL_SQL = on_star(
    "SELECT model_planes AS model, count(*) AS flights FROM star GROUP BY model_planes "
    "ORDER BY flights DESC, model ASC NULLS LAST LIMIT 1")
FLIGHTS_BY_DEST_MODEL_SQL = on_star(
    f"SELECT {_DEST} AS dest, model_planes AS model, count(*) AS flights FROM star "
    f"GROUP BY {_DEST}, model_planes "
    "ORDER BY flights DESC, dest ASC NULLS LAST, model ASC NULLS LAST")
AVG_ENGINES_BY_HAUL_SQL = on_star(
    "SELECT haul_duration_flights AS haul, avg(engines_planes) AS avg_engines FROM star "
    "GROUP BY haul_duration_flights")
TOP_SEASON_SQL = on_star(
    "SELECT dep_season_flights AS season, count(*) AS flights FROM star "
    "GROUP BY dep_season_flights ORDER BY flights DESC, season ASC LIMIT 1")
FLIGHTS_BY_DEST_SEASON_SQL = on_star(
    f"SELECT {_DEST} AS dest, dep_season_flights AS season, count(*) AS flights FROM star "
    f"GROUP BY {_DEST}, dep_season_flights "
    "ORDER BY flights DESC, dest ASC NULLS LAST, season ASC NULLS LAST")
TOP_DELAY_CATEGORIES_SQL = on_star(
    "SELECT dep_delay_category_flights AS category, count(*) AS flights FROM star "
    "GROUP BY dep_delay_category_flights ORDER BY flights DESC, category ASC NULLS LAST LIMIT 2")
DELAY_CATEGORY_BY_ROUTE_SQL = on_star(
    f"SELECT {_ORIGIN} AS origin, {_DEST} AS dest, dep_delay_category_flights AS category, "
    f"count(*) AS flights FROM star GROUP BY {_ORIGIN}, {_DEST}, dep_delay_category_flights "
    "ORDER BY flights DESC, origin ASC NULLS LAST, dest ASC NULLS LAST, "
    "category ASC NULLS LAST")

# ---------------------------------------------------------------- quality over the star

_ROLES = [("flights", "a_flights", "f", FLIGHT_FLAGS), ("airports_origin", "a_airports", "o",
          AIRPORT_FLAGS), ("airports_dest", "a_airports", "d", AIRPORT_FLAGS),
          ("planes", "a_planes", "p", ALL_PLANE_FLAGS)]
_FLAG_STAR_SELECT = ", ".join(
    f"{alias}.{flag} AS {flag}_{role}" for role, _, alias, flags in _ROLES for flag in flags)
FLAG_STAR_CTES = (
    f"{AUDITED_CTES}, flag_star AS (SELECT {_FLAG_STAR_SELECT} FROM a_flights f "
    "LEFT JOIN a_airports o ON f.origin = o.faa LEFT JOIN a_airports d ON f.dest = d.faa "
    "LEFT JOIN a_planes p ON f.tailnum = p.tailnum)"
)
STAR_FLAGS = [f"{flag}_{role}" for role, _, _, flags in _ROLES for flag in flags]
_MATRIX = " UNION ALL ".join(
    f"SELECT '{v}' AS Var, "
    + ", ".join(f"count(*) FILTER (WHERE substr({v}, 1, 1) = '{fam}') AS {fam}"
                for fam in "FIMST")
    + " FROM flag_star" for v in STAR_FLAGS
)
MATRIX_CTES = f"{FLAG_STAR_CTES}, matrix AS ({_MATRIX})"

ISSUE_MATRIX_SQL = f"WITH {MATRIX_CTES} SELECT * FROM matrix"
FAMILY_COUNTS_SQL = f"WITH {MATRIX_CTES} " + " UNION ALL ".join(
    f"SELECT Var, '{fam}' AS family, {fam} AS n FROM matrix WHERE {fam} > 0" for fam in "MFIST")
MOST_MISSING_SQL = f"WITH {MATRIX_CTES} SELECT Var, M FROM matrix ORDER BY M DESC, Var DESC LIMIT 1"
MOST_FORMAT_SQL = f"WITH {MATRIX_CTES} SELECT Var, F FROM matrix ORDER BY F DESC, Var DESC LIMIT 1"
MOST_INTERVAL_SQL = (f"WITH {MATRIX_CTES} SELECT Var, I FROM matrix "
                     "ORDER BY I DESC, Var DESC LIMIT 1")

FLAGGED_VALUES_SQL = (
    f"WITH a_flights AS ({audit_select('flights', FLIGHT_FLAGS)}) " + " UNION ALL ".join(
        f"SELECT '{flag}' AS flag_column, {flag} AS code, {value} AS value, count(*) AS n "
        f"FROM a_flights WHERE {flag} IS NOT NULL GROUP BY {flag}, {value}"
        for flag, value in [("qa_carrier", "carrier"), ("qa_tailnum", "tailnum"),
                            ("qa_flight", "flight"), ("qa_distance_airtime", "air_time")])
)

REPAIR_RESIDUALS_SQL = (
    f"WITH {PROCESSED_AIRPORTS_CTE}, {PROCESSED_PLANES_CTE}, {PROCESSED_FLIGHTS_CTE} "
    "SELECT 'airports_alt_negative' AS \"check\", count(*) FILTER (WHERE alt < 0) AS n "
    "FROM p_airports UNION ALL "
    "SELECT 'airports_dst_unknown', count(*) FILTER (WHERE dst = 'U') FROM p_airports "
    "UNION ALL SELECT 'planes_year_missing', count(*) FILTER (WHERE year IS NULL) FROM p_planes "
    "UNION ALL SELECT 'flights_dep_time_missing', "
    "count(*) FILTER (WHERE dep_time IS NULL OR dep_time = 'NA') FROM p_flights "
    "UNION ALL SELECT 'flights_delay_missing', "
    "count(*) FILTER (WHERE dep_delay IS NULL OR arr_delay IS NULL) FROM p_flights "
    "UNION ALL SELECT 'flights_air_time_missing', count(*) FILTER (WHERE air_time IS NULL) "
    "FROM p_flights UNION ALL SELECT 'flights_arr_time_missing', "
    "count(*) FILTER (WHERE arr_time IS NULL OR arr_time = 'NA') FROM p_flights"
)
