"""Quality rules for the raw aviation extracts: airports, planes and flights.

Each rule adds one string flag: NULL when the value is clean, else the code of the first
failed test. The first letter of a code is its issue family: M missing, A text where a number
belongs, N digits where a category belongs, I outside the valid interval, F bad format,
S wrong length, C unknown category, T air time against distance (TL long, TS short, TR
regular). Rules read the raw text, so a missing value and a malformed one stay apart.
Comparisons are case-sensitive, nothing is trimmed and bounds are inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.functions.parse import decimal_or_null, integer_or_null, is_na
from tamis.functions.rules import Rule, apply_rules, flag_columns


def _c(name: str) -> Column:
    return F.col(name)


def _parsed(column: str, integer: bool) -> tuple[str, Column]:
    """Name and expression of a column's parsed value, computed once per row."""
    if integer:
        # As double, so that an integer too long for 64 bits is out of range, not missing.
        return f"__int_{column}", integer_or_null(column, "double")
    return f"__dec_{column}", decimal_or_null(column)


def _numeric_rule(flag: str, column: str, out_of_range, integer: bool = False) -> Rule:
    """Missing (NULL or NA) M; not a number A; ``out_of_range(value)`` I."""
    name, expr = _parsed(column, integer)
    value = F.col(name)
    return Rule(flag, (
        (is_na(column), "M"),
        (value.isNull(), "A"),
        (out_of_range(value), "I"),
    ), ((name, expr),))


def _outside(value: Column, lo: float, hi: float) -> Column:
    return ~value.between(lo, hi)


# ---------------------------------------------------------------- airports

# Valid daylight-saving codes of the airports extract.
DST_CODES = ["E", "A", "S", "O", "Z", "N", "U"]

LAT_RANGE = (-180.0, 180.0)
LON_RANGE = (-180.0, 180.0)
TZ_RANGE = (-11, 14)
FAA_LENGTH = (3, 5)


def airport_rules() -> list[Rule]:
    return [
        Rule("qa_faa", (
            (_c("faa").isNull(), "M"),
            (_outside(F.length("faa"), *FAA_LENGTH), "F"),
        )),
        Rule("qa_name", ((_c("name").isNull(), "M"),)),
        _numeric_rule("qa_lat", "lat", lambda v: _outside(v, *LAT_RANGE)),
        _numeric_rule("qa_lon", "lon", lambda v: _outside(v, *LON_RANGE)),
        _numeric_rule("qa_alt", "alt", lambda v: v < 0),
        _numeric_rule("qa_tz", "tz", lambda v: _outside(v, *TZ_RANGE)),
        Rule("qa_dst", (
            (_c("dst").isNull(), "M"),
            (_c("dst").rlike("[0-9]"), "N"),
            (~_c("dst").isin(DST_CODES), "C"),
        )),
    ]


# ---------------------------------------------------------------- planes

# Aircraft types, makers and engine kinds the planes extract may use.
PLANE_TYPES = ["Fixed wing multi engine", "Fixed wing single engine", "Rotorcraft"]
PLANE_MAKERS = [
    "AIRBUS", "BARKER JACK", "BELL", "BOEING", "BOMBARDIER", "CANADAIR", "CESSNA", "CIRRUS",
    "EMBRAER", "GULFSTREAM", "KILDALL GARY", "LAMBERT RICHARD", "MARZ BARRY",
    "MCDONNELL DOUGLAS", "PIPER", "ROBINSON HELICOPTER", "SIKORSKY",
]
ENGINE_KINDS = ["Turbo-fan", "Turbo-jet", "Turbo-prop", "Turbo-shaft", "4 Cycle"]

# Registered tail numbers: N, a non-zero digit, then digits and letters other than I and O.
PLANE_TAIL_PATTERNS = [r"^N[1-9][0-9]{3}[^IO]", r"^N[1-9][0-9]{2}[^IO]{2}"]
# Model prefixes each maker's models must carry.
MODEL_PREFIXES = {
    "BOEING": ["7"],
    "AIRBUS": ["A"],
    "BOMBARDIER": ["CL"],
    "CANADAIR": ["CL"],
    "MCDONNELL DOUGLAS": ["MD", "DC"],
}

ENGINES_RANGE = (1, 4)
SEATS_RANGE = (2, 500)
SPEED_RANGE = (50, 150)
MIN_BUILD_YEAR = 1950
TAIL_LENGTH = 6


def plane_rules() -> list[Rule]:
    t = _c("tailnum")
    matches = None
    for p in PLANE_TAIL_PATTERNS:
        m = t.rlike(p)
        matches = m if matches is None else matches | m
    (year,), year_inputs = _ints("year")
    model = _c("model")
    model_bad = None
    for maker, prefixes in MODEL_PREFIXES.items():
        lacks = None
        for pre in prefixes:
            test = ~model.startswith(pre)
            lacks = test if lacks is None else lacks & test
        cond = (_c("manufacturer") == maker) & lacks
        model_bad = cond if model_bad is None else model_bad | cond
    return [
        Rule("qa_tailnum", (
            (t.isNull(), "M"),
            (F.length(t) != TAIL_LENGTH, "S"),
            (t.substr(1, 1).isin("I", "O", "0"), "FE"),
            (t.substr(1, 1) != "N", "FN"),
            (~matches, "F"),
        )),
        Rule("qa_year", (
            (year.isNull(), "M"),
            (year <= MIN_BUILD_YEAR, "I"),
        ), year_inputs),
        Rule("qa_type", (
            (_c("type").isNull(), "M"),
            (~_c("type").isin(PLANE_TYPES), "C"),
        )),
        Rule("qa_manufacturer", (
            (_c("manufacturer").isNull(), "M"),
            (~_c("manufacturer").isin(PLANE_MAKERS), "C"),
        )),
        Rule("qa_model", (
            (model.isNull(), "M"),
            (model_bad, "F"),
        )),
    ]


def plane_spec_rules() -> list[Rule]:
    return [
        _numeric_rule("qa_engines", "engines", lambda v: _outside(v, *ENGINES_RANGE), True),
        _numeric_rule("qa_seats", "seats", lambda v: _outside(v, *SEATS_RANGE), True),
        _numeric_rule("qa_speed", "speed", lambda v: _outside(v, *SPEED_RANGE), True),
        Rule("qa_engine", (
            (_c("engine").isNull(), "M"),
            (~_c("engine").isin(ENGINE_KINDS), "C"),
        )),
    ]


# ---------------------------------------------------------------- flights

MIN_FLIGHT_YEAR = 1950
HOUR_RANGE = (0, 24)
MINUTE_RANGE = (0, 59)
AIR_TIME_RANGE = (20, 500)
DISTANCE_RANGE = (50, 3000)
# Clock text: unpadded hour 0..23, then two minute digits 00..59.
CLOCK_PATTERN = r"^([0-9]|1[0-9]|2[0-3])[0-5][0-9]\z"
FLIGHT_TAIL_PATTERN = r"^N[0-9]{1,4}[A-Z]{1,2}\z"
FLIGHT_NUMBER_PATTERN = r"^[0-9]{4}\z"
AIRPORT_CODE_PATTERN = r"^[A-Za-z0-9_]{3}\z"
# Plausible air time for a distance d lies strictly between 0.1*d + 10 and 0.1*d + 30.
AIR_TIME_PER_MILE = 0.1
AIR_TIME_SHORT = 10.0
AIR_TIME_LONG = 30.0


def _ints(*columns: str) -> tuple[list[Column], tuple[tuple[str, Column], ...]]:
    """References to parsed integer columns, and the inputs that compute them."""
    inputs = tuple(_parsed(c, True) for c in columns)
    return [F.col(name) for name, _ in inputs], inputs


def flight_schedule_rules() -> list[Rule]:
    (year, month, day), date_inputs = _ints("year", "month", "day")
    (hour, minute), clock_inputs = _ints("hour", "minute")
    (dep_delay, arr_delay), delay_inputs = _ints("dep_delay", "arr_delay")
    dep, arr = _c("dep_time"), _c("arr_time")
    return [
        Rule("qa_year_month_day", (
            (year.isNull(), "MY"),
            (month.isNull(), "MM"),
            (day.isNull(), "MD"),
            (year < MIN_FLIGHT_YEAR, "IY"),
            (_outside(month, 1, 12), "IM"),
            ((day > 31) | ((month == 2) & (day > 29)), "ID"),
        ), date_inputs),
        Rule("qa_hour_minute", (
            (hour.isNull(), "MH"),
            (minute.isNull(), "MM"),
            (_outside(hour, *HOUR_RANGE), "IH"),
            (_outside(minute, *MINUTE_RANGE), "IM"),
        ), clock_inputs),
        Rule("qa_dep_arr", (
            (is_na(dep), "MD"),
            (is_na(arr), "MA"),
            (~dep.rlike(CLOCK_PATTERN), "FD"),
            (~arr.rlike(CLOCK_PATTERN), "FA"),
        )),
        Rule("qa_dep_arr_delay", (
            (dep_delay.isNull(), "MD"),
            (arr_delay.isNull(), "MA"),
        ), delay_inputs),
    ]


def flight_route_rules() -> list[Rule]:
    t = _c("tailnum")
    origin, dest = _c("origin"), _c("dest")
    return [
        Rule("qa_carrier", (
            (_c("carrier").isNull(), "M"),
            (_c("carrier").rlike(r"^[0-9]*\z"), "F"),
        )),
        Rule("qa_tailnum", (
            (is_na(t), "M"),
            (F.length(t) != TAIL_LENGTH, "S"),
            (t.substr(1, 1).isin("I", "O", "0"), "FE"),
            (t.substr(1, 1) != "N", "FN"),
            (~t.rlike(FLIGHT_TAIL_PATTERN), "F"),
        )),
        Rule("qa_flight", (
            (_c("flight").isNull(), "M"),
            (~_c("flight").rlike(FLIGHT_NUMBER_PATTERN), "F"),
        )),
        Rule("qa_origin_dest", (
            (origin.isNull(), "MO"),
            (dest.isNull(), "MD"),
            (~origin.rlike(AIRPORT_CODE_PATTERN), "FO"),
            (~dest.rlike(AIRPORT_CODE_PATTERN), "FD"),
        )),
    ]


def flight_time_rules() -> list[Rule]:
    (air, dist), inputs = _ints("air_time", "distance")
    expected = F.lit(AIR_TIME_PER_MILE) * dist.cast("double")
    return [
        Rule("qa_air_time", (
            (air.isNull(), "M"),
            (_outside(air, *AIR_TIME_RANGE), "I"),
        ), inputs),
        Rule("qa_distance", (
            (dist.isNull(), "M"),
            (_outside(dist, *DISTANCE_RANGE), "I"),
        ), inputs),
        Rule("qa_distance_airtime", (
            (air.isNull(), "M"),
            (air >= expected + F.lit(AIR_TIME_LONG), "TL"),
            (air <= expected + F.lit(AIR_TIME_SHORT), "TS"),
            (air > expected + F.lit(AIR_TIME_SHORT), "TR"),
        ), inputs),
    ]


def flight_rules() -> list[Rule]:
    return flight_schedule_rules() + flight_route_rules() + flight_time_rules()


def all_plane_rules() -> list[Rule]:
    return plane_rules() + plane_spec_rules()


RULES_BY_TABLE = {
    "airports": airport_rules,
    "planes": all_plane_rules,
    "flights": flight_rules,
}


def audit(df: DataFrame, table: str) -> DataFrame:
    """Every row of a raw aviation table with all of that table's flags appended."""
    return apply_rules(df, RULES_BY_TABLE[table]())


def flags_of(table: str) -> list[str]:
    return flag_columns(RULES_BY_TABLE[table]())
