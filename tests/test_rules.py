"""Boundary rows for the quality rules, one expected code per hand-written value.

All rows here are made up for the tests, malformed values included on purpose.
"""

from __future__ import annotations

from tamis.functions.rules import apply_rules
from tamis.plans import aviation_rules as rules
from tamis.sources.tables import (
    AIRPORT_COLUMNS,
    AIRPORTS_SCHEMA,
    FLIGHT_COLUMNS,
    FLIGHTS_SCHEMA,
    PLANE_COLUMNS,
    PLANES_SCHEMA,
)


def _rows(columns, values: list[dict]):
    return [tuple(v.get(c) for c in columns) for v in values]


def airports(spark, values):
    return spark.createDataFrame(_rows(AIRPORT_COLUMNS, values), AIRPORTS_SCHEMA)


def planes(spark, values):
    return spark.createDataFrame(_rows(PLANE_COLUMNS, values), PLANES_SCHEMA)


def flights(spark, values):
    return spark.createDataFrame(_rows(FLIGHT_COLUMNS, values), FLIGHTS_SCHEMA)


def flag_of(df, rule_set, flag):
    out = apply_rules(df, rule_set)
    return [r[flag] for r in out.collect()]


GOOD_AIRPORT = {"faa": "PDX", "name": "Elm Airport", "lat": "45.5", "lon": "-122.6",
                "alt": "30", "tz": "-8", "dst": "A"}


def test_airport_codes(spark):
    df = airports(spark, [dict(GOOD_AIRPORT, faa=v) for v in (None, "PD", "PDX", "ABCDEF",
                                                                "KPDX", "KPDXA")])
    assert flag_of(df, rules.airport_rules(), "qa_faa") == ["M", "F", None, "F", None, None]


def test_airport_longitude(spark):
    values = [None, "NA", "west", "", "12,5", "-180", "180", "180.5", "-190.0000", "-122.25"]
    df = airports(spark, [dict(GOOD_AIRPORT, lon=v) for v in values])
    assert flag_of(df, rules.airport_rules(), "qa_lon") == [
        "M", "M", "A", "A", "A", None, None, "I", "I", None]


def test_airport_altitude_and_zone(spark):
    df = airports(spark, [dict(GOOD_AIRPORT, alt=a, tz=t) for a, t in
                          [("-5", "15"), ("0", "-11"), ("north", "14"), ("NA", "n/a")]])
    out = apply_rules(df, rules.airport_rules()).collect()
    assert [r["qa_alt"] for r in out] == ["I", None, "A", "M"]
    assert [r["qa_tz"] for r in out] == ["I", None, None, "A"]


def test_airport_dst(spark):
    df = airports(spark, [dict(GOOD_AIRPORT, dst=v) for v in ("U", "X", "7", None, "E", "A7")])
    assert flag_of(df, rules.airport_rules(), "qa_dst") == [None, "C", "N", "M", None, "N"]


GOOD_PLANE = {"tailnum": "N123AB", "year": "2001", "type": "Rotorcraft", "manufacturer": "BELL",
              "model": "206", "engines": "1", "seats": "4", "speed": "90", "engine": "Turbo-shaft"}


def test_plane_tail_numbers(spark):
    values = ["N123AB", "N123A", "O123AB", "X123AB", "N023AB", "N12345", None, "N123IO", "0123AB"]
    df = planes(spark, [dict(GOOD_PLANE, tailnum=v) for v in values])
    assert flag_of(df, rules.plane_rules(), "qa_tailnum") == [
        None, "S", "FE", "FN", "F", None, "M", "F", "FE"]


def test_plane_year(spark):
    df = planes(spark, [dict(GOOD_PLANE, year=v) for v in ("NA", None, "1950", "1951", "0", "x")])
    assert flag_of(df, rules.plane_rules(), "qa_year") == ["M", "M", "I", None, "I", "M"]


def test_plane_model_prefix(spark):
    df = planes(spark, [
        dict(GOOD_PLANE, manufacturer="BOEING", model="A320"),
        dict(GOOD_PLANE, manufacturer="BOEING", model="737"),
        dict(GOOD_PLANE, manufacturer="AIRBUS INDUSTRIE", model="737"),
        dict(GOOD_PLANE, manufacturer="MCDONNELL DOUGLAS", model="DC-9"),
        dict(GOOD_PLANE, manufacturer="MCDONNELL DOUGLAS", model="717"),
        dict(GOOD_PLANE, manufacturer="CANADAIR", model=None),
    ])
    assert flag_of(df, rules.plane_rules(), "qa_model") == [
        "F", None, None, None, "F", "M"]


def test_plane_specs(spark):
    df = planes(spark, [dict(GOOD_PLANE, engines=e, seats=s, speed=v, engine=k) for e, s, v, k in [
        ("two", "999", "NA", "Electric"), ("0", "2", "50", "4 Cycle"),
        ("NA", "500", "151", None), ("4", "1.5", None, "Turbo-fan")]])
    out = apply_rules(df, rules.plane_spec_rules()).collect()
    assert [r["qa_engines"] for r in out] == ["A", "I", "M", None]
    assert [r["qa_seats"] for r in out] == ["I", None, None, "A"]
    assert [r["qa_speed"] for r in out] == ["M", None, "I", "M"]
    assert [r["qa_engine"] for r in out] == ["C", None, "M", None]


GOOD_FLIGHT = {"year": "2021", "month": "4", "day": "30", "dep_time": "905", "dep_delay": "0",
               "arr_time": "1100", "arr_delay": "5", "carrier": "EB", "tailnum": "N123AB",
               "flight": "1234", "origin": "PDX", "dest": "SEA", "air_time": "111",
               "distance": "1000", "hour": "9", "minute": "5"}


def test_flight_dates(spark):
    cases = [("1949", "13", "1", "IY"), ("1950", "13", "1", "IM"), ("2001", "2", "30", "ID"),
             ("2001", "4", "31", None), ("2001", "4", "0", None), (None, "1", "1", "MY"),
             ("2001", "NA", "1", "MM"), ("2001", "1", "x", "MD"), ("2001", "1", "32", "ID")]
    df = flights(spark, [dict(GOOD_FLIGHT, year=y, month=m, day=d) for y, m, d, _ in cases])
    assert flag_of(df, rules.flight_schedule_rules(), "qa_year_month_day") == [
        c[3] for c in cases]


def test_flight_hours(spark):
    cases = [("24", "0", None), ("25", "0", "IH"), ("NA", "0", "MH"), ("1", "NA", "MM"),
             ("1", "60", "IM"), (None, None, "MH")]
    df = flights(spark, [dict(GOOD_FLIGHT, hour=h, minute=m) for h, m, _ in cases])
    assert flag_of(df, rules.flight_schedule_rules(), "qa_hour_minute") == [c[2] for c in cases]


def test_flight_clocks(spark):
    cases = [("905", None), ("005", None), ("0905", "FD"), ("45", "FD"), ("2400", "FD"),
             ("NA", "MD"), (None, "MD"), ("2359", None), ("2461", "FD")]
    df = flights(spark, [dict(GOOD_FLIGHT, dep_time=v) for v, _ in cases])
    assert flag_of(df, rules.flight_schedule_rules(), "qa_dep_arr") == [c[1] for c in cases]
    arrivals = flights(spark, [dict(GOOD_FLIGHT, arr_time=v) for v in ("NA", "960", "1100")])
    assert flag_of(arrivals, rules.flight_schedule_rules(), "qa_dep_arr") == ["MA", "FA", None]


def test_flight_route_codes(spark):
    df = flights(spark, [
        dict(GOOD_FLIGHT, carrier=""), dict(GOOD_FLIGHT, carrier="9"),
        dict(GOOD_FLIGHT, carrier="9E"), dict(GOOD_FLIGHT, carrier=None)])
    assert flag_of(df, rules.flight_route_rules(), "qa_carrier") == ["F", "F", None, "M"]
    tails = flights(spark, [dict(GOOD_FLIGHT, tailnum=v) for v in
                            ("NA", None, "N123AB", "N12345", "O123AB", "X123AB", "N1")])
    assert flag_of(tails, rules.flight_route_rules(), "qa_tailnum") == [
        "M", "M", None, "F", "FE", "FN", "S"]
    numbers = flights(spark, [dict(GOOD_FLIGHT, flight=v) for v in ("0123", "123", None, "12a4")])
    assert flag_of(numbers, rules.flight_route_rules(), "qa_flight") == [None, "F", "M", "F"]
    routes = flights(spark, [dict(GOOD_FLIGHT, origin=o, dest=d) for o, d in [
        (None, None), ("PDX", None), ("NA", "SEA"), ("PDX", "P_X1"), ("P_X", "SEA")]])
    assert flag_of(routes, rules.flight_route_rules(), "qa_origin_dest") == [
        "MO", "MD", "FO", "FD", None]


def test_air_time_plausibility(spark):
    cases = [("110", "1000", "TS"), ("111", "1000", "TR"), ("129", "1000", "TR"),
             ("130", "1000", "TL"), ("NA", "1000", "M"), ("120", None, None),
             ("120", "NA", None)]
    df = flights(spark, [dict(GOOD_FLIGHT, air_time=a, distance=d) for a, d, _ in cases])
    out = apply_rules(df, rules.flight_time_rules()).collect()
    assert [r["qa_distance_airtime"] for r in out] == [c[2] for c in cases]
    assert [r["qa_distance"] for r in out][-2:] == ["M", "M"]


def test_audit_keeps_rows_and_columns(spark):
    df = flights(spark, [GOOD_FLIGHT, GOOD_FLIGHT, dict(GOOD_FLIGHT, year=None)])
    out = rules.audit(df, "flights")
    assert out.count() == 3
    assert out.columns == FLIGHT_COLUMNS + rules.flags_of("flights")
    assert len(rules.flags_of("flights")) == 11
    assert len(rules.flags_of("planes")) == 9
    assert len(rules.flags_of("airports")) == 7


def test_a_final_line_break_is_no_part_of_a_clean_value(spark):
    columns = {"air_time": "qa_air_time", "distance": "qa_distance", "flight": "qa_flight",
               "origin": "qa_origin_dest", "dep_time": "qa_dep_arr", "tailnum": "qa_tailnum",
               "year": "qa_year_month_day", "hour": "qa_hour_minute",
               "dep_delay": "qa_dep_arr_delay"}
    for column, flag in columns.items():
        broken = dict(GOOD_FLIGHT, **{column: GOOD_FLIGHT[column] + "\n"})
        clean, flagged = flag_of(flights(spark, [GOOD_FLIGHT, broken]), rules.flight_rules(), flag)
        assert clean is None and flagged is not None, column


def test_integers_too_long_for_64_bits_are_out_of_range(spark):
    long = "9" * 25
    df = flights(spark, [dict(GOOD_FLIGHT, air_time=long, distance="99999999999")])
    assert flag_of(df, rules.flight_rules(), "qa_air_time") == ["I"]
    assert flag_of(df, rules.flight_rules(), "qa_distance") == ["I"]
