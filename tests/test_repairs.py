"""Boundary rows for the aviation repairs, retail parsing, crime and census cleaning.

All rows here are made up for the tests, malformed values included on purpose.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tamis.plans import aviation, census, crime, retail
from tamis.plans import aviation_repair as repair
from tamis.sources.tables import CENSUS_SCHEMA, INVOICE_LINES_SCHEMA
from tests.test_rules import GOOD_AIRPORT, GOOD_FLIGHT, GOOD_PLANE, airports, flights, planes


def test_region_bands(spark):
    lons = ["-124.5", "-124", "-95", "-94.9", "-50", "-49.5", None, "east"]
    df = airports(spark, [dict(GOOD_AIRPORT, lon=v) for v in lons])
    out = [r["region"] for r in repair.type_airports(df).collect()]
    assert out == ["ALASKA", "MAINLAND-WEST", "MAINLAND-WEST", "MAINLAND-EAST",
                   "MAINLAND-EAST", "OFFSHORE", None, None]


def test_altitude_floor_and_dst(spark):
    df = airports(spark, [dict(GOOD_AIRPORT, alt=a, tz=t, dst=d) for a, t, d in [
        ("-10", "-8", "U"), (None, "-6", "X"), ("12", "3", "N"), ("5", None, "U")]])
    out = repair.type_airports(df).collect()
    assert [r["alt"] for r in out] == [0, None, 12, 5]
    assert [r["dst"] for r in out] == ["A", "A", "N", "A"]


def test_airport_keywords(spark):
    names = ["Elm Field Airport", "Elm airpark", "Elm Airpark", "Ashland", None, "Elm Afb",
             "Elm Intl Muni", "Elm County Fld"]
    df = airports(spark, [dict(GOOD_AIRPORT, name=n) for n in names])
    out = repair.process_airports(df).collect()
    assert [r["type"] for r in out] == ["AP", "AK", None, None, None, None, None, "FL"]
    assert [r["military"] for r in out] == [False, False, False, True, False, True, False,
                                            False]
    assert [r["administration"] for r in out] == [None, None, None, None, None, None, "I", "R"]


def test_year_imputation(spark):
    rows = [dict(GOOD_PLANE, tailnum=f"N10{i}", manufacturer="M1", model="X", year=y)
            for i, y in enumerate(("0", "2004", None))]
    rows += [dict(GOOD_PLANE, tailnum="N103", manufacturer="M1", model="Y", year=None),
             dict(GOOD_PLANE, tailnum="N104", manufacturer=None, model="X", year=None),
             dict(GOOD_PLANE, tailnum="N105", manufacturer="M1", model=None, year="NA")]
    out = repair.repair_planes(planes(spark, rows), 2024).orderBy("tailnum").collect()
    assert [r["year"] for r in out] == [1996, 2004, 1996, 1996, None, 1996]
    assert [r["age"] for r in out] == [28, 20, 28, 28, None, 28]


def test_age_defaults_to_current_year(spark):
    out = repair.repair_planes(planes(spark, [dict(GOOD_PLANE, year="2001")])).collect()
    assert out[0]["age"] == datetime.date.today().year - 2001


def test_speed_fill(spark):
    rows = [dict(GOOD_PLANE, tailnum=f"N10{i}", speed=s, seats=n) for i, (s, n) in
            enumerate([(None, "100"), ("90", "100"), (None, None), ("NA", "90")])]
    out = repair.repair_planes(planes(spark, rows)).orderBy("tailnum").collect()
    assert [r["speed"] for r in out] == [278, 90, None, 250]


def test_plane_recodes(spark):
    rows = [dict(GOOD_PLANE, tailnum=t, manufacturer=m, model=md, engine=e, type=ty)
            for t, m, md, e, ty in [
                ("N123AB", "AIRBUS INDUSTRIE", "A320 (x)", "Turbo-fan", "Rotorcraft"),
                ("N123AN", "MCDONNELL DOUGLAS AIRCRAFT CO", "MD-88 ()", "4 Cycle", "Balloon"),
                ("N12345", "MCDONNELL DOUGLAS", "(a) 737 (b)", "Electric", None),
                ("N1|2A", "ROBINSON HELICOPTER CO", None, None, "Fixed wing single engine"),
            ]]
    by_tail = {r["tailnum"]: r for r in repair.process_planes(planes(spark, rows)).collect()}
    out = [by_tail[t] for t in ("N123AB", "N123AN", "N12345", "N1|2A")]
    assert [r["tailchar"] for r in out] == ["AB", "A", "", "A"]
    assert [r["manufacturer"] for r in out] == ["AIRBUS", "MCDONNELL DOUGLAS",
                                                "MCDONNELL DOUGLAS", "ROBINSON HELICOPTER"]
    assert [r["model1"] for r in out] == ["A320", "MD-88 ()", "737", None]
    assert [r["engine_type"] for r in out] == ["FAN", "CYCLE", "Electric", None]
    assert [r["type"] for r in out] == ["ROTORCRAFT", None, None, "SINGLE_ENG"]
    assert len(out[0]) == 13


def test_flight_repairs(spark):
    rows = [dict(GOOD_FLIGHT, dep_time="NA", hour="9", minute="5"),
            dict(GOOD_FLIGHT, hour="24", minute="NA", dep_delay="NA", arr_delay=None),
            dict(GOOD_FLIGHT, month="2", day="30"),
            dict(GOOD_FLIGHT, hour="25")]
    out = repair.repair_flights(flights(spark, rows)).collect()
    assert out[0]["dep_time"] == "905"
    assert out[0]["dep_datetime"] == datetime.datetime(2021, 4, 30, 9, 5)
    assert out[1]["dep_datetime"] == datetime.datetime(2021, 4, 30, 0, 0)
    assert (out[1]["dep_delay"], out[1]["arr_delay"]) == (0, 0)
    assert out[2]["dep_datetime"] is None and out[3]["dep_datetime"] is None
    assert len(out[0]) == 13


def test_air_and_arrival_fill(spark):
    base = dict(GOOD_FLIGHT, origin="AAA", dest="BBB", distance="1000")
    rows = [dict(base, air_time="130"), dict(base, air_time="141"),
            dict(base, air_time="NA", dep_time="950", arr_time="NA"),
            dict(GOOD_FLIGHT, origin="CCC", air_time=None, distance="1000", dep_time="2330",
                 arr_time=None),
            dict(GOOD_FLIGHT, origin="DDD", air_time=None, distance=None, arr_time="NA")]
    out = repair.process_flights(flights(spark, rows)).orderBy("origin", "air_time").collect()
    by_origin = [(r["origin"], r["air_time"], r["arr_time"]) for r in out]
    assert by_origin[:3] == [("AAA", 130, "1100"), ("AAA", 135, "1205"), ("AAA", 141, "1100")]
    assert by_origin[3] == ("CCC", 120, "130")
    assert by_origin[4] == ("DDD", None, None)
    assert len(out[0]) == 18


def test_arrival_wraps_midnight(spark):
    rows = [dict(GOOD_FLIGHT, dep_time="2330", air_time="45", arr_time="NA")]
    out = repair.process_flights(flights(spark, rows)).collect()
    assert out[0]["arr_time"] == "015"


def test_arrival_without_usable_departure_clock(spark):
    clocks = ["960", "2359", "5", "-905", "9:05", "99999999999"]
    rows = [dict(GOOD_FLIGHT, flight=f"100{i}", dep_time=c, air_time="60", arr_time="NA")
            for i, c in enumerate(clocks)]
    out = repair.process_flights(flights(spark, rows)).orderBy("flight").collect()
    assert [r["arr_time"] for r in out] == [None, "059", "105", None, None, None]


def test_star_view_parses_flights_once(spark, scratch):
    flights(spark, [GOOD_FLIGHT]).write.parquet(f"{scratch}/flights.parquet")
    airports(spark, [GOOD_AIRPORT]).write.parquet(f"{scratch}/airports.parquet")
    planes(spark, [GOOD_PLANE]).write.parquet(f"{scratch}/planes.parquet")
    star = aviation.flight_star_view(spark, scratch)
    assert star.count() == 1
    parsed = spark.read.parquet(f"{scratch}/flights.parquet").inputFiles()
    assert not set(parsed) & set(star.inputFiles())


def test_seasons(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2021, 3, 20, 15, 32),), (datetime.datetime(2021, 3, 20, 15, 33),),
         (datetime.datetime(2021, 6, 21, 10, 14),), (datetime.datetime(2021, 6, 21, 10, 15),),
         (datetime.datetime(2021, 12, 21, 21, 48),), (datetime.datetime(2021, 12, 21, 21, 49),),
         (None,)],
        "dep_datetime timestamp_ntz")
    out = df.select(repair.season(F.col("dep_datetime")).alias("season")).collect()
    assert [r["season"] for r in out] == ["WINTER", "SPRING", "SPRING", "SUMMER", "FALL",
                                          "WINTER", "WINTER"]


def test_haul_and_delay_bands(spark):
    rows = [dict(GOOD_FLIGHT, flight=f"100{i}", air_time=a, dep_delay=d) for i, (a, d) in
            enumerate([("19", "-1"), ("20", "0"), ("180", "60"), ("181", "61"), ("300", "1"),
                       ("301", "5")])]
    out = repair.process_flights(flights(spark, rows)).orderBy("flight").collect()
    assert [r["haul_duration"] for r in out] == [None, "SHORT-HAUL", "SHORT-HAUL",
                                                 "MEDIUM-HAUL", "MEDIUM-HAUL", "LONG-HAUL"]
    assert [r["dep_delay_category"] for r in out] == ["ANTECIPATED", "INTIME", "MINOR",
                                                      "MAJOR", "MINOR", "MINOR"]


def _invoice(spark, values):
    cols = [f.name for f in INVOICE_LINES_SCHEMA.fields]
    base = {"InvoiceNo": "536365", "StockCode": "85123A", "Description": "bolt",
            "Quantity": 2, "InvoiceDate": "3/2/2011 8:05", "UnitPrice": "2,55",
            "CustomerID": 17850, "Country": "France"}
    return spark.createDataFrame([tuple(dict(base, **v).get(c) for c in cols) for v in values],
                                 INVOICE_LINES_SCHEMA)


def test_price_and_date_parsing(spark):
    df = _invoice(spark, [{}, {"UnitPrice": "1.234,50", "InvoiceDate": "31/2/2011 08:05"},
                          {"UnitPrice": "-1234,5", "InvoiceDate": "3/2/2011 8:05:00"},
                          {"UnitPrice": None, "InvoiceDate": "2011-02-03 08:05", "Quantity": -3},
                          {"UnitPrice": "1", "InvoiceDate": None, "Quantity": None}])
    out = retail.clean_invoice_lines(df).collect()
    assert [r["UnitPrice"] for r in out] == [Decimal("2.5500"), None, Decimal("-1234.5000"),
                                             None, Decimal("1.0000")]
    assert [r["InvoiceDate"] for r in out] == [datetime.datetime(2011, 2, 3, 8, 5), None, None,
                                               None, None]
    assert [(r["Quantity"], r["QuantityRaw"]) for r in out] == [(2, 2), (2, 2), (2, 2),
                                                                (0, -3), (0, None)]
    assert [r["TotalPrice"] for r in out][0] == Decimal("5.1000")


def test_top_product_by_month_ties(spark):
    df = _invoice(spark, [{"Description": "ring"}, {"Description": "bolt"},
                          {"Description": None, "Quantity": 1},
                          {"Description": "ring", "InvoiceDate": "3/3/2011 8:05"},
                          {"Description": None, "InvoiceDate": "3/3/2011 8:05"}])
    out = retail.top_product_by_month(retail.clean_invoice_lines(df)).orderBy("month").collect()
    assert [(r["month"], r["Description"], r["Quantity"]) for r in out] == [
        (2, "bolt", 2), (3, "ring", 2)]


def test_returns_filter_on_raw_quantity(spark):
    df = _invoice(spark, [{"StockCode": "M", "Quantity": -2}, {"StockCode": "M", "Quantity": 2},
                          {"StockCode": "PADS", "Quantity": -2},
                          {"StockCode": "m", "Quantity": -2},
                          {"StockCode": "M", "Quantity": -2, "UnitPrice": None}])
    out = retail.returns_by_country(retail.clean_invoice_lines(df)).collect()
    assert [(r["Country"], r["lines"]) for r in out] == [("France", 1)]


def test_crime_cleaning_and_ranking(spark):
    df = spark.createDataFrame(
        [("a", " 0.23 ", "9"), ("a", "?", "10"), ("b", "", "   "), ("c", None, "0,5")],
        "communityname string, racepctblack string, population string")
    cleaned = crime.clean_communities(df)
    ranked = crime.rank_by_max(cleaned, "population").collect()
    assert [(r["communityname"], r["population"]) for r in ranked] == [
        ("a", 10.0), ("b", None), ("c", None)]
    flags = crime.flag_all(df).collect()
    assert [r["qa_racepctblack"] for r in flags] == [None, "M", "MN", "MN"]


def test_largest_share_column(spark):
    df = spark.createDataFrame(
        [("x", 0.4, 0.4, 0.1, 0.1, 0.2), ("y", None, None, None, None, 0.9),
         ("z", None, 0.1, 0.3, None, None)],
        "communityname string, racepctblack double, racePctWhite double, "
        "racePctAsian double, racePctHisp double, ViolentCrimesPerPop double")
    out = crime.largest_share_column(df).collect()
    assert [(r["communityname"], r["largest_share_column"]) for r in out] == [
        ("y", None), ("x", "racepctblack"), ("z", "racePctAsian")]


def test_census_labels(spark):
    cols = [f.name for f in CENSUS_SCHEMA.fields]
    base = dict(zip(cols, [39, " State-gov", 77516, " Bachelors", 13, " Never-married",
                           " Adm-clerical", " Not-in-family", " White", " Male", 2174, 0, 40,
                           " United-States", " <=50K"]))
    rows = [base, dict(base, workclass=" ?", marital_status=" Married-AF-spouse", race=None),
            dict(base, occupation="?", native_country="Peru?", marital_status=None,
                 race=" Black")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], CENSUS_SCHEMA)
    out = census.clean_census(df).collect()
    assert [r["workclass"] for r in out] == [" State-gov", None, " State-gov"]
    assert [r["occupation"] for r in out] == [" Adm-clerical", " Adm-clerical", None]
    assert [r["native_country"] for r in out] == [" United-States", " United-States", None]
    assert [r["married_status"] for r in out] == ["no-married", "married", "no-married"]
    assert [r["white_ratio"] for r in out] == ["white", "no-white", "no-white"]


def test_communities_audit_keeps_rows(spark, scratch):
    df = spark.createDataFrame([("a", " ? "), ("b", None), ("c", "0.2")],
                               "communityname string, population string")
    df.write.parquet(f"{scratch}/communities.parquet")
    out = crime.communities_audit(spark, scratch).orderBy("communityname").collect()
    assert [r["qa_population"] for r in out] == ["M", "MN", None]
    assert [r["population"] for r in out] == [" ? ", None, "0.2"]
    assert len(out[0]) == 4


def test_extreme_cells_do_not_stop_a_job(spark):
    from tamis.plans.aviation_repair import process_flights, repair_planes
    from tests.test_rules import GOOD_FLIGHT, flights, planes

    far = dict(GOOD_FLIGHT, air_time="2147483647", arr_time="NA")
    assert process_flights(flights(spark, [far, GOOD_FLIGHT])).count() == 2
    ages = repair_planes(planes(spark, [{"year": "-2147483648"}, {"year": "2000"}]), 2024)
    assert sorted(r.age for r in ages.collect() if r.age is not None) == [24]
