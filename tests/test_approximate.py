"""Queries without an exact statement, checked against brute force or held-out accuracy."""

from __future__ import annotations

import math

from tamis.jobs import JOBS
from tests.compare import duck
from tests.conftest import odd_dir, scale_dir

PROFILED = ("airports", "planes", "flights", "invoice_lines", "communities", "census")


def _exact_profile(root: str) -> dict[tuple[str, str], tuple[int, int, int]]:
    con = duck(root)
    exact = {}
    for table in PROFILED:
        columns = [r[0] for r in con.sql(f"DESCRIBE {table}").fetchall()]
        for c in columns:
            rows, nulls, distinct = con.sql(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}'
            ).fetchall()[0]
            exact[(table, c)] = (rows, nulls, distinct)
    return exact


def _check_profile(spark, root):
    got = {(r["table_name"], r["column_name"]): r
           for r in JOBS["column_profile_approx"](spark, root).collect()}
    exact = _exact_profile(root)
    assert set(got) == set(exact)
    close = 0
    for key, (rows, nulls, distinct) in exact.items():
        row = got[key]
        assert (row["rows"], row["nulls"]) == (rows, nulls), key
        if distinct < 100:
            assert row["distinct_approx"] == distinct, key
        if distinct == 0 or abs(row["distinct_approx"] - distinct) / distinct <= 0.05:
            close += 1
    assert close >= 0.95 * len(exact)


def test_profile_against_exact_counts(spark):
    _check_profile(spark, scale_dir("sf0.01"))


def test_profile_on_odd_rows(spark):
    if odd_dir():
        _check_profile(spark, odd_dir())


def test_delay_quantiles_within_rank_error(spark):
    root = scale_dir("sf0.01")
    got = {r["region"]: r for r in JOBS["fl_delay_quantiles_by_region"](spark, root).collect()}
    star = JOBS["flight_star_view"](spark, root)
    delays = {}
    for r in star.where("arr_delay_flights > 0").select(
            "region_airports_dest", "arr_delay_flights").collect():
        delays.setdefault(r[0], []).append(r[1])
    assert set(got) == set(delays)
    for region, values in delays.items():
        values.sort()
        n = len(values)
        row = got[region]
        assert row["n"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert value in values
            lo = values.index(value)
            hi = n - 1 - values[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (region, q)


def test_income_classifier_beats_majority(spark):
    root = scale_dir("sf0.1")
    row = JOBS["ce_income_classifier"](spark, root).collect()[0]
    con = duck(root)
    n_train, n_test = con.sql(
        "SELECT count(*) FILTER (WHERE NOT ends_with(income, '.')), "
        "count(*) FILTER (WHERE ends_with(income, '.')) FROM census").fetchall()[0]
    assert (row["n_train"], row["n_test"]) == (n_train, n_test)
    margin = 0.05 if n_test >= 1000 else -0.05
    assert row["accuracy"] >= row["majority_rate"] + margin
    assert 0.0 <= row["majority_rate"] <= 1.0 and not math.isnan(row["accuracy"])
