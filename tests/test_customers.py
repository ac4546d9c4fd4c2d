"""Customers, income groups and monthly drift against brute force, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tamis.plans import customers, drift, subgroups
from tamis.plans.retail import clean_invoice_lines
from tests.test_rules import GOOD_FLIGHT

LINES = ("InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
         "UnitPrice string, CustomerID int, Country string")


def invoice_lines(spark, rows):
    return spark.createDataFrame(
        [(number, code, "thing", n, date, "1,5", who, "France") for number, code, n, date, who in rows],
        LINES)


def test_returns_take_the_latest_sale_that_is_large_enough(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["C", "c", "", "", ""]) + str(i // 2), "p", rng.choice([1, -1]) * rng.choice(
        [1, 2, 3, 7, 8, 9, 100, 2**31 - 1]), f"{rng.randint(1, 28)}/{rng.randint(1, 12)}/2011 9:00",
        rng.choice([1, 1, 2])) for i in range(300)]
    rows += rows[:50] + [("C1", "p", -2**31, "1/12/2011 9:00", 1), ("C2", "p", None, "1/1/2011 9:00", 1),
                         ("C3", "p", -1, "31/2/2011 9:00", 1), ("C4", "p", -1, "1/1/2011 9:00", None)]

    def day(date):
        return tuple(map(int, date.split()[0].split("/")))[1::-1]
    expected = {}
    for number, _, n, date, who in rows:
        if number[0] in "Cc" and n and n < 0 and who and "31/2" not in date:
            fits = [(day(d), m) for m, _, units, d, w in rows
                    if units and w == who and units >= -n and "31/2" not in d and day(d) <= day(date)]
            latest = max((d for d, _ in fits), default=None)
            expected[number, who, n, day(date)] = latest, min((m for d, m in fits if d == latest), default=None)
    found = customers.matched_returns(invoice_lines(spark, rows)).collect()
    assert len(found) == len(expected) > 50
    assert {(r.InvoiceNo, r.CustomerID, r.Quantity, (r.returned_at.month, r.returned_at.day)): (
        r.sold_at and (r.sold_at.month, r.sold_at.day), r.sale_invoice) for r in found} == expected


def test_customers_who_come_back(spark):
    rows = [("1", "a", 1, "5/12/2010 9:00", 1), ("2", "a", 1, "6/12/2010 9:00", 2),
            ("3", "a", 1, "1/2/2011 9:00", 1), ("4", "a", 1, "9/12/2011 9:00", 1),
            ("C5", "a", -1, "1/1/2011 9:00", 2), ("6", "a", 1, "1/2/2011 9:00", 3),
            ("7", "a", 1, "1/2/2011 9:00", None), ("8", "a", 1, "no date", 4)]
    cleaned = clean_invoice_lines(invoice_lines(spark, rows + rows))
    found = customers.cohort_retention(cleaned).collect()
    assert {(str(r.cohort), r.months_later): (r.customers, r.cohort_size, r.retention) for r in found} == {
        ("2010-12-01", 0): (2, 2, 1.0), ("2010-12-01", 2): (1, 2, 0.5), ("2010-12-01", 12): (1, 2, 0.5),
        ("2011-02-01", 0): (1, 1, 1.0)}


def test_purchase_sequences_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(str(i), rng.choice("aaabcd"), rng.choice([1, 1, 1, -1]),
             f"{rng.randint(1, 6)}/3/2011 9:00", rng.randrange(12)) for i in range(110)]
    bought = defaultdict(lambda: defaultdict(set))
    for _, code, n, date, who in rows:
        if n > 0:
            bought[who][date].add(code)
    followed = Counter()
    for dates in bought.values():
        own = {products for k in range(2, 7) for chosen in itertools.combinations(sorted(dates), k)
               for products in itertools.product(*(dates[d] for d in chosen))}
        followed.update(own)
    expected = {p: n for p, n in followed.items() if n >= max(3, len(bought) / 4)}
    found = customers.purchase_sequences(invoice_lines(spark, rows * 2), least=3).collect()
    assert {tuple(r.products): r.customers for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) > 2
    assert customers.purchase_sequences(invoice_lines(spark, rows).limit(0)).count() == 0


def test_unusual_groups_equal_brute_force(spark):
    rng = random.Random(5)
    people = [(rng.choice(["x", "y", None]), rng.choice("pqr"), rng.choice(["m", "n"])) for _ in range(400)]
    people = [(a, b, "only" if a == "x" else c, " >50K." if rng.random() < 0.2 + 0.3 * (b == "p") else " <=50K")
              for a, b, c in people]
    counts, high = Counter(), Counter()
    for *values, income in people:
        held = [(i, v) for i, v in enumerate(values) if v is not None]
        for k in range(1, 4):
            for group in itertools.combinations(held, k):
                counts[group] += 1
                high[group] += ">50K" in income
    everyone = Fraction(sum(">50K" in p[3] for p in people), len(people))
    far = {g: abs(Fraction(high[g], n) - everyone) for g, n in counts.items() if n >= 30 and (
        len(g) == 1 or all(counts[g[:i] + g[i + 1:]] > n for i in range(len(g))))}
    last = sorted(far.values(), reverse=True)[4]
    df = spark.createDataFrame(people, "a string, b string, c string, income string")
    found = subgroups.unusual_groups(df, ("a", "b", "c"), top=5).collect()
    assert {tuple((i, v) for i, v in enumerate(r[:3]) if v is not None): (r.people, r.high_income)
            for r in found} == {g: (counts[g], high[g]) for g, d in far.items() if d >= last}
    assert subgroups.unusual_groups(df.limit(0), ("a", "b", "c")).count() == 0


def test_drift_of_extracts_that_arrive_one_by_one(spark, scratch):
    rng = random.Random(6)
    values = {m: [rng.randint(0, 40 + 10 * m) for _ in range(2000)] for m in (1, 2, 3)}
    rows = [dict(GOOD_FLIGHT, year="2022", month=str(m), day="1", dep_delay=str(v)) for m in values for v in values[m]]
    rows += [dict(GOOD_FLIGHT, year="2022", month="4", day="1", dep_delay="NA"), dict(GOOD_FLIGHT, month="13")]
    for name, part in (("old", rows[:3000]), ("new", rows[3000:])):
        spark.createDataFrame(part, ", ".join(f"{c} string" for c in GOOD_FLIGHT)).write.parquet(
            f"{scratch}/{name}/flights.parquet")
        invoice_lines(spark, [("1", "a", None, "5/12/2010 9:00", 1)]).write.parquet(
            f"{scratch}/{name}/invoice_lines.parquet")
    for name in ("old", "new", "new"):
        found = drift.extracts_monthly_drift(spark, f"{scratch}/{name}", f"{scratch}/summaries")
    rows = {(r.column_name, r.month.month): r for r in found.collect()}
    assert [rows["dep_delay", m].rows for m in (1, 2, 3, 4)] == [2000, 2000, 2000, 1]
    assert rows["dep_delay", 1].drift is rows["dep_delay", 4].drift is None
    assert rows["dep_delay", 4].missing == 1 and rows["Quantity", 12][3:] == (2, 2, None)
    for m in (2, 3):
        a, b = (np.sort(values[i]) for i in (m - 1, m))
        exact = max(abs(np.searchsorted(a, x, "right") - np.searchsorted(b, x, "right")) for x in b) / 2000
        assert abs(rows["dep_delay", m].drift - exact) < 0.02
