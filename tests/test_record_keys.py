"""Identifying column sets and misspelt names, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
from tamis.plans.misspellings import likely_misspelt


def brute_keys(rows, columns):
    rows = set(rows)
    for size in range(1, len(columns) + 1):
        found = [[columns[i] for i in chosen] for chosen in itertools.combinations(range(len(columns)), size)
                 if len({tuple(r[i] for i in chosen) for r in rows}) == len(rows)]
        if found:
            return found


def test_misspelt_names(spark):
    names = spark.createDataFrame([
        ("BOEING", 500), ("BOIENG", 3), ("boeing", 50), ("BOEINGS ", 2), ("BOXING", 51),
        ("AIRBUS", 500), ("AIRBOOS", 1), ("AIR", 1), ("é", 20), ("", 1), ("a", 2), ("b", 30),
        ("x" * 500 + "y", 1), ("x" * 500, 10)], "name string, name_rows bigint")
    found = {r["name"]: (r["suggestion"], r["distance"]) for r in likely_misspelt(names).collect()}
    assert found == {
        "BOIENG": ("BOEING", 2), "boeing": ("BOEING", 0), "BOEINGS ": ("BOEING", 2),
        "AIRBOOS": ("AIRBUS", 2), "": ("b", 1), "a": ("b", 1), "x" * 500 + "y": ("x" * 500, 1)}
