"""Every query with stating SQL returns the same rows, names and types as DuckDB does.

Runs on the sf0.01 tables and on the small odd copy (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tamis.jobs import JOBS
from tamis.plans.sql import oracle_queries
from tests.compare import diff, duck
from tests.conftest import odd_dir, scale_dir

SPARK_TO_DUCK = {
    "string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
    "boolean": "BOOLEAN", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
}


def _duck_type(spark_type: str) -> str:
    if spark_type.startswith("decimal"):
        return spark_type.upper().replace(" ", "")
    return SPARK_TO_DUCK[spark_type]


def _roots():
    roots = [("sf0.01", scale_dir("sf0.01"))]
    if odd_dir():
        roots.append(("odd", odd_dir()))
    return roots


CASES = [(label, root, name) for label, root in _roots() for name in sorted(oracle_queries())]


@pytest.mark.parametrize("label,root,name", CASES,
                         ids=[f"{label}-{name}" for label, _, name in CASES])
def test_matches_duckdb(spark, label, root, name):
    df = JOBS[name](spark, root)
    rows = [tuple(r) for r in df.collect()]
    rel = duck(root).sql(oracle_queries()[name])
    expected = rel.fetchall()
    assert df.columns == rel.columns
    assert [_duck_type(f.dataType.simpleString()) for f in df.schema.fields] == [
        str(t).replace(" ", "") for t in rel.types]
    problem = diff(rows, expected)
    assert not problem, problem
