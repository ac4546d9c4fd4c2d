"""Ordered flag rules.

A rule is an ordered list of ``(condition, code)`` branches. The flag is the code of the first
branch whose condition is true; a NULL condition falls through like false, and when no branch
holds the flag is NULL, which means clean. A rule compiles to one ``CASE WHEN`` expression.

Rules may declare named inputs, such as a column parsed from text, that several branches or
rules test. ``apply_rules`` computes all inputs in one projection and all flags in the next,
so each parse runs once per row: Spark does not share work between the branches of a
``CASE WHEN``, and it keeps the two projections apart when a costly input is used twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Branch = tuple[Column, str]


def first_match(branches: Sequence[Branch], default: Column | None = None) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... [ELSE default] END``."""
    if not branches:
        raise ValueError("a rule needs at least one branch")
    expr = None
    for cond, value in branches:
        lit = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr.otherwise(default) if default is not None else expr


@dataclass(frozen=True)
class Rule:
    """A named flag: ``flag`` is the output column, ``branches`` the ordered tests."""

    flag: str
    branches: tuple[Branch, ...]
    inputs: tuple[tuple[str, Column], ...] = ()

    def expr(self) -> Column:
        return first_match(self.branches)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one flag column per rule, keeping every input row and column."""
    inputs: dict[str, Column] = {}
    for rule in rules:
        for name, expr in rule.inputs:
            inputs.setdefault(name, expr)
    staged = df.withColumns(inputs) if inputs else df
    flagged = staged.withColumns({r.flag: r.expr() for r in rules})
    return flagged.drop(*inputs) if inputs else flagged


def flag_columns(rules: Sequence[Rule]) -> list[str]:
    return [r.flag for r in rules]
