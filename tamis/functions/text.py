"""Keyword tests and clock text.

Keyword classes test for literal, case-sensitive substrings anywhere in the text. They are
built from ``contains`` so no regular expression is compiled or backtracks per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamis.functions.parse import col

# Digits whose last two, the minutes, are below 60.
CLOCK_DIGITS = r"^([0-9]*[0-5])?[0-9]\z"


def contains_any(c: str | Column, keywords: Sequence[str]) -> Column:
    """True when the text contains any keyword (case-sensitive); NULL for NULL text."""
    c = col(c)
    return reduce(lambda a, b: a | b, [c.contains(k) for k in keywords])


def keyword_class(c: str | Column, classes: Sequence[tuple[Sequence[str], str]]) -> Column:
    """Label of the first class with a keyword in the text; NULL when none matches."""
    expr = None
    for keywords, label in classes:
        test = contains_any(c, keywords)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def clock_text(hour: Column, minute: Column) -> Column:
    """Hour unpadded followed by the minute as two digits: 9, 5 gives ``905``.

    NULL when either part is NULL (``format_string`` alone would print ``null``).
    """
    return F.when(hour.isNotNull() & minute.isNotNull(),
                  F.format_string("%d%02d", hour, minute))


def clock_minutes(c: str | Column) -> Column:
    """Minutes after midnight of ``HMM``/``HHMM`` digit text; NULL for other text or minutes over 59."""
    c = col(c)
    value = c.try_cast("int")
    return F.when(c.rlike(CLOCK_DIGITS), value - F.floor(value / 100).cast("int") * 40)


def minutes_after_clock(clock: str | Column, minutes: Column) -> Column:
    """Minutes after midnight when ``minutes`` have passed since ``clock``, wrapped at 24 hours.

    NULL when either input is unusable. ``minutes_text`` writes the result as a clock; it reads it
    several times, so the result should be a column by then.
    """
    return F.pmod(clock_minutes(clock) + minutes.cast("bigint"), F.lit(1440)).cast("int")


def minutes_text(minutes: str | Column) -> Column:
    """Minutes after midnight as ``clock_text``: 660 gives ``1100``, 15 gives ``015``."""
    minutes = col(minutes)
    return F.when(minutes.isNotNull(),
                  F.format_string("%03d", minutes + F.floor(minutes / 60) * 40))
