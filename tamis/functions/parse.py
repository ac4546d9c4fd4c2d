"""Strict text-to-value parsing as Spark column expressions.

Raw extracts hold numbers as text. A cell counts as a number only when the whole text is one:
nothing is trimmed, and words, empty text, decimal commas, exponents, ``NaN`` and
``Infinity`` are not numbers. Each parser gates Spark's ``try_cast`` with an anchored pattern,
so the result does not depend on how lenient a cast happens to be, and nothing raises under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns for numbers written in plain decimal notation. They end in \z because $
# also matches before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# The token the extracts use for "not available".
NA_TOKEN = "NA"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na(c: str | Column) -> Column:
    """NULL or the text ``NA``; never NULL itself."""
    c = col(c)
    return c.isNull() | (c == F.lit(NA_TOKEN))


def integer_or_null(c: str | Column, type_name: str = "int") -> Column:
    """Whole-text integer as ``type_name``; NULL for NULL, ``NA``, other text or overflow."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def decimal_or_null(c: str | Column, type_name: str = "double") -> Column:
    """Whole-text decimal number as ``type_name``; NULL for anything else."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(type_name))


def trimmed_decimal_or_null(c: str | Column) -> Column:
    """Decimal number after trimming outer spaces; empty text and ``?`` give NULL."""
    return decimal_or_null(F.trim(col(c)))


def comma_decimal(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Price text with decimal commas: every comma becomes a point, then an exact decimal.

    ``2,55`` gives 2.55; ``1.234,5`` becomes ``1.234.5`` and gives NULL.
    """
    dotted = F.translate(col(c), ",", ".")
    return decimal_or_null(dotted, f"decimal({precision},{scale})")


# day/month/year hour:minute, one- or two-digit day, month and hour, two-digit minute.
DAY_FIRST_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def day_first_timestamp(c: str | Column) -> Column:
    """Parse ``d/M/yyyy H:mm`` text to a timestamp without zone; NULL when invalid.

    Fields are taken apart with one anchored pattern and rebuilt with
    ``try_make_timestamp_ntz``, so 31 February, hour 24 and any other text give NULL and the
    session time zone plays no part.
    """
    c = col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_FIRST_DATETIME, i).try_cast("int")

    return F.when(
        c.rlike(DAY_FIRST_DATETIME),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )
