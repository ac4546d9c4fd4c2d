"""Column expressions shared by the jobs."""

from tamis.functions.parse import (
    comma_decimal,
    day_first_timestamp,
    decimal_or_null,
    integer_or_null,
    is_na,
    trimmed_decimal_or_null,
)
from tamis.functions.rules import Rule, apply_rules, first_match, flag_columns
from tamis.functions.text import (
    clock_text,
    contains_any,
    keyword_class,
    minutes_after_clock,
    minutes_text,
)

__all__ = [
    "Rule", "apply_rules", "clock_text", "comma_decimal",
    "contains_any", "day_first_timestamp", "decimal_or_null", "first_match", "flag_columns",
    "integer_or_null", "is_na", "keyword_class", "minutes_after_clock", "minutes_text",
    "trimmed_decimal_or_null",
]
