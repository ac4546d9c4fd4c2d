"""General DataFrame -> DataFrame operators used by the jobs."""

from tamis.operators.flags import (
    REPORTED_FAMILIES,
    arg_max,
    family_counts,
    flag_drilldown,
    flag_histogram,
    issue_matrix,
    residual_counts,
)
from tamis.operators.joins import (
    Role,
    attach_group_statistic,
    group_statistic,
    star_join,
    suffix_columns,
)
from tamis.operators.rank import Order, asc, desc, sort_by, top_per_group, top_rows
from tamis.operators.stats import column_profile, correlation

__all__ = [
    "REPORTED_FAMILIES", "Order", "Role", "arg_max", "asc", "attach_group_statistic",
    "column_profile", "correlation", "desc", "family_counts", "flag_drilldown",
    "flag_histogram", "group_statistic", "issue_matrix", "residual_counts", "sort_by",
    "star_join", "suffix_columns", "top_per_group", "top_rows",
]
