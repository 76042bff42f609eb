"""Reusable DataFrame operators."""

from orderlens.operators.calendar import gap_fill, period_spine, truncate_date
from orderlens.operators.relational import (
    count_sum,
    filter_optional_equals,
    filter_visible_to,
    join_null_safe,
    latest_per_group,
    lookup,
    money_sum,
    paginate,
    search_condition,
)
from orderlens.operators.sequence import previous_max, previous_non_null
from orderlens.operators.stats import exact_median

__all__ = [
    "count_sum",
    "exact_median",
    "filter_optional_equals",
    "filter_visible_to",
    "gap_fill",
    "join_null_safe",
    "latest_per_group",
    "lookup",
    "money_sum",
    "paginate",
    "period_spine",
    "previous_max",
    "previous_non_null",
    "search_condition",
    "truncate_date",
]
