"""Column expressions shared by the queries."""

from orderlens.functions.dates import (
    as_date,
    auto_granularity,
    created_between,
    elapsed_days,
    iso_week_label,
    period_label,
    period_start,
    within_days,
)

__all__ = [
    "as_date",
    "auto_granularity",
    "created_between",
    "elapsed_days",
    "iso_week_label",
    "period_label",
    "period_start",
    "within_days",
]
