"""Scalar and generator column functions."""

from usagelens.functions.columns import (
    ALL,
    VISIT_ACTION,
    active_percent,
    activity_flag,
    all_label,
    full_name,
    in_reported_month,
    is_visit,
    month_bounds,
    month_end,
    month_end_gap,
    month_spine,
    month_start,
    safe_ratio,
)

__all__ = [
    "ALL",
    "VISIT_ACTION",
    "active_percent",
    "activity_flag",
    "all_label",
    "full_name",
    "in_reported_month",
    "is_visit",
    "month_bounds",
    "month_end",
    "month_end_gap",
    "month_spine",
    "month_start",
    "safe_ratio",
]
