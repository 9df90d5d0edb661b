"""Column expressions shared by the operators: money, flags, calendar and parsing."""

from orderpay.functions.columns import (
    calendar_date,
    calendar_year,
    declined,
    fraud_flag,
    fraud_score,
    month_start,
    normalized_id,
    not_flagged,
    order_total,
    wall_clock,
    year_bounds,
    year_range,
)

__all__ = [
    "calendar_date",
    "calendar_year",
    "declined",
    "fraud_flag",
    "fraud_score",
    "month_start",
    "normalized_id",
    "not_flagged",
    "order_total",
    "wall_clock",
    "year_bounds",
    "year_range",
]
