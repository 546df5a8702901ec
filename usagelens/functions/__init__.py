"""Column expressions shared by the analyses (all Spark built-ins)."""

from usagelens.functions.columns import (
    days_after_year_end,
    filled,
    four_digit_year,
    month_from_label,
    month_start,
    share,
    strict_sum,
)

__all__ = [
    "days_after_year_end",
    "filled",
    "four_digit_year",
    "month_from_label",
    "month_start",
    "share",
    "strict_sum",
]
