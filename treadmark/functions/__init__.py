"""Column expressions shared by the operators; all are built-in Spark
functions, so they stay inside whole-stage code generation."""

from treadmark.functions.columns import (
    first_of_next_month, last_day_of_window, positive_ratio, shift_months,
    zip3_number, zip5,
)

__all__ = ["first_of_next_month", "last_day_of_window", "positive_ratio",
           "shift_months", "zip3_number", "zip5"]
