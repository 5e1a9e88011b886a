"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from assortment.functions.columns import (
    digits_to_bigint,
    iso_week_id,
    month_text,
    ratio,
    round_half_up,
    strip_leading_zeros,
    utc_date,
    utc_year,
    week_monday,
)

__all__ = [
    "digits_to_bigint",
    "iso_week_id",
    "month_text",
    "ratio",
    "round_half_up",
    "strip_leading_zeros",
    "utc_date",
    "utc_year",
    "week_monday",
]
