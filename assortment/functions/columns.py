"""Date, text and number expressions.

Dates are derived from the timestamp's epoch microseconds, so a UTC day is the
same whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp (NULL stays NULL)."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def iso_week_id(day: Column | str) -> Column:
    """ISO week of a date as zero-padded ``YYYYWW`` text (ISO year, not calendar year)."""
    d = _c(day)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def week_monday(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``."""
    d = _c(day)
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def month_text(day: Column | str) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(_c(day), "yyyy-MM")


def strip_leading_zeros(text: Column | str) -> Column:
    return F.regexp_replace(_c(text), r"^0+", "")


def digits_to_bigint(text: Column | str, signed: bool = True) -> Column:
    """Text that is (an optional sign and) decimal digits fitting a bigint, as bigint; else NULL."""
    t = _c(text)
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def round_half_up(col: Column | str, scale: int) -> Column:
    """Spark's ``round`` rounds half away from zero (HALF_UP), unlike ``bround``."""
    return F.round(_c(col), scale)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
