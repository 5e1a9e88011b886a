"""Conversion of local-currency amounts to euros at the rate valid on the run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assortment.functions import iso_week_id
from assortment.operators.dimensions import currencies
from assortment.scope import Scope

EURO = "EUR"


class RateConflictError(ValueError):
    """A currency has several different month-close euro rates on one day."""


def rates_on(fx_rates: DataFrame, day: dt.date) -> DataFrame:
    """The month-close euro rate of each currency valid on ``day`` (ends inclusive).

    Raises :class:`RateConflictError` when a currency has several different
    rates that day: converting with them would multiply sales lines. The
    result has one row per currency.
    """
    valid = (
        fx_rates.where(
            (F.col("rate_type") == "CLO")
            & (F.col("to_currency") == EURO)
            & (F.col("start_date") <= F.lit(day))
            & (F.col("end_date") >= F.lit(day))
        )
        .select(F.col("from_currency").alias("_rate_currency"), "rate", "base")
        .distinct()
    )
    counts = valid.groupBy("_rate_currency").count().where(F.col("count") > 1).limit(20).collect()
    if counts:
        bad = ", ".join(f"{r['_rate_currency']} ({r['count']} rates)" for r in counts)
        raise RateConflictError(f"several month-close euro rates valid on {day}: {bad}")
    return valid.withColumn("exchange_rate", F.try_divide(F.col("rate"), F.col("base")).cast("double"))


def to_euro(amount: Column, rate: Column, base: Column, amount_type: str = "decimal(19,2)") -> Column:
    """``amount * rate / base`` rounded half-up to 6 decimals, in exact decimal arithmetic.

    The amount is narrowed to ``amount_type`` (at most 38 digits together with
    the ``decimal(18,6)`` rate) so that the product keeps every decimal; the
    division then rounds once.
    """
    product = amount.cast(amount_type) * rate
    return F.try_divide(product, base).cast("decimal(38,6)")


def convert_to_euro(
    df: DataFrame,
    rates: DataFrame,
    amounts: dict[str, str | tuple[str, str]],
    code_col: str = "cur_code_currency",
) -> DataFrame:
    """Convert amount columns of ``df`` to euros.

    ``amounts`` maps each source column to its euro column name, or to a pair
    of that name and the exact decimal type of the amount (``decimal(19,2)``
    by default). Euro (and
    NULL-currency) rows pass unchanged with a NULL ``exchange_rate``; other
    rows without a valid rate are dropped. ``rates`` comes from
    :func:`rates_on` and has one row per currency.
    """
    joined = df.join(rates, F.col(code_col) == F.col("_rate_currency"), "left")
    passthrough = (F.col(code_col) == EURO) | F.col(code_col).isNull()
    kept = joined.where(passthrough | F.col("_rate_currency").isNotNull())
    converted = {}
    for src, spec in amounts.items():
        target, amount_type = (spec, "decimal(19,2)") if isinstance(spec, str) else spec
        converted[target] = F.when(passthrough, F.col(src).cast("decimal(38,6)")).otherwise(
            to_euro(F.col(src), F.col("rate"), F.col("base"), amount_type)
        )
    out = kept.withColumn("exchange_rate", F.when(passthrough, F.lit(None).cast("double")).otherwise(F.col("exchange_rate")))
    out = out.withColumns(converted)
    return out.drop("_rate_currency", "rate", "base")


def currency_conversion_lines(
    till_lines: DataFrame, countries: DataFrame, fx_rates: DataFrame, as_of: dt.date, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each distinct till line's unit price, turnover and margin in euros, with
    the line's columns named in ``keep``."""
    lines = till_lines.select(
        "tdt_num_line", "cur_idr_currency", "f_pri_regular_sales_unit", "f_to_tax_in", "f_margin_estimate", *keep
    ).dropDuplicates()
    with_code = lines.join(currencies(countries), "cur_idr_currency", "inner")
    out = convert_to_euro(
        with_code,
        rates_on(fx_rates, as_of),
        {"f_pri_regular_sales_unit": "unit_price_eur", "f_to_tax_in": "turnover_eur", "f_margin_estimate": "margin_eur"},
    )
    return out.select(
        "tdt_num_line", "cur_code_currency", "exchange_rate", "unit_price_eur", "turnover_eur", "margin_eur", *keep
    )


def fx_rate_conflicts(fx_rates: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Runs of consecutive days on which a currency has several different
    month-close euro rates.

    Validity periods are expanded to days inside ``[first_day, last_day]``;
    the days with more than one distinct rate are then grouped into runs
    (gaps and islands on the day number).
    """
    rates = fx_rates.where(
        (F.col("rate_type") == "CLO") & (F.col("to_currency") == EURO) & F.col("end_date").isNotNull()
    ).select(
        "from_currency",
        F.try_divide(F.col("rate"), F.col("base")).alias("_rate"),
        F.greatest(F.col("start_date"), F.lit(first_day)).alias("_from"),
        F.least(F.col("end_date"), F.lit(last_day)).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    days = rates.select("from_currency", "_rate", F.explode(F.sequence("_from", "_to")).alias("day"))
    per_day = (
        days.groupBy("from_currency", "day")
        .agg(F.count_distinct("_rate").alias("rates"))
        .where(F.col("rates") >= 2)
    )
    run = Window.partitionBy("from_currency").orderBy("day")
    islands = per_day.withColumn(
        "_island", F.date_sub(F.col("day"), F.row_number().over(run).cast("int"))
    )
    return islands.groupBy("from_currency", "_island").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max("rates").cast("bigint").alias("rates")
    ).select("from_currency", "first_day", "last_day", "rates")


def _with_rate(rows: DataFrame, fx_rates: DataFrame, day: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: rate and base of each row's currency on ``day``. Of
    several rates the latest started counts, then the greatest."""
    rates = fx_rates.where((F.col("rate_type") == "CLO") & (F.col("to_currency") == EURO) & (F.col("base") != 0))
    rates = rates.select(
        "from_currency", "start_date", "end_date", F.struct("start_date", (F.col("rate") / F.col("base")).alias("value"), "rate", "base").alias("_rate")
    )
    valid = (F.col("cur_code_currency") == F.col("from_currency")) & day.between(F.col("start_date"), F.col("end_date"))
    return rows.join(rates, valid, "left").groupBy(*rows.columns).agg(F.max("_rate").alias(name))


def restated_turnover(local: DataFrame, fx_rates: DataFrame, scope: Scope) -> DataFrame:
    """How far a full refresh moves the stored euro turnover of closed weeks.

    ``local`` has local-currency turnover per history table, week and currency.
    The weekly run that closes a week stores it at its own date's rate; a full
    refresh on ``as_of`` converts all weeks at that day's. Sales in a currency
    without a rate are dropped, so they count 0 euros.
    """
    # Weekly runs fall on Sundays: the first whose lag leaves the whole week behind.
    days = -(-(scope.lag_days + 7) // 7) * 7 - 1
    closed = local.where(iso_week_id("week_start") < scope.cutoff_week)
    rows = _with_rate(closed, fx_rates, F.date_add("week_start", days), "_stored")
    rows = _with_rate(rows, fx_rates, F.lit(scope.as_of), "_refresh")
    euro = F.col("cur_code_currency") == EURO

    def rate(name: str) -> Column:
        return F.when(euro, F.lit(1.0)).otherwise(F.col(f"{name}.value").cast("double"))

    def amount(name: str) -> Column:
        # Whole cents, rounded half up once: 100 x amount x rate / base + 1/2, cut off.
        twice = f"cast(abs(cast(turnover_local as decimal(15,2))) * {name}.rate * 200 as decimal(37,8))"
        cents = F.expr(f"if(turnover_local < 0, -1, 1) * (({twice} + {name}.base) div (2 * {name}.base))")
        converted = (cents.cast("decimal(20,0)") / 100).cast("decimal(38,2)")
        return F.coalesce(F.when(euro, F.col("turnover_local")).otherwise(converted), F.lit(0)).cast("decimal(38,2)")

    return rows.select(
        "history",
        iso_week_id("week_start").alias("week_id"),
        "cur_code_currency",
        "turnover_local",
        rate("_stored").alias("stored_rate"),
        rate("_refresh").alias("refresh_rate"),
        amount("_stored").alias("stored_eur"),
        amount("_refresh").alias("refreshed_eur"),
    ).withColumn("change_eur", (F.col("refreshed_eur") - F.col("stored_eur")).cast("decimal(38,2)"))
