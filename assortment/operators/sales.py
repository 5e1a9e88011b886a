"""Weekly sales per model, country and currency, in euros.

Plan shape, chosen for very large fact tables:

1. Scan only the needed columns, with the channel, date and ``year`` filters
   pushed into the Parquet reader.
2. Join the tiny country and currency dimensions (map-side, as Spark finds them small), so
   out-of-scope lines are dropped before any shuffle.
3. Drop identical re-delivered lines (one shuffle, hashed on SKU, week and
   country, so a hot SKU does not concentrate in one task).
4. Pre-aggregate per week, country, currency and SKU where the lines are: a
   hot SKU collapses to one row per week and country before the SKU join, so
   the join input no longer grows with the line count.
5. Join the SKU master (broadcast or sort-merge, as adaptive execution
   decides from its size), aggregate per model, then convert to euros with a
   one-row-per-currency rate table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.functions import iso_week_id, round_half_up, utc_date, week_monday
from assortment.operators.currency import convert_to_euro, rates_on
from assortment.operators.dimensions import currencies, scoped_countries
from assortment.operators.model_ranges import RANGE, ModelRanges
from assortment.scope import Scope

DIGITAL_IN_STORE = "DigitalInStore"
OFFLINE = "offline"


@dataclass(frozen=True)
class LineColumns:
    """Column names of one sales fact table."""

    line_id: str
    price: str
    turnover: str
    margin: str
    qty: str = "f_qty_item"


TILL = LineColumns("tdt_num_line", "f_pri_regular_sales_unit", "f_to_tax_in", "f_margin_estimate")
DELIVERY = LineColumns("dlv_num_line", "f_tdt_pri_regular_sales_unit", "f_to_tax_in", "f_margin_real")


def day_range_filter(ts_col: str, first: dt.date, last: dt.date):
    """UTC days ``first..last`` of a timestamp column, written on the raw column
    so that Parquet row-group statistics can skip whole groups."""
    lo = dt.datetime.combine(first, dt.time(0), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    return (F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi))


def _date_bounds(scope: Scope, since: dt.date | None) -> tuple[dt.date, dt.date]:
    first = scope.start if since is None else max(scope.start, since)
    return first, scope.as_of


def scoped_lines(
    lines: DataFrame,
    cols: LineColumns,
    countries: DataFrame,
    scope: Scope,
    since: dt.date | None = None,
    extra: tuple[str, ...] = (),
    date_col: str | None = None,
    earliest: str | None = None,
) -> DataFrame:
    """Distinct fact lines sold in scope between ``since`` (or the scope start)
    and ``as_of``, with country code, currency code and ISO week start.

    Lines are dated by ``scope.line_date`` unless ``date_col`` says otherwise;
    history and current tables must use the same one, or a line whose order
    and sale straddle a week boundary is counted twice or not at all. Lines
    that differ in the column ``earliest`` alone are one, with its least value.
    """
    date_col = date_col or scope.line_date
    first, last = _date_bounds(scope, since)
    sale_day = utc_date(date_col)
    # ``year`` is the sale's year; an order dated by ``tdt_date_to_ordered``
    # can fall a few days before a new year's sale.
    last_year = last.year if date_col == "the_date_transaction" else last.year + 1
    base = lines.where(
        (F.col("year") >= first.year)
        & (F.col("year") <= last_year)
        & day_range_filter(date_col, first, last)
    ).select(
        cols.line_id,
        "sku_idr_sku",
        "cnt_idr_country",
        "cur_idr_currency",
        sale_day.alias("sale_date"),
        cols.price,
        cols.turnover,
        cols.margin,
        cols.qty,
        *extra,
    )
    ctry = scoped_countries(countries, scope).select("cnt_idr_country", "cnt_country_code")
    cur = currencies(countries)
    known = base.join(ctry, "cnt_idr_country", "inner").join(cur, "cur_idr_currency", "inner")
    known = known.withColumn("week_start", week_monday("sale_date")).repartition("sku_idr_sku", "week_start", "cnt_country_code")
    if earliest is None:
        return known.dropDuplicates()
    return known.groupBy(*[c for c in known.columns if c != earliest]).agg(F.min(earliest).alias(earliest))


def _sku_models(sku: DataFrame) -> DataFrame:
    return sku.select("sku_idr_sku", "dsm_code", "mdl_num_model_r3")


PRE_KEYS = ("week_start", "cnt_country_code", "cur_idr_currency", "cur_code_currency", "sku_idr_sku")


def _pre_aggregate(lines: DataFrame, cols: LineColumns) -> DataFrame:
    """Per week, country, currency and SKU: price sum and count, turnover,
    margin and quantity."""
    return lines.groupBy(*PRE_KEYS).agg(
        F.sum(cols.price).alias("_price_sum"),
        F.count(cols.price).alias("_price_n"),
        F.sum(cols.turnover).alias("_turnover"),
        F.sum(cols.margin).alias("_margin"),
        F.sum(cols.qty).cast("bigint").alias("_qty"),
    )


def _weekly_local(
    lines: DataFrame,
    cols: LineColumns,
    sku: DataFrame,
    keys: tuple[str, ...],
) -> DataFrame:
    """Local-currency weekly sums per ``keys`` (which name SKU-level columns)."""
    return (
        _pre_aggregate(lines, cols)
        .join(_sku_models(sku), "sku_idr_sku", "inner")
        .groupBy(*keys)
        .agg(
            F.sum("_price_sum").alias("_price_sum"),
            F.sum("_price_n").alias("_price_n"),
            F.sum("_turnover").alias("_turnover"),
            F.sum("_margin").alias("_margin"),
            F.sum("_qty").alias("_qty"),
        )
    )


def _mean_price_2dp(sum_col: str = "_price_sum", n_col: str = "_price_n"):
    mean = F.try_divide(F.col(sum_col).cast("decimal(30,2)"), F.col(n_col).cast("decimal(20,0)"))
    return round_half_up(mean, 2).cast("decimal(20,2)")


OFFLINE_KEYS = ("week_start", "cnt_country_code", "cur_idr_currency", "cur_code_currency", "dsm_code", "mdl_num_model_r3")


def till_channel_weekly(
    till_lines: DataFrame, sku: DataFrame, countries: DataFrame, scope: Scope, since: dt.date | None = None
) -> DataFrame:
    """Local-currency weekly till sales: mean price (2 decimals), turnover, estimated margin, quantity."""
    lines = scoped_lines(till_lines.where(F.col("the_to_type") == OFFLINE), TILL, countries, scope, since)
    agg = _weekly_local(lines, TILL, sku, OFFLINE_KEYS)
    return agg.select(
        *OFFLINE_KEYS,
        _mean_price_2dp().alias("price"),
        round_half_up("_turnover", 2).alias("turnover"),
        round_half_up("_margin", 2).alias("margin"),
        F.col("_qty").alias("qty"),
    )


def instore_channel_weekly(
    delivery_lines: DataFrame,
    sku: DataFrame,
    countries: DataFrame,
    store_units: DataFrame,
    scope: Scope,
    since: dt.date | None = None,
) -> DataFrame:
    """Local-currency weekly ``DigitalInStore`` deliveries, counted as physical sales."""
    deliveries = _with_known_unit(
        delivery_lines.where(F.col("rdt_reallocated_digital_type") == DIGITAL_IN_STORE), store_units
    )
    lines = scoped_lines(deliveries, DELIVERY, countries, scope, since)
    agg = _weekly_local(lines, DELIVERY, sku, OFFLINE_KEYS)
    return agg.select(
        *OFFLINE_KEYS,
        _mean_price_2dp().alias("price"),
        F.col("_turnover").alias("turnover"),
        F.col("_margin").alias("margin"),
        F.col("_qty").alias("qty"),
    )


def _with_known_unit(deliveries: DataFrame, store_units: DataFrame) -> DataFrame:
    units = store_units.select(F.col("but_idr_business_unit").alias("but_idr_business_unit_economical"))
    return deliveries.join(units, "but_idr_business_unit_economical", "left_semi")


def _euro_weekly(local: DataFrame, fx_rates: DataFrame, scope: Scope, money: dict[str, str]) -> DataFrame:
    return convert_to_euro(local, rates_on(fx_rates, scope.as_of), money)


def _channel_output(local: DataFrame, fx_rates: DataFrame, scope: Scope, margin_name: str) -> DataFrame:
    out = _euro_weekly(
        local, fx_rates, scope, {"price": "unit_price", "turnover": "turnover", "margin": margin_name}
    )
    return out.select(
        iso_week_id("week_start").alias("week_id"),
        "cnt_country_code",
        "cur_idr_currency",
        "cur_code_currency",
        "dsm_code",
        "mdl_num_model_r3",
        "exchange_rate",
        "unit_price",
        "turnover",
        margin_name,
        "qty",
    )


def till_sales_weekly(
    till_lines: DataFrame, sku: DataFrame, countries: DataFrame, fx_rates: DataFrame, scope: Scope
) -> DataFrame:
    """Weekly till sales per country, currency and model, in euros."""
    local = till_channel_weekly(till_lines, sku, countries, scope)
    return _channel_output(local, fx_rates, scope, "margin_estimate")


def instore_digital_sales_weekly(
    delivery_lines: DataFrame,
    sku: DataFrame,
    countries: DataFrame,
    fx_rates: DataFrame,
    store_units: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Weekly ``DigitalInStore`` delivery sales per country, currency and model, in euros."""
    local = instore_channel_weekly(delivery_lines, sku, countries, store_units, scope)
    return _channel_output(local, fx_rates, scope, "margin_real")


OFFLINE_SALES_COLUMNS = (
    "week_id",
    "day_week_start",
    "cnt_country_code",
    "cur_idr_currency",
    "cur_code_currency",
    "dsm_code",
    "mdl_num_model_r3",
    "r3_unit_price",
    "ca_offline",
    "qty_item_offline",
    "margin_estimate_offline",
    "exchange_rate",
)


def offline_sales_weekly(
    till_lines: DataFrame,
    delivery_lines: DataFrame,
    sku: DataFrame,
    countries: DataFrame,
    fx_rates: DataFrame,
    store_units: DataFrame,
    scope: Scope,
    since: dt.date | None = None,
    ranges: ModelRanges = ModelRanges(),
) -> DataFrame:
    """Weekly physical sales: till lines plus ``DigitalInStore`` deliveries.

    Channels are summed in local currency; the unit price is the plain mean of
    the channel prices. The sums are then converted to euros once.
    """
    till_rows = scoped_lines(till_lines.where(F.col("the_to_type") == OFFLINE), TILL, countries, scope, since)
    deliveries = _with_known_unit(
        delivery_lines.where(F.col("rdt_reallocated_digital_type") == DIGITAL_IN_STORE), store_units
    )
    instore_rows = scoped_lines(deliveries, DELIVERY, countries, scope, since)
    # Both channels pre-aggregated per SKU, then one aggregation per model
    # that keeps each channel's price apart: the unit price is the plain mean
    # of the channel means (each rounded to 2 decimals).
    channels = _pre_aggregate(till_rows, TILL).withColumn("_till", F.lit(True)).unionByName(
        _pre_aggregate(instore_rows, DELIVERY).withColumn("_till", F.lit(False))
    )
    per_model = ranges.place(channels.join(_sku_models(sku), "sku_idr_sku", "inner")).groupBy(RANGE, *OFFLINE_KEYS).agg(
        F.sum(F.when(F.col("_till"), F.col("_price_sum"))).alias("_t_sum"),
        F.sum(F.when(F.col("_till"), F.col("_price_n"))).alias("_t_n"),
        F.sum(F.when(~F.col("_till"), F.col("_price_sum"))).alias("_d_sum"),
        F.sum(F.when(~F.col("_till"), F.col("_price_n"))).alias("_d_n"),
        F.sum("_turnover").alias("turnover"),
        F.sum("_margin").alias("margin"),
        F.sum("_qty").alias("qty"),
    )
    till_price = _mean_price_2dp("_t_sum", "_t_n")
    instore_price = _mean_price_2dp("_d_sum", "_d_n")
    present = till_price.isNotNull().cast("int") + instore_price.isNotNull().cast("int")
    # The mean of two 2-decimal prices has at most 3 decimals, so it is exact.
    mean_price = F.try_divide(
        (F.coalesce(till_price, F.lit(0)) + F.coalesce(instore_price, F.lit(0))).cast("decimal(20,2)"),
        present.cast("decimal(1,0)"),
    ).cast("decimal(19,3)")
    both = per_model.withColumn("price", mean_price)
    out = _euro_weekly(
        both, fx_rates, scope, {"price": ("_price_eur", "decimal(19,3)"), "turnover": "ca_offline", "margin": "margin_estimate_offline"}
    )
    return out.select(
        iso_week_id("week_start").alias("week_id"),
        F.col("week_start").alias("day_week_start"),
        "cnt_country_code",
        "cur_idr_currency",
        "cur_code_currency",
        "dsm_code",
        "mdl_num_model_r3",
        F.col("_price_eur").cast("double").alias("r3_unit_price"),
        "ca_offline",
        F.col("qty").alias("qty_item_offline"),
        "margin_estimate_offline",
        "exchange_rate",
    )


ONLINE_SALES_COLUMNS = (
    "week_id",
    "mdl_num_model_r3",
    "cnt_country_code",
    "cur_code_currency",
    "exchange_rate",
    "qty_item_digital",
    "margin_online_euro",
    "ca_digital",
)


def online_sales_weekly(
    delivery_lines: DataFrame,
    sku: DataFrame,
    countries: DataFrame,
    fx_rates: DataFrame,
    store_units: DataFrame,
    scope: Scope,
    since: dt.date | None = None,
) -> DataFrame:
    """Weekly online sales (every delivery channel but ``DigitalInStore``) per
    model and country, in euros. Returns count as negative quantities."""
    label = F.col("rdt_reallocated_digital_type")
    deliveries = _with_known_unit(delivery_lines.where(label.isNotNull() & (label != DIGITAL_IN_STORE)), store_units)
    lines = scoped_lines(deliveries, DELIVERY, countries, scope, since)
    keys = ("week_start", "mdl_num_model_r3", "cnt_country_code", "cur_code_currency")
    local = _weekly_local(lines, DELIVERY, sku, keys)
    out = _euro_weekly(local, fx_rates, scope, {"_margin": "margin_online_euro", "_turnover": "ca_digital"})
    return out.select(
        iso_week_id("week_start").alias("week_id"),
        "mdl_num_model_r3",
        "cnt_country_code",
        "cur_code_currency",
        "exchange_rate",
        F.col("_qty").alias("qty_item_digital"),
        "margin_online_euro",
        "ca_digital",
    )


def local_turnover_weekly(
    till_lines: DataFrame, delivery_lines: DataFrame, sku: DataFrame, countries: DataFrame, store_units: DataFrame, scope: Scope
) -> DataFrame:
    """Local-currency turnover of the lines behind the ``offline`` and ``online``
    weekly tables, per table, week and currency, also of currencies without a rate."""
    deliveries = _with_known_unit(delivery_lines.where(F.col("rdt_reallocated_digital_type").isNotNull()), store_units)
    in_store = F.col("rdt_reallocated_digital_type") == DIGITAL_IN_STORE
    parts = (
        ("offline", till_lines.where(F.col("the_to_type") == OFFLINE), TILL),
        ("offline", deliveries.where(in_store), DELIVERY),
        ("online", deliveries.where(~in_store), DELIVERY),
    )
    rows = [
        _pre_aggregate(scoped_lines(lines, cols, countries, scope), cols)
        .join(sku.select("sku_idr_sku"), "sku_idr_sku", "left_semi")
        .select(F.lit(name).alias("history"), "week_start", "cur_code_currency", "_turnover")
        for name, lines, cols in parts
    ]
    return reduce(DataFrame.unionByName, rows).groupBy("history", "week_start", "cur_code_currency").agg(
        F.sum("_turnover").cast("decimal(38,2)").alias("turnover_local")
    )
