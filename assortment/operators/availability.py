"""Store listings: availability periods and weekly store coverage per model.

Store coverage is a range join (a day inside a listing period). Spark would
plan it as a nested loop, so each period is instead expanded to the ISO weeks
it touches inside the run's date range (``sequence`` of Mondays): a period of
``d`` days yields about ``d / 7`` rows, and everything after is equi-joins and
a distinct count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.functions import iso_week_id, strip_leading_zeros, utc_date, week_monday
from assortment.operators.model_ranges import RANGE, ModelRanges
from assortment.scope import Scope

STORE_TYPE = 7


def availability_periods(listings: DataFrame) -> DataFrame:
    """One row per availability period of each listing, both ends as UTC dates.

    A NULL or empty period array gives no row; reversed periods are kept.
    """
    periods = listings.select("site_id", "article_id", F.explode("availability_period").alias("_p"))
    return periods.select(
        "site_id",
        "article_id",
        utc_date(F.col("_p.availability_starts")).alias("availability_starts"),
        utc_date(F.col("_p.availability_ends")).alias("availability_ends"),
    )


def open_stores(store_units: DataFrame, scope: Scope) -> DataFrame:
    """Open stores (type 7, not closed) of the countries in scope."""
    return store_units.where(
        (F.col("but_num_typ_but") == STORE_TYPE)
        & (F.col("but_closed") == 0)
        & F.col("cnt_country_code").isin(list(scope.countries))
    ).select(
        F.col("but_num_business_unit").alias("site_id"), "but_idr_business_unit", "cnt_country_code"
    )


def sku_numbers(sku: DataFrame) -> DataFrame:
    """Business SKU number as text, with its model (one row per SKU row)."""
    return sku.select(F.col("sku_num_sku_r3").cast("string").alias("_article"), "mdl_num_model_r3")


def _matched_periods(
    listings: DataFrame, stores: DataFrame, sku: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """(site, model, first day, last day) of every listing period of an article of
    the model, cut to ``first..last``. Periods with a missing end, or reversed, give nothing."""
    return (
        availability_periods(listings.join(stores.select("site_id"), "site_id", "left_semi"))
        .where(F.col("availability_starts").isNotNull() & F.col("availability_ends").isNotNull())
        .where(F.col("availability_starts") <= F.col("availability_ends"))
        .select(
            "site_id",
            strip_leading_zeros("article_id").alias("_article"),
            F.greatest("availability_starts", F.lit(first)).alias("_from"),
            F.least("availability_ends", F.lit(last)).alias("_to"),
        )
        .where(F.col("_from") <= F.col("_to"))
        .join(sku_numbers(sku), "_article", "inner")
    )


def _period_weeks(
    listings: DataFrame, stores: DataFrame, sku: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """(site, model, week Monday) for every ISO week a listing period of an
    article of the model touches inside ``first..last``. Periods are matched to SKUs
    before they are expanded, so only matched periods are multiplied."""
    return _matched_periods(listings, stores, sku, first, last).select(
        "site_id",
        "mdl_num_model_r3",
        F.explode(F.sequence(week_monday("_from"), week_monday("_to"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )


def listing_weeks(
    listings: DataFrame,
    store_units: DataFrame,
    sku: DataFrame,
    scope: Scope,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Distinct (store, country, model, week) where the store lists any SKU of
    the model on at least one day of the week inside ``first_day..last_day``
    (default: scope start to ``as_of``)."""
    stores = open_stores(store_units, scope)
    weeks = _period_weeks(listings, stores, sku, first_day or scope.start, last_day or scope.as_of)
    return (
        weeks.join(stores, "site_id", "inner")
        .select("but_idr_business_unit", "site_id", "cnt_country_code", "mdl_num_model_r3", "week_start")
        .distinct()
    )


def store_coverage_weekly(
    listings: DataFrame,
    store_units: DataFrame,
    sku: DataFrame,
    scope: Scope,
    first_day: dt.date | None = None,
    ranges: ModelRanges = ModelRanges(),
) -> DataFrame:
    """Number of distinct open stores listing any SKU of a model per ISO week and
    store country. Sales play no part.

    Listing periods move to their model once. They become weeks only after those of
    one store and model have met, so no table of stores, models and weeks is shuffled."""
    stores = open_stores(store_units, scope)
    periods = _matched_periods(listings, stores, sku, first_day or scope.start, scope.as_of).join(stores, "site_id", "inner")
    listed = ranges.place(periods).groupBy(RANGE, "but_idr_business_unit", "site_id", "cnt_country_code", "mdl_num_model_r3").agg(
        F.collect_set(F.struct(week_monday("_from").alias("first"), week_monday("_to").alias("last"))).alias("_spans")
    )
    each = F.transform("_spans", lambda s: F.sequence(s["first"], s["last"], F.expr("INTERVAL 7 DAYS")))
    weeks = listed.select(RANGE, "cnt_country_code", "mdl_num_model_r3", F.explode(F.array_distinct(F.flatten(each))).alias("week_start"))
    return weeks.groupBy(RANGE, "week_start", "mdl_num_model_r3", "cnt_country_code").agg(
        F.count("*").alias("count_stores")
    ).select(
        iso_week_id("week_start").alias("week_id"), "mdl_num_model_r3", "cnt_country_code", "count_stores"
    )


def approx_store_coverage(listings: DataFrame, store_units: DataFrame, sku: DataFrame, scope: Scope) -> DataFrame:
    """Store coverage with a theta sketch instead of an exact distinct count.

    The exact count shuffles the distinct (store, model, week) set once more;
    the sketch merges map-side and holds at most some 16,384 stores per key, up
    to which the count is exact.
    """
    stores = open_stores(store_units, scope)
    weeks = _period_weeks(listings, stores, sku, scope.start, scope.as_of)
    return (
        weeks.join(stores, "site_id", "inner")
        .groupBy("week_start", "mdl_num_model_r3", "cnt_country_code")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("site_id", 14)).alias("stores_approx"))
        .select(iso_week_id("week_start").alias("week_id"), "mdl_num_model_r3", "cnt_country_code", "stores_approx")
    )
