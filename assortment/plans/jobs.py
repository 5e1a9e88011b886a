"""Published jobs: one function per result, each taking ``(spark, root)``
where ``root`` is the lake folder holding the source tables.

Jobs that materialise tables (the weekly loads, the refreshes, quarantine,
compaction, statistics) write under a fresh run folder inside the shared
storage root (``spark.checkpoint.dir``) and return what they wrote, read back.
Loads and streams take ``out``, a folder of their own that they continue: a
later call with the same folder loads only what is new since the last one.
``scope`` is for a run today unless given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assortment.operators import (
    availability,
    currency,
    dimensions,
    identity,
    marts,
    quality,
    range_reports,
    reconciliation,
    reports,
    review_terms,
    sales,
    scoring,
    web,
)
from assortment.operators.model_ranges import line_parts, model_ranges
from assortment.plans import upkeep
from assortment.plans.incremental import rebuild_table
from assortment.plans.refresh import Refresh
from assortment.plans.side_by_side import side_by_side
from assortment.scope import Scope, current_scope, iso_week_text
from assortment.sources.lake import Lake
from assortment.sources.storage import new_run_folder

LATE_LINES_MARK = dt.datetime(2024, 5, 31, tzinfo=dt.timezone.utc)


def _lake(spark: SparkSession, root: str) -> Lake:
    return Lake(spark, root)


def dated(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job without a scope run for today (:func:`current_scope`)."""

    @wraps(job)
    def run(spark: SparkSession, root: str, scope: Scope | None = None, *args, **options) -> DataFrame:
        return job(spark, root, scope or current_scope(), *args, **options)

    return run


def _refresh(spark: SparkSession, root: str, label: str, scope: Scope, out: str | None = None, full: bool = False) -> Refresh:
    if out is not None and scope == current_scope():  # runs of a named day that follow each other need stamps that grow
        scope = replace(scope, run_ts=dt.datetime.now(dt.timezone.utc))
    return Refresh(spark, _lake(spark, root), out or new_run_folder(spark, label), scope, full)


def _cols(df: DataFrame, columns) -> DataFrame:
    return df.select(*columns)


# -- dimensions ---------------------------------------------------------------


def euro_rates(spark: SparkSession, root: str) -> DataFrame:
    """Month-close rates to euro per currency and validity period, with the currency id."""
    lk = _lake(spark, root)
    return dimensions.euro_rates(lk.fx_rates, lk.countries)


def sku_label_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the smallest brand type, brand, model label and nature label of its usable SKU rows."""
    return dimensions.sku_label_fallback(_lake(spark, root).sku_master)


def product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Distinct supply-tree rows per model with label fallbacks."""
    return dimensions.product_hierarchy(_lake(spark, root).sku_master)


def co2_weekly_impact(spark: SparkSession, root: str) -> DataFrame:
    """CO2 per model and week from the latest French assessment month."""
    return dimensions.co2_weekly_impact(_lake(spark, root).product_impact)


@dated
def review_summary(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Review count and mean note per model code and country over the year to the run date."""
    return dimensions.review_summary(_lake(spark, root).reviews, scope)


@dated
def lifestage_intervals(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Life stage 1 intervals per model and sales organisation, with ISO week bounds."""
    lk = _lake(spark, root)
    return dimensions.lifestage_intervals(lk.material_status, lk.countries, scope)


@dated
def lifestage_interval_merge(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Maximal continuous life stage 1 periods per model and sales organisation."""
    return identity.lifestage_interval_merge(lifestage_intervals(spark, root, scope))


def sku_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """One identity per group of SKU surrogates sharing a business SKU number."""
    return identity.sku_identity_resolution(_lake(spark, root).sku_master)


# -- sales --------------------------------------------------------------------


@dated
def currency_conversion_lines(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Each distinct till line's price, turnover and margin in euros."""
    lk = _lake(spark, root)
    return currency.currency_conversion_lines(lk.till_lines, lk.countries, lk.fx_rates, scope.as_of)


def _sold_lines(spark: SparkSession, root: str, scope: Scope, *keep: str) -> DataFrame:
    """Distinct physical till sale lines in euros, with the columns in ``keep``."""
    lk = _lake(spark, root)
    lines = lk.till_lines.where(F.col("the_to_type") == sales.OFFLINE)
    return currency.currency_conversion_lines(lines, lk.countries, lk.fx_rates, scope.as_of, keep)


@dated
def fx_rate_conflicts(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Runs of days on which a currency has several month-close euro rates."""
    return currency.fx_rate_conflicts(_lake(spark, root).fx_rates, scope.start, scope.as_of)


@dated
def till_sales_weekly(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Weekly till sales per country, currency and model, in euros."""
    lk = _lake(spark, root)
    return sales.till_sales_weekly(lk.till_lines, lk.sku_master, lk.countries, lk.fx_rates, scope)


@dated
def instore_digital_sales_weekly(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Weekly in-store digital delivery sales per country, currency and model, in euros."""
    lk = _lake(spark, root)
    return sales.instore_digital_sales_weekly(
        lk.delivery_lines, lk.sku_master, lk.countries, lk.fx_rates, lk.store_units, scope
    )


@dated
def offline_sales_weekly_load(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Physical weekly sales, loaded as history plus current tables."""
    return _cols(_refresh(spark, root, "offline_sales", scope, out).offline_sales(), sales.OFFLINE_SALES_COLUMNS)


@dated
def online_sales_weekly_load(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Online weekly sales, loaded as history plus current tables."""
    return _cols(_refresh(spark, root, "online_sales", scope, out).online_sales(), sales.ONLINE_SALES_COLUMNS)


@dated
def weekly_rate_restatement(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Stored euro turnover of closed weeks against a full refresh at the run date's rates."""
    lk = _lake(spark, root)
    local = sales.local_turnover_weekly(lk.till_lines, lk.delivery_lines, lk.sku_master, lk.countries, lk.store_units, scope)
    return currency.restated_turnover(local, lk.fx_rates, scope)


# -- availability ---------------------------------------------------------------


def availability_periods(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing availability period, ends as UTC dates."""
    return availability.availability_periods(_lake(spark, root).store_listings)


@dated
def store_coverage_weekly_load(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Weekly store coverage, loaded as history plus current tables."""
    out = _refresh(spark, root, "store_coverage", scope, out).store_coverage()
    return _cols(out, ("week_id", "mdl_num_model_r3", "cnt_country_code", "count_stores"))


@dated
def approx_store_coverage(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Store coverage per model, country and week with a distinct-count sketch."""
    lk = _lake(spark, root)
    return availability.approx_store_coverage(lk.store_listings, lk.store_units, lk.sku_master, scope)


# -- web --------------------------------------------------------------------------


@dated
def ga_sessions_ingest(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """First load of the day-marked session table."""
    return _cols(_refresh(spark, root, "ga_sessions", scope, out).ga_sessions(), web.FEED_COLUMNS)


@dated
def web_events_ingest(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """First load of the day-marked event table."""
    return _cols(_refresh(spark, root, "web_events", scope, out).web_events(), web.FEED_COLUMNS)


@dated
def visit_consolidation_ingest(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Both web feeds merged per product, visit, transaction, country and day, with flags."""
    run = _refresh(spark, root, "visits", scope, out)
    return _cols(run.visits(run.ga_sessions(), run.web_events()), web.VISIT_COLUMNS)


@dated
def web_funnel_weekly_load(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Weekly views and purchases per model and country, loaded as history plus current."""
    return _cols(_refresh(spark, root, "web_funnel", scope, out).web_funnel(), web.FUNNEL_COLUMNS)


@dated
def approx_weekly_unique_visitors(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Approximate distinct product-page visitors per model and week over both feeds."""
    lk = _lake(spark, root)
    return web.approx_weekly_unique_visitors(lk.web_sessions, lk.web_events, scope)


def web_events_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Product events that landed after their event day, per event day."""
    return reports.web_events_late_rows(_lake(spark, root).web_events)


# -- marts and refreshes ------------------------------------------------------------


@dated
def digital_performance_load(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Weekly online sales with the web funnel of the same key, loaded as history plus current."""
    return _cols(_refresh(spark, root, "digital", scope, out).digital_performance(), marts.DIGITAL_COLUMNS)


@dated
def lifestage_weeks_load(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Life stage 1 span of weeks per model, rebuilt as a table."""
    return _refresh(spark, root, "lifestage_weeks", scope, out).lifestage_weeks()


@dated
def offline_enrichment_load(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Weekly physical sales with hierarchy, reviews, store count and CO2, loaded as history plus current."""
    return _cols(_refresh(spark, root, "enrichment", scope, out).offline_enrichment(), marts.ENRICHED_COLUMNS)


@dated
def dashboard_weekly_refresh(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """The scheduled run: every load in order, up to the dashboard table."""
    return _cols(_refresh(spark, root, "weekly", scope, out).run(), marts.DASHBOARD_COLUMNS)


@dated
def dashboard_full_refresh(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Rebuild of every table from the sources, ignoring stored marks."""
    return _cols(_refresh(spark, root, "full", scope, out, full=True).run(), marts.DASHBOARD_COLUMNS)


@dated
def incremental_vs_full_dashboard(spark: SparkSession, root: str, scope: Scope, runs: int = 6) -> DataFrame:
    """Per week, how the dashboard that ``runs`` successive weekly runs leave differs from a full refresh."""
    out = new_run_folder(spark, "compared")
    days = [scope.as_of - dt.timedelta(days=7 * n) for n in reversed(range(runs))]

    def stepped() -> DataFrame:
        return [Refresh(spark, _lake(spark, root), f"{out}/weekly", scope.with_as_of(day)).run() for day in days][-1]

    full = Refresh(spark, _lake(spark, root), f"{out}/full", scope, full_refresh=True)
    return range_reports.dashboard_differences(*side_by_side(stepped, full.run))


@dated
def dashboard_quality_tests(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Build the dashboard, then report every row failing one of its data tests."""
    return quality.dashboard_test_failures(dashboard_weekly_refresh(spark, root, scope))


# -- KPIs and scores ---------------------------------------------------------------------


class _Kpis:
    """The weekly tables the KPIs read, built once per job."""

    def __init__(self, spark: SparkSession, root: str, scope: Scope):
        lk = _lake(spark, root)
        self.lake, self.scope = lk, scope
        self.offline = sales.offline_sales_weekly(
            lk.till_lines, lk.delivery_lines, lk.sku_master, lk.countries, lk.fx_rates, lk.store_units, scope
        )
        self.stores = availability.store_coverage_weekly(lk.store_listings, lk.store_units, lk.sku_master, scope)
        intervals = dimensions.lifestage_intervals(lk.material_status, lk.countries, scope)
        self.lifestage = dimensions.lifestage_weeks(intervals, scope)

    def online(self) -> DataFrame:
        lk = self.lake
        return sales.online_sales_weekly(lk.delivery_lines, lk.sku_master, lk.countries, lk.fx_rates, lk.store_units, self.scope)

    def funnel(self) -> DataFrame:
        lk = self.lake
        return web.weekly_funnel(web.consolidate_visits(web.both_feeds(lk.web_sessions, lk.web_events, self.scope), self.scope))

    def co2(self) -> DataFrame:
        return dimensions.co2_weekly_impact(self.lake.product_impact)

    def measures(self) -> DataFrame:
        return scoring.weekly_sales_measures(self.offline, self.stores, self.lifestage, self.online(), self.co2())

    def reviews(self) -> DataFrame:
        return dimensions.review_summary(self.lake.reviews, self.scope)


@dated
def kpi_exit_rate(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per model, physical units sold per store-week in its life stage 1 span."""
    k = _Kpis(spark, root, scope)
    return scoring.kpi_exit_rate(k.offline, k.stores, k.lifestage)


@dated
def kpi_turnover_per_store(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per model, euro physical turnover per store-week in its life stage 1 span."""
    k = _Kpis(spark, root, scope)
    return scoring.kpi_turnover_per_store(k.offline, k.stores, k.lifestage)


@dated
def kpi_rating(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per model, the rating averaged across countries weighted by review counts."""
    return scoring.kpi_rating(review_summary(spark, root, scope))


@dated
def kpi_sustainability(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per model, digital plus physical euro margin per kilogram of CO2 of the units sold."""
    k = _Kpis(spark, root, scope)
    return scoring.kpi_sustainability(k.offline, k.online(), k.co2())


@dated
def kpi_conversion(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per model, web purchases over product page views."""
    lk = _lake(spark, root)
    visits = web.consolidate_visits(web.both_feeds(lk.web_sessions, lk.web_events, scope), scope)
    return scoring.kpi_conversion(web.weekly_funnel(visits))


@dated
def model_kpis(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """The five KPIs per model, written once to a table (ranking reads it per KPI)."""
    k = _Kpis(spark, root, scope)
    sales_kpis = scoring.sales_kpis(k.measures())
    table = scoring.kpi_table(sales_kpis, scoring.kpi_rating(k.reviews()), scoring.kpi_conversion(k.funnel()))
    return rebuild_table(table, f"{new_run_folder(spark, 'kpis')}/model_kpis", ("mdl_num_model_r3",))


@dated
def kpi_percentile_scores(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per model, each KPI as a 0-10 percentile score."""
    return scoring.scores_from_kpis(model_kpis(spark, root, scope))


@dated
def product_global_score(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per model, the economic, client, sustainability and digital parts and the weighted global score."""
    return scoring.global_score(kpi_percentile_scores(spark, root, scope))


@dated
def country_exit_rate_scores(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Exit rate per model and country, scored among the models of the country."""
    k = _Kpis(spark, root, scope)
    return scoring.country_exit_rate_scores(k.offline, k.stores, k.lifestage)


@dated
def department_product_scores(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Every model scored 0-10 and ranked among the models of its department."""
    return scoring.department_scores(model_kpis(spark, root, scope), product_hierarchy(spark, root))


@dated
def half_year_product_scores(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Every model scored anew for each half-year, beside its previous global score."""
    k = _Kpis(spark, root, scope)
    folder, halves = new_run_folder(spark, "half_years"), scoring.half_years(scope)
    measures = rebuild_table(k.measures(), f"{folder}/weekly_sales", ("mdl_num_model_r3", "week_id"))
    traffic = rebuild_table(k.funnel(), f"{folder}/weekly_traffic", ("productSKU", "week_id"))
    ratings = reduce(DataFrame.unionByName, [
        scoring.kpi_rating(dimensions.review_summary(k.lake.reviews, scope.with_as_of(day))).withColumn("half_year", F.lit(name)) for name, day in halves.items()
    ])
    kpis = rebuild_table(scoring.half_year_kpis(measures, traffic, ratings, list(halves)), f"{folder}/kpis")
    return scoring.half_year_scores(kpis)


def store_selection_sums(dashboard: DataFrame, tables: str) -> None:
    """Store in ``tables`` what the scores of any selection need: sums per model,
    country and week, and the product tree. Do it once after each weekly run."""
    rebuild_table(scoring.weekly_kpi_sums(dashboard), f"{tables}/selection_sums", ("mdl_num_model_r3", "week_id"))
    tree = dashboard.select(F.col("mdl_num_model_r3").cast("bigint"), *marts.TREE_COLUMNS).distinct()
    rebuild_table(tree, f"{tables}/selection_tree", ("mdl_num_model_r3",))


def score_selection(
    spark: SparkSession,
    tables: str,
    countries: list[str] | None = None,
    first_week: str | None = None,
    last_week: str | None = None,
    models: list[int] | None = None,
    hierarchy: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Score the models of a selection 0-10 among each other, from the sums that
    :func:`store_selection_sums` has stored. ``hierarchy`` maps product-tree
    columns to the labels to keep."""
    sums = scoring.select_products(spark.read.parquet(f"{tables}/selection_sums"), countries, first_week, last_week, models)
    if hierarchy:
        tree = scoring.select_products(spark.read.parquet(f"{tables}/selection_tree"), hierarchy=hierarchy)
        sums = sums.join(tree, "mdl_num_model_r3", "left_semi")
    kpis = rebuild_table(scoring.kpis_from_sums(sums), f"{new_run_folder(spark, 'selection')}/kpis")
    return scoring.score_dashboard_kpis(kpis)


@dated
def product_scoring_run(spark: SparkSession, root: str, scope: Scope, out: str | None = None, **selection) -> DataFrame:
    """Bring the dashboard table up to date, then score the user's selection from
    it (:func:`score_selection` has the ways to select; by default all models)."""
    out = out or new_run_folder(spark, "scoring")
    store_selection_sums(dashboard_weekly_refresh(spark, root, scope, out), out)
    return score_selection(spark, out, **selection)


@dated
def product_segment_clustering(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Models grouped into keep, improve, rethink and remove segments by their scores."""
    return scoring.product_segments(product_global_score(spark, root, scope))


# -- checks --------------------------------------------------------------------------------


def sku_model_key_check(spark: SparkSession, root: str) -> DataFrame:
    """SKU rows whose model key is missing, negative or longer than ten digits."""
    return quality.sku_model_key_check(_lake(spark, root).sku_master)


def review_note_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose note lies outside 0 to 5."""
    return quality.review_note_range_check(_lake(spark, root).reviews)


def country_code_length_check(spark: SparkSession, root: str) -> DataFrame:
    """Country codes that are not two characters, per table, with row counts."""
    lk = _lake(spark, root)
    return quality.country_code_length_check(
        {
            "store_units": (lk.store_units, "cnt_country_code"),
            "reviews": (lk.reviews, "country_reference"),
            "web_sessions": (lk.web_sessions, "partition_0"),
            "web_events": (lk.web_events, "partition_0"),
        }
    )


def impact_flag_check(spark: SparkSession, root: str) -> DataFrame:
    """CO2 eco flags other than 0 and 1, with row counts."""
    return quality.impact_flag_check(_lake(spark, root).product_impact)


def orphan_sku_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose SKU is missing from the SKU master, per table and month."""
    lk = _lake(spark, root)
    return reports.orphan_sku_lines(lk.till_lines, lk.delivery_lines, lk.sku_master)


def model_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Review product codes that differ as text but read as the same model number."""
    return reports.model_code_collisions(_lake(spark, root).reviews)


def repeated_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales line ids delivered more than once, per table and sale month."""
    lk = _lake(spark, root)
    return reports.repeated_lines_report(lk.till_lines, lk.delivery_lines)


# -- upkeep ---------------------------------------------------------------------------------


@dated
def till_lines_validated_read(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Till lines checked against their schema and rules; clean and quarantined rows are written."""
    lk = _lake(spark, root)
    out = new_run_folder(spark, "validated")
    return upkeep.split_till_lines(spark, f"{root}/till_lines.parquet", lk.countries, lk.sku_master, out, scope)


def late_lines_catchup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weeks touched by till lines landed after the stored mark; the mark moves after the write."""
    out = out or new_run_folder(spark, "late_lines")
    return upkeep.catch_up_late_lines(spark, _lake(spark, root).till_lines, out, LATE_LINES_MARK)


def till_lines_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Till lines rewritten clustered on model and sale week; rows unchanged."""
    lk = _lake(spark, root)
    return upkeep.compact_till_lines(lk.till_lines, lk.sku_master, f"{new_run_folder(spark, 'compaction')}/till_lines")


def till_lines_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-column statistics of till lines, stored beside the table."""
    target = f"{new_run_folder(spark, 'profile')}/till_lines_stats"
    return upkeep.store_column_profile(_lake(spark, root).till_lines, target)


# -- reports ------------------------------------------------------------------------------------


def _offline(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    lk = _lake(spark, root)
    return sales.offline_sales_weekly(
        lk.till_lines, lk.delivery_lines, lk.sku_master, lk.countries, lk.fx_rates, lk.store_units, scope
    )


@dated
def category_sales_rollup(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Monthly euro physical turnover and units per universe, department and country."""
    return reports.category_sales_rollup(_offline(spark, root, scope), _lake(spark, root).sku_master)


@dated
def top_models_by_country(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """The ten models with the highest euro physical turnover per country over 52 weeks."""
    return reports.top_models_by_country(_offline(spark, root, scope), scope)


@dated
def eco_turnover_share(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Share of euro physical turnover made by eco-designed models per country and year."""
    return reports.eco_turnover_share(_offline(spark, root, scope), co2_weekly_impact(spark, root))


@dated
def channel_mix_weekly(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Units per sales channel, country and week, with each channel's share."""
    lk = _lake(spark, root)
    return reports.channel_mix_weekly(lk.till_lines, lk.delivery_lines, lk.countries, scope)


@dated
def listed_not_sold(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Store, model and week listed without a till sale of the model."""
    lk = _lake(spark, root)
    return reports.listed_not_sold(lk.store_listings, lk.store_units, lk.sku_master, lk.till_lines, scope)


@dated
def sold_without_listing(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Till sales on days the store listed no SKU of the model, per store and model."""
    lk = _lake(spark, root)
    return reports.sold_without_listing(lk.till_lines, lk.store_units, lk.sku_master, lk.store_listings, scope)


@dated
def price_dispersion_by_model(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Spread of euro unit prices per model and country across till sale lines."""
    lk = _lake(spark, root)
    sold = _sold_lines(spark, root, scope, "sku_idr_sku", "cnt_idr_country", "f_qty_item")
    return reports.price_dispersion_by_model(sold, lk.sku_master, lk.countries, scope)


@dated
def approx_unit_price_quantiles(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Approximate median and 90th percentile euro unit price per model."""
    sold = _sold_lines(spark, root, scope, "sku_idr_sku")
    return reports.approx_unit_price_quantiles(sold, _lake(spark, root).sku_master)


@dated
def range_reduction_progress(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Models and super-models that stores list per country and year, compared with the first year."""
    lk = _lake(spark, root)
    coverage = availability.store_coverage_weekly(lk.store_listings, lk.store_units, lk.sku_master, scope)
    return reports.range_reduction_progress(coverage, lk.sku_master, scope)


@dated
def range_tail_models(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Per country, the least-selling models that together make only 3% of a year's turnover."""
    k = _Kpis(spark, root, scope)
    turnover = range_reports.yearly_model_turnover(k.offline, k.online(), scope)
    return range_reports.range_tail_models(rebuild_table(turnover, f"{new_run_folder(spark, 'range_tail')}/turnover"))


@dated
def store_listing_opportunities(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """For each open store, the ten best active models of its country that it does not list."""
    k = _Kpis(spark, root, scope)
    folder = new_run_folder(spark, "opportunities")
    scores = rebuild_table(scoring.country_exit_rate_scores(k.offline, k.stores, k.lifestage), f"{folder}/country_scores")
    return range_reports.store_listing_opportunities(scores, k.lifestage, k.lake.store_listings, k.lake.store_units, k.lake.sku_master, scope)


@dated
def late_sales_missed_by_history(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Till sales per closed week and country that landed after the week was frozen."""
    lk = _lake(spark, root)
    return range_reports.late_sales_missed_by_history(lk.till_lines, lk.sku_master, lk.countries, lk.fx_rates, scope)


@dated
def store_department_performance(spark: SparkSession, root: str, scope: Scope, weeks: int = 52) -> DataFrame:
    """Each store's turnover per department against its country's stores with the same models, over the last weeks."""
    lk = _lake(spark, root)
    first = scope.as_of - dt.timedelta(days=scope.as_of.weekday() + 7 * (weeks - 1))
    listed = availability.listing_weeks(lk.store_listings, lk.store_units, lk.sku_master, scope, first)
    sold = _sold_lines(spark, root, scope, "but_idr_business_unit", "sku_idr_sku", "the_date_transaction")
    return range_reports.store_department_performance(listed, sold.where(sales.day_range_filter("the_date_transaction", first, scope.as_of)), lk.sku_master)


@dated
def model_renewal_comparison(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Each new model against the one it follows in its super-model, over the first 26 weeks of each."""
    k = _Kpis(spark, root, scope)
    return range_reports.model_renewal_comparison(range_reports.model_renewals(k.lake.sku_master, k.lifestage, scope), k.offline, k.online())


@dated
def bought_instead(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """For each model that web visits look at but do not buy, the models that they buy."""
    lk = _lake(spark, root)
    visits = web.visit_models(web.both_feeds(lk.web_sessions, lk.web_events, scope))
    return web.bought_instead(rebuild_table(visits, f"{new_run_folder(spark, 'bought_instead')}/visits"))


@dated
def dashboard_sales_reconciliation(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Every sales line counted once: shown in the dashboard, or by the first reason why not."""
    lk = _lake(spark, root)
    lifestage = dimensions.lifestage_weeks(lifestage_intervals(spark, root, scope), scope)
    lines = lk.sales_lines()
    return reconciliation.dashboard_sales_reconciliation(
        lk.till_lines, lk.delivery_lines, lk.sku_master, lk.countries, lk.fx_rates, lk.store_units, lifestage, scope,
        model_ranges(lk.sku_master, lines), line_parts(lines),
    )


def low_note_review_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per department and word, how much more often reviews with low notes have the word."""
    lk = _lake(spark, root)
    return review_terms.low_note_review_terms(lk.reviews, lk.sku_master)


def review_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly published reviews, mean note and low-note share per country."""
    return reports.review_monthly_trend(_lake(spark, root).reviews)


@dated
def lifestage_active_models_weekly(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Models in life stage 1 per sales organisation and week."""
    return reports.lifestage_active_models_weekly(lifestage_intervals(spark, root, scope), last_week=iso_week_text(scope.as_of))


@dated
def store_weekly_turnover(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Euro turnover, units, lines and distinct models per store and week."""
    sold = _sold_lines(spark, root, scope, "but_idr_business_unit", "sku_idr_sku", "the_date_transaction", "f_qty_item")
    return reports.store_weekly_turnover(sold, _lake(spark, root).sku_master, scope)


def returns_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Units returned in store as a share of units sold in store, per model."""
    lk = _lake(spark, root)
    return reports.returns_rate_by_model(lk.till_lines, lk.sku_master)


@dated
def conversion_by_country_week(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    """Weekly web conversion per country across all models."""
    lk = _lake(spark, root)
    visits = web.consolidate_visits(web.both_feeds(lk.web_sessions, lk.web_events, scope), scope)
    return reports.conversion_by_country_week(web.weekly_funnel(visits))



# -- streams ------------------------------------------------------------------------------------


def web_events_stream_funnel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily product views, purchases and visits kept current from the event stream."""
    from assortment.streaming import feeds

    return feeds.stream_web_funnel(spark, f"{root}/web_events.parquet", out or new_run_folder(spark, "stream_funnel"))


@dated
def ga_sessions_stream_flatten(spark: SparkSession, root: str, scope: Scope, out: str | None = None) -> DataFrame:
    """Sessions flattened to product view and purchase rows as they land."""
    from assortment.streaming import feeds

    return feeds.stream_flatten_sessions(spark, f"{root}/web_sessions.parquet", out or new_run_folder(spark, "stream_sessions"), scope)


def till_lines_stream_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily turnover and units per store kept current as till lines land."""
    from assortment.streaming import feeds

    return feeds.stream_till_daily_sales(spark, f"{root}/till_lines.parquet", out or new_run_folder(spark, "stream_till"))


def session_landing_delay_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Session landing delays per landing day and country, from the session stream."""
    from assortment.streaming import feeds

    return feeds.stream_landing_delays(spark, f"{root}/web_sessions.parquet", out or new_run_folder(spark, "stream_delay"))
