"""The weekly refresh: every load of the dashboard, in dependency order.

::

    rates, countries ─► offline sales (till + in-store digital) ─┐
    listings, stores ─► store coverage ──────────────────────────┤
    sku, tree, reviews, CO2 ─────────────────────────────────────┴► enrichment ─┐
    material status ─► life stage spans ────────────────────────────────────────┤
    deliveries ─► online sales ─┐                                               │
    sessions, events ─► ingest ─► visits ─► funnel ─┴► digital performance ─────┴► dashboard

Each weekly table keeps closed weeks in history and rebuilds its open weeks;
``full_refresh=True`` rebuilds everything from the sources, ignoring marks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assortment.operators import availability, dimensions, marts, sales, web
from assortment.operators.model_ranges import ModelRanges, model_ranges
from assortment.plans.incremental import (
    WeeklyTable,
    append_new_batches,
    append_new_days,
    load_weekly,
    rebuild_table,
    since_date,
)
from assortment.plans.side_by_side import side_by_side
from assortment.scope import Scope
from assortment.sources.lake import Lake


@dataclass
class Refresh:
    """One run of the loads against a lake root, writing under ``out``."""

    spark: SparkSession
    lake: Lake
    out: str
    scope: Scope = field(default_factory=Scope)
    full_refresh: bool = False

    def table(self, name: str) -> WeeklyTable:
        return WeeklyTable(self.out, name)

    @cached_property
    def _all_weeks(self) -> ModelRanges:
        return model_ranges(self.lake.sku_master, self.lake.sales_lines())

    def ranges(self, mark: str | None) -> ModelRanges:
        """Ranges of models that a load of all weeks works in. The few weeks after a ``mark`` need none."""
        return self._all_weeks if mark is None else ModelRanges()

    # -- dimensions -------------------------------------------------------
    def hierarchy(self) -> DataFrame:
        return dimensions.product_hierarchy(self.lake.sku_master)

    def reviews(self) -> DataFrame:
        return dimensions.review_summary(self.lake.reviews, self.scope)

    def co2(self) -> DataFrame:
        return dimensions.co2_weekly_impact(self.lake.product_impact)

    def lifestage_weeks(self) -> DataFrame:
        """Life stage 1 spans, rebuilt as a table on every run."""
        intervals = dimensions.lifestage_intervals(self.lake.material_status, self.lake.countries, self.scope)
        return rebuild_table(
            dimensions.lifestage_weeks(intervals, self.scope), f"{self.out}/lifestage_weeks", ("mdl_num_model_r3",)
        )

    # -- weekly facts -----------------------------------------------------
    def offline_sales(self) -> DataFrame:
        lk = self.lake

        def build(mark):
            return sales.offline_sales_weekly(
                lk.till_lines, lk.delivery_lines, lk.sku_master, lk.countries, lk.fx_rates, lk.store_units,
                self.scope, since_date(mark), self.ranges(mark),
            )

        return load_weekly(self.spark, self.table("offline_sales"), build, self.scope, self.full_refresh,
                           ("mdl_num_model_r3",), self.ranges)

    def online_sales(self) -> DataFrame:
        lk = self.lake

        def build(mark):
            return sales.online_sales_weekly(
                lk.delivery_lines, lk.sku_master, lk.countries, lk.fx_rates, lk.store_units, self.scope,
                since_date(mark),
            )

        return load_weekly(self.spark, self.table("online_sales"), build, self.scope, self.full_refresh,
                           ("mdl_num_model_r3",))

    def store_coverage(self) -> DataFrame:
        lk = self.lake

        def build(mark):
            return availability.store_coverage_weekly(
                lk.store_listings, lk.store_units, lk.sku_master, self.scope, since_date(mark), self.ranges(mark)
            )

        return load_weekly(self.spark, self.table("store_coverage"), build, self.scope, self.full_refresh,
                           ("mdl_num_model_r3",), self.ranges)

    # -- web ----------------------------------------------------------------
    def ga_sessions(self) -> DataFrame:
        return append_new_days(
            self.spark, f"{self.out}/ga_sessions",
            lambda mark: web.flatten_sessions(self.lake.web_sessions, self.scope, mark),
            self.scope, self.full_refresh,
        )

    def web_events(self) -> DataFrame:
        return append_new_days(
            self.spark, f"{self.out}/web_events",
            lambda mark: web.normalize_events(self.lake.web_events, self.scope, mark),
            self.scope, self.full_refresh,
        )

    def visits(self, sessions: DataFrame, events: DataFrame) -> DataFrame:
        def build(mark: dt.datetime | None) -> DataFrame:
            feeds = sessions.unionByName(events)
            if mark is not None:
                feeds = feeds.where(F.col("_processing_time") > F.lit(mark))
            return web.consolidate_visits(feeds.drop("_processing_time"), self.scope)

        return append_new_batches(self.spark, f"{self.out}/visits", build, self.scope, self.full_refresh, ("week_id",))

    def funnel(self, visits: DataFrame) -> DataFrame:
        def build(mark):
            rows = visits if mark is None else visits.where(F.col("week_id") > mark)
            return web.weekly_funnel(rows.drop("_processing_time"))

        return load_weekly(self.spark, self.table("web_funnel"), build, self.scope, self.full_refresh, ("productSKU",))

    # -- marts ----------------------------------------------------------------
    def digital(self, online: DataFrame, funnel: DataFrame) -> DataFrame:
        def build(mark):
            o = online if mark is None else online.where(F.col("week_id") > mark)
            f = funnel if mark is None else funnel.where(F.col("week_id") > mark)
            return marts.digital_performance(o, f)

        return load_weekly(self.spark, self.table("digital_performance"), build, self.scope, self.full_refresh,
                           ("productSKU",))

    def enrichment(self, offline: DataFrame, stores: DataFrame) -> DataFrame:
        def build(mark):
            o = offline if mark is None else offline.where(F.col("week_id") > mark)
            s = stores if mark is None else stores.where(F.col("week_id") > mark)
            rows = marts.enrich_offline_sales(o, self.hierarchy(), self.reviews(), s, self.co2(), self.ranges(mark))
            return rows.withColumn("_processing_time", F.lit(self.scope.run_ts).cast("timestamp"))

        return load_weekly(self.spark, self.table("offline_enrichment"), build, self.scope, self.full_refresh,
                           ("mdl_num_model_r3",), self.ranges)

    def dashboard(self, enriched: DataFrame, lifestage: DataFrame, digital: DataFrame) -> DataFrame:
        def build(mark):
            e = enriched if mark is None else enriched.where(F.col("week_id") > mark)
            d = digital if mark is None else digital.where(F.col("week_id") > mark)
            return marts.dashboard_dataset(e, lifestage, d, self.scope.run_ts, self.ranges(mark))

        return load_weekly(self.spark, self.table("dashboard"), build, self.scope, self.full_refresh,
                           ("mdl_num_model_r3", "cnt_country_code"), self.ranges)

    # -- the whole run ----------------------------------------------------------
    def web_funnel(self) -> DataFrame:
        return self.funnel(self.visits(*side_by_side(self.ga_sessions, self.web_events)))

    def digital_performance(self) -> DataFrame:
        return self.digital(*side_by_side(self.online_sales, self.web_funnel))

    def offline_enrichment(self) -> DataFrame:
        return self.enrichment(*side_by_side(self.offline_sales, self.store_coverage))

    def run(self) -> DataFrame:
        """Every load, each once those that it reads are done; returns the dashboard (history plus current)."""
        return self.dashboard(*side_by_side(self.offline_enrichment, self.lifestage_weeks, self.digital_performance))


def run_weekly_refresh(spark: SparkSession, lake_root: str, out: str, scope: Scope | None = None) -> DataFrame:
    """The scheduled weekly run: closed weeks appended, open weeks rebuilt."""
    return Refresh(spark, Lake(spark, lake_root), out, scope or Scope()).run()


def run_full_refresh(spark: SparkSession, lake_root: str, out: str, scope: Scope | None = None) -> DataFrame:
    """Manual rebuild of every table from the sources, ignoring stored marks."""
    return Refresh(spark, Lake(spark, lake_root), out, scope or Scope(), full_refresh=True).run()


__all__ = ["Refresh", "run_full_refresh", "run_weekly_refresh"]
