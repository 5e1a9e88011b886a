"""Reports built on the weekly tables and the raw facts: category roll-ups,
rankings, channel mix, assortment gaps, prices, reviews, returns and traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assortment.functions import iso_week_id, month_text, ratio, utc_date, week_monday
from assortment.operators.availability import listing_weeks, sku_numbers
from assortment.operators.sales import OFFLINE, day_range_filter
from assortment.scope import Scope

UNKNOWN = "UNKNOWN"


def model_category(sku: DataFrame) -> DataFrame:
    """Universe and department of each model from its supply-tree SKU rows; the
    smallest (universe, department) pair when they disagree, a missing label
    sorting after every present one."""
    u, d = F.col("unv_label"), F.col("dpt_label")
    pair = F.min(F.struct(u.isNull().alias("_u_missing"), u, d.isNull().alias("_d_missing"), d))
    return (
        sku.where(F.col("org_fa") == 1)
        .groupBy("mdl_num_model_r3")
        .agg(pair.alias("_pair"))
        .select("mdl_num_model_r3", F.col("_pair.unv_label").alias("unv_label"), F.col("_pair.dpt_label").alias("dpt_label"))
    )


def with_category(rows: DataFrame, sku: DataFrame) -> DataFrame:
    """``rows`` with the universe and department of their model. A model outside the
    supply tree gets ``UNKNOWN``; labels that the tree lacks stay NULL."""
    known = model_category(sku).withColumn("_in_tree", F.lit(True))
    labels = {c: F.when(F.col("_in_tree"), F.col(c)).otherwise(F.lit(UNKNOWN)) for c in ("unv_label", "dpt_label")}
    return rows.join(known, "mdl_num_model_r3", "left").withColumns(labels).drop("_in_tree")


def category_sales_rollup(offline: DataFrame, sku: DataFrame) -> DataFrame:
    """Monthly euro physical turnover and units per universe, department and country."""
    rows = with_category(offline, sku).withColumn("month", month_text("day_week_start"))
    return rows.groupBy("month", "cnt_country_code", "unv_label", "dpt_label").agg(
        F.sum("ca_offline").cast("decimal(38,6)").alias("turnover_eur"),
        F.sum("qty_item_offline").cast("bigint").alias("units"),
        F.count_distinct("mdl_num_model_r3").alias("models"),
    )


def top_models_by_country(offline: DataFrame, scope: Scope, n: int = 10, weeks: int = 52) -> DataFrame:
    """The ``n`` models with the highest euro physical turnover per country over
    the ``weeks`` ISO weeks ending with the week of ``as_of``."""
    last_monday = scope.as_of - dt.timedelta(days=scope.as_of.weekday())
    first_monday = last_monday - dt.timedelta(days=7 * (weeks - 1))
    per_model = (
        offline.where(F.col("day_week_start").between(F.lit(first_monday), F.lit(last_monday)))
        .groupBy("cnt_country_code", "mdl_num_model_r3")
        .agg(F.sum("ca_offline").cast("decimal(38,6)").alias("turnover_eur"))
    )
    return top_n_per_group(per_model, ("cnt_country_code",), [F.desc("turnover_eur"), F.asc("mdl_num_model_r3")], n).select(
        "cnt_country_code", F.col("rank").cast("int").alias("rank"), "mdl_num_model_r3", "turnover_eur"
    )


def top_n_per_group(df: DataFrame, by: tuple[str, ...], order: list, n: int, spread: int = 64) -> DataFrame:
    """The first ``n`` rows of each group under a total ``order``, with ``rank``.

    Two rounds, so no task sorts a whole group: each group is first split into
    ``spread`` hash slices and each slice keeps its own first ``n``; the
    group's first ``n`` are among those, and the second round ranks at most
    ``spread x n`` rows per group.
    """
    in_slice = Window.partitionBy(*by, "_slice").orderBy(*order)
    candidates = (
        df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % spread)
        .withColumn("_r", F.row_number().over(in_slice))
        .where(F.col("_r") <= n)
        .drop("_slice", "_r")
    )
    final = Window.partitionBy(*by).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= n)


def eco_turnover_share(offline: DataFrame, co2: DataFrame) -> DataFrame:
    """Share of euro physical turnover made by eco-designed models per country and year."""
    eco = co2.where(F.col("mdl_num_model_r3").isNotNull()).groupBy("mdl_num_model_r3", "week_id").agg(
        F.max(F.when(F.col("is_eco") == 1, 1).otherwise(0)).alias("_eco")
    )
    rows = offline.join(eco, ["mdl_num_model_r3", "week_id"], "left")
    zero = F.lit(0).cast("decimal(38,6)")
    agg = rows.groupBy("cnt_country_code", F.substring("week_id", 1, 4).alias("year")).agg(
        F.sum("ca_offline").cast("decimal(38,6)").alias("turnover_eur"),
        F.coalesce(F.sum(F.when(F.col("_eco") == 1, F.col("ca_offline"))), zero).cast("decimal(38,6)").alias("eco_turnover_eur"),
        F.coalesce(F.sum(F.when(F.col("_eco").isNull(), F.col("ca_offline"))), zero).cast("decimal(38,6)").alias(
            "unknown_turnover_eur"
        ),
    )
    return agg.withColumn(
        "eco_share", ratio("eco_turnover_eur", F.col("turnover_eur") - F.col("unknown_turnover_eur"))
    )


TILL_CHANNEL = "Till"


def channel_mix_weekly(till_lines: DataFrame, delivery_lines: DataFrame, countries: DataFrame, scope: Scope) -> DataFrame:
    """Units per sales channel, country and ISO week, and each channel's share."""
    first, last = dt.date(2022, 1, 3), scope.as_of
    ctry = countries.select("cnt_idr_country", "cnt_country_code")
    till = (
        till_lines.where((F.col("the_to_type") == OFFLINE) & day_range_filter("the_date_transaction", first, last))
        .select(
            F.lit("T").alias("_src"),
            F.col("tdt_num_line").alias("_line"),
            "cnt_idr_country",
            "the_date_transaction",
            F.lit(TILL_CHANNEL).alias("channel"),
            "f_qty_item",
        )
        .dropDuplicates()
    )
    dlv = (
        delivery_lines.where(day_range_filter("the_date_transaction", first, last))
        .select(
            F.lit("D").alias("_src"),
            F.col("dlv_num_line").alias("_line"),
            "cnt_idr_country",
            "the_date_transaction",
            F.coalesce(F.col("rdt_reallocated_digital_type"), F.lit("Unknown")).alias("channel"),
            "f_qty_item",
        )
        .dropDuplicates()
    )
    rows = till.unionByName(dlv).join(ctry, "cnt_idr_country", "inner")
    per_channel = rows.groupBy(
        iso_week_id(utc_date("the_date_transaction")).alias("week_id"), "cnt_country_code", "channel"
    ).agg(F.sum("f_qty_item").cast("bigint").alias("units"), F.count("*").alias("lines"))
    # Window over one (week, country): a handful of channel rows.
    total = F.sum("units").over(Window.partitionBy("week_id", "cnt_country_code"))
    return per_channel.withColumn("unit_share", ratio("units", total))


def _sold_store_weeks(till_lines: DataFrame, sku: DataFrame, scope: Scope) -> DataFrame:
    # Whole weeks: a listing week counts as sold on any of its days.
    first = scope.start - dt.timedelta(days=scope.start.weekday())
    last = scope.as_of + dt.timedelta(days=6 - scope.as_of.weekday())
    lines = (
        till_lines.where(
            (F.col("the_to_type") == OFFLINE)
            & (F.col("f_qty_item") > 0)
            & day_range_filter("the_date_transaction", first, last)
        )
        .withColumn("week_start", week_monday(utc_date("the_date_transaction")))
        .select("but_idr_business_unit", "sku_idr_sku", "week_start")
        .distinct()
    )
    return (
        lines.join(sku.select("sku_idr_sku", "mdl_num_model_r3"), "sku_idr_sku", "inner")
        .select("but_idr_business_unit", "mdl_num_model_r3", "week_start")
        .distinct()
    )


def listed_not_sold(listings: DataFrame, store_units: DataFrame, sku: DataFrame, till_lines: DataFrame, scope: Scope) -> DataFrame:
    """Store, model and week listed but with no till sale of the model in that store and week."""
    listed = listing_weeks(listings, store_units, sku, scope).select("but_idr_business_unit", "mdl_num_model_r3", "week_start")
    sold = _sold_store_weeks(till_lines, sku, scope)
    return listed.join(sold, ["but_idr_business_unit", "mdl_num_model_r3", "week_start"], "left_anti").select(
        "but_idr_business_unit", "mdl_num_model_r3", iso_week_id("week_start").alias("week_id")
    )


def sold_without_listing(
    till_lines: DataFrame, store_units: DataFrame, sku: DataFrame, listings: DataFrame, scope: Scope
) -> DataFrame:
    """Till sales made on a day the store listed no SKU of the model.

    Listing periods are not expanded to days: sales are joined to the
    periods of their store and model, and a line is covered when a period
    contains its day. The join key (store, model) bounds the pairs compared.
    """
    first, last = dt.date(2022, 1, 3), scope.as_of
    units = store_units.select("but_idr_business_unit", F.col("but_num_business_unit").alias("site_id"))
    models = sku.select("sku_idr_sku", "mdl_num_model_r3")
    # Lines reduced to (store, SKU, day) before any join on the SKU, so a hot
    # SKU is one row per store and day.
    per_day = (
        till_lines.where((F.col("the_to_type") == OFFLINE) & day_range_filter("the_date_transaction", first, last))
        .select("tdt_num_line", "but_idr_business_unit", "sku_idr_sku", "the_date_transaction", "f_qty_item")
        .dropDuplicates()
        .groupBy("but_idr_business_unit", "sku_idr_sku", utc_date("the_date_transaction").alias("sale_date"))
        .agg(F.count("*").alias("_lines"), F.sum("f_qty_item").alias("_units"))
        .join(units, "but_idr_business_unit", "inner")
        .join(models, "sku_idr_sku", "inner")
    )
    periods = (
        listings.select("site_id", "article_id", F.explode("availability_period").alias("_p"))
        .select(
            "site_id",
            F.regexp_replace("article_id", r"^0+", "").alias("_article"),
            utc_date(F.col("_p.availability_starts")).alias("_from"),
            utc_date(F.col("_p.availability_ends")).alias("_to"),
        )
        .where(F.col("_from").isNotNull() & F.col("_to").isNotNull() & (F.col("_from") <= F.col("_to")))
        .join(sku_numbers(sku), "_article", "inner")
        .select("site_id", "mdl_num_model_r3", "_from", "_to")
        .distinct()
    )
    # Per store and model, a day is covered if any period holds it; the join
    # key (store, model) bounds the periods each day is compared with.
    days = per_day.select("site_id", "mdl_num_model_r3", "sale_date").distinct()
    covered = days.join(
        periods,
        (days.site_id == periods.site_id)
        & (days.mdl_num_model_r3 == periods.mdl_num_model_r3)
        & days.sale_date.between(periods._from, periods._to),
        "left_semi",
    )
    uncovered = per_day.join(covered, ["site_id", "mdl_num_model_r3", "sale_date"], "left_anti")
    return uncovered.groupBy("but_idr_business_unit", "mdl_num_model_r3").agg(
        F.sum("_lines").alias("lines"), F.sum("_units").cast("bigint").alias("units")
    )



def price_dispersion_by_model(sold: DataFrame, sku: DataFrame, countries: DataFrame, scope: Scope) -> DataFrame:
    """Spread of euro unit prices per model and country across till sale lines.

    ``sold`` holds converted till lines with their SKU, country and quantity.
    Each SKU's lines become one row of moments before the SKU join.
    """
    ctry = countries.where(F.col("cnt_country_code").isin(list(scope.countries))).select("cnt_idr_country", "cnt_country_code")
    p = F.col("unit_price_eur").cast("double")
    per_sku = (
        sold.where(F.col("f_qty_item") > 0)
        .join(ctry, "cnt_idr_country", "inner")
        .groupBy("sku_idr_sku", "cnt_country_code")
        .agg(
            F.count("*").alias("_lines"),
            F.count(p).alias("_n"),
            F.min(p).alias("_min"),
            F.max(p).alias("_max"),
            F.avg(p).alias("_mean"),
            F.var_pop(p).alias("_var"),
        )
        .join(sku.select("sku_idr_sku", "mdl_num_model_r3"), "sku_idr_sku", "inner")
    )
    # Window over one model and country: a row per SKU.
    of_model = Window.partitionBy("mdl_num_model_r3", "cnt_country_code")
    mean = F.try_divide(F.sum(F.col("_n") * F.col("_mean")).over(of_model), F.sum("_n").over(of_model))
    spread = F.sum(F.col("_n") * (F.col("_var") + F.pow(F.col("_mean") - F.col("_all"), 2)))
    return per_sku.withColumn("_all", mean).groupBy("mdl_num_model_r3", "cnt_country_code").agg(
        F.sum("_lines").alias("lines"),
        F.min("_min").alias("min_price"),
        F.max("_max").alias("max_price"),
        F.max("_all").alias("mean_price"),
        F.coalesce(F.sqrt(F.try_divide(spread, F.sum("_n"))), F.lit(0.0)).alias("stddev_price"),
    )


def approx_unit_price_quantiles(sold: DataFrame, sku: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile euro unit price per model over
    ``sold``, converted till lines with their SKU.

    Each SKU's prices become one quantile sketch where the lines are read, and
    a model merges those of its SKUs; no line is joined. Ranks are within
    0.2% of the lines for ``k`` = 2000, and exact for up to ``k`` lines.
    """
    price = F.col("unit_price_eur").cast("double")
    per_sku = sold.groupBy("sku_idr_sku").agg(F.count(price).alias("_n"), F.kll_sketch_agg_double(price, k).alias("_prices"))
    agg = (
        per_sku.join(sku.select("sku_idr_sku", "mdl_num_model_r3"), "sku_idr_sku", "inner")
        .groupBy("mdl_num_model_r3")
        .agg(F.sum("_n").alias("lines"), F.kll_merge_agg_double("_prices", k).alias("_prices"))
    )
    quantiles = [F.when(F.col("lines") > 0, F.kll_sketch_get_quantile_double("_prices", F.lit(q))).alias(n) for n, q in (("p50", 0.5), ("p90", 0.9))]
    return agg.select("mdl_num_model_r3", "lines", *quantiles)


def review_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Monthly published reviews, mean note and share of low notes per country."""
    rows = reviews.where(F.col("published_at").isNotNull() & F.col("unpublished_at").isNull()).select(
        F.upper(F.trim("country_reference")).alias("country"),
        month_text(utc_date("published_at")).alias("month"),
        "note",
    )
    agg = rows.groupBy("country", "month").agg(
        F.count("*").alias("reviews"),
        F.count("note").alias("rated"),
        F.avg("note").alias("mean_note"),
        F.sum(F.when(F.col("note") <= 2, 1).otherwise(0)).alias("_low"),
    )
    return agg.select(
        "country", "month", "reviews", "rated", "mean_note",
        F.when(F.col("rated") > 0, F.col("_low") / F.col("rated")).alias("low_share"),
    )


def lifestage_active_models_weekly(intervals: DataFrame, first_week: str = "202201", last_week: str = "202426") -> DataFrame:
    """Distinct models in life stage 1 per sales organisation and ISO week.

    Intervals are expanded to their weeks inside the range, clipped first, so
    an open-ended interval costs the weeks of the range only.
    """
    from assortment.scope import week_monday as monday_of

    lo, hi = monday_of(first_week), monday_of(last_week)
    rows = intervals.select(
        "sales_org_text",
        "model_r3",
        F.greatest(week_monday("date_begin"), F.lit(lo)).alias("_from"),
        F.least(week_monday("date_end"), F.lit(hi)).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    weeks = rows.select(
        "sales_org_text", "model_r3",
        F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 7 DAYS"))).alias("_monday"),
    )
    return weeks.groupBy("sales_org_text", iso_week_id("_monday").alias("week_id")).agg(
        F.count_distinct("model_r3").alias("active_models")
    )


def store_weekly_turnover(sold: DataFrame, sku: DataFrame, scope: Scope) -> DataFrame:
    """Euro turnover, units, lines and distinct models sold per store and ISO
    week, from converted till lines with their store, SKU, time and quantity."""
    first, last = dt.date(2022, 1, 3), scope.as_of
    per_sku = (
        sold.where(day_range_filter("the_date_transaction", first, last))
        .groupBy("but_idr_business_unit", iso_week_id(utc_date("the_date_transaction")).alias("week_id"), "sku_idr_sku")
        .agg(
            F.sum("turnover_eur").alias("_turnover"),
            F.sum("f_qty_item").alias("_units"),
            F.count("*").alias("_lines"),
        )
    )
    # The SKU join runs on per-SKU weekly rows, not on lines.
    rows = per_sku.join(sku.select("sku_idr_sku", "mdl_num_model_r3"), "sku_idr_sku", "left")
    return rows.groupBy("but_idr_business_unit", "week_id").agg(
        F.sum("_turnover").cast("decimal(38,6)").alias("turnover_eur"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_lines").alias("lines"),
        F.count_distinct("mdl_num_model_r3").alias("models"),
    )


def returns_rate_by_model(till_lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Units returned in store as a share of units sold in store, per model."""
    t = F.col("the_to_type")
    q = F.col("f_qty_item")
    lines = (
        till_lines.where(t.isin(OFFLINE, "return"))
        .select("tdt_num_line", "sku_idr_sku", "the_to_type", "f_qty_item")
        .distinct()
    )
    per_sku = lines.groupBy("sku_idr_sku").agg(
        F.sum(F.when((t == OFFLINE) & (q > 0), q).otherwise(0)).cast("bigint").alias("sold"),
        F.sum(F.when(q < 0, -q).otherwise(0)).cast("bigint").alias("returned"),
    )
    agg = per_sku.join(sku.select("sku_idr_sku", "mdl_num_model_r3"), "sku_idr_sku", "inner").groupBy(
        "mdl_num_model_r3"
    ).agg(F.sum("sold").cast("bigint").alias("sold"), F.sum("returned").cast("bigint").alias("returned"))
    return agg.where((F.col("sold") > 0) | (F.col("returned") > 0)).withColumn(
        "return_rate", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold"))
    )


def conversion_by_country_week(funnel: DataFrame) -> DataFrame:
    """Weekly web conversion per country across all models."""
    agg = funnel.groupBy("country", "week_id").agg(
        F.sum("has_product_view").cast("bigint").alias("views"),
        F.sum("has_product_purchase").cast("bigint").alias("purchases"),
        F.count_distinct("productSKU").alias("products"),
    )
    return agg.withColumn("conversion", ratio("purchases", "views"))


def orphan_sku_lines(till_lines: DataFrame, delivery_lines: DataFrame, sku: DataFrame) -> DataFrame:
    """Sales lines whose SKU is missing from the SKU master, per table and month."""
    known = sku.select("sku_idr_sku")

    def part(df: DataFrame, name: str) -> DataFrame:
        # A hot SKU is one row per month before the join on SKU.
        per_sku = df.groupBy("sku_idr_sku", month_text(utc_date("the_date_transaction")).alias("month")).agg(
            F.count("*").alias("_lines"), F.sum("f_to_tax_in").alias("_turnover")
        )
        return per_sku.join(known, "sku_idr_sku", "left_anti").groupBy(F.lit(name).alias("table_name"), "month").agg(
            F.sum("_lines").alias("lines"),
            F.count("sku_idr_sku").alias("skus"),
            F.sum("_turnover").cast("decimal(28,2)").alias("turnover"),
        )

    return part(till_lines, "till_lines").unionByName(part(delivery_lines, "delivery_lines"))


def model_code_collisions(reviews: DataFrame) -> DataFrame:
    """Review product codes that differ as text but read as the same model number."""
    from assortment.functions import digits_to_bigint

    rows = reviews.where(F.col("product_code").isNotNull()).select(
        "product_code", digits_to_bigint(F.trim("product_code"), signed=False).alias("r3_code")
    ).where(F.col("r3_code").isNotNull())
    per_code = rows.groupBy("r3_code", "product_code").agg(F.count("*").alias("_n"))
    return (
        per_code.groupBy("r3_code")
        .agg(F.count("*").alias("variants"), F.sum("_n").alias("reviews"))
        .where(F.col("variants") >= 2)
    )


def repeated_lines_report(till_lines: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Sales line ids delivered more than once, per table and sale month."""

    def part(df: DataFrame, id_col: str, name: str) -> DataFrame:
        # Copies have equal hashes; the hash skips NULLs, so it also takes which columns are NULL.
        row_hash = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        per_id = df.groupBy(id_col).agg(
            F.count("*").alias("_rows"),
            (F.min(row_hash) != F.max(row_hash)).alias("_differ"),
            F.min("the_date_transaction").alias("_first"),
        ).where(F.col("_rows") > 1)
        return per_id.groupBy(F.lit(name).alias("table_name"), month_text(utc_date("_first")).alias("month")).agg(
            F.count("*").alias("repeated_ids"),
            F.sum(F.col("_rows") - 1).cast("bigint").alias("extra_rows"),
            F.sum(F.when(F.col("_differ"), 1).otherwise(0)).cast("bigint").alias("conflicting_ids"),
        )

    return part(till_lines, "tdt_num_line", "till_lines").unionByName(
        part(delivery_lines, "dlv_num_line", "delivery_lines")
    )


def web_events_late_rows(events: DataFrame) -> DataFrame:
    """Product events that landed after their event day, per event day."""
    from assortment.operators.web import EVENT_LABELS, landing_date

    rows = events.where(F.col("event_name").isin(list(EVENT_LABELS))).select(
        landing_date().alias("landing_date"), utc_date("event_time").alias("event_date")
    ).where(F.col("landing_date") > F.col("event_date"))
    return rows.groupBy("event_date").agg(
        F.count("*").alias("late_events"),
        F.max(F.datediff("landing_date", "event_date")).cast("int").alias("max_delay_days"),
    )


def range_reduction_progress(coverage: DataFrame, sku: DataFrame, scope: Scope) -> DataFrame:
    """Models and super-models listed in stores per country and year, and their
    ratio to the first year. So that years compare, each counts only its ISO
    weeks up to the number of the run date's week."""
    first, (last, week, _) = scope.start.year, scope.as_of.isocalendar()
    listed = (
        coverage.withColumn("year", F.substring("week_id", 1, 4))
        .where(F.col("year").between(str(first), str(last)) & (F.substring("week_id", 5, 2) <= f"{week:02d}"))
        .select("cnt_country_code", "year", "mdl_num_model_r3")
        .distinct()
    )
    supers = sku.select("mdl_num_model_r3", "dsm_code").where(F.col("dsm_code").isNotNull()).distinct()
    counts = listed.join(supers, "mdl_num_model_r3", "left").groupBy("cnt_country_code", "year").agg(
        F.count_distinct("mdl_num_model_r3").alias("models"), F.count_distinct("dsm_code").alias("super_models")
    )
    # Window over one country: a row per year.
    country = Window.partitionBy("cnt_country_code")

    def against_first(column: str) -> F.Column:
        return ratio(column, F.max(F.when(F.col("year") == str(first), F.col(column))).over(country))

    return counts.select(
        "*",
        against_first("models").alias(f"models_vs_{first}"),
        against_first("super_models").alias(f"super_models_vs_{first}"),
    )
