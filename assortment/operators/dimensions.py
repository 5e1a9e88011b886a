"""Dimensions: exchange rates, product hierarchy, CO2, reviews and life stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assortment.functions import digits_to_bigint, iso_week_id, round_half_up, strip_leading_zeros, week_monday
from assortment.scope import Scope

UNDEFINED_NATURE = "UNDEFINED"


def scoped_countries(countries: DataFrame, scope: Scope) -> DataFrame:
    """Rows of ``countries`` whose two-letter code is in scope."""
    return countries.where(F.col("cnt_country_code").isin(list(scope.countries)))


def currencies(countries: DataFrame) -> DataFrame:
    """Distinct currency id and code pairs known to ``countries``."""
    return countries.select("cur_idr_currency", "cur_code_currency").distinct()


def euro_rates(fx_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Month-close rates to euro: ``rate / base`` per currency and validity period.

    Unknown currency codes keep their rows with a NULL ``id_currency``.
    """
    rates = fx_rates.where((F.col("rate_type") == "CLO") & (F.col("to_currency") == "EUR")).select(
        F.try_divide(F.col("rate"), F.col("base")).cast("double").alias("exchange_rate"),
        "from_currency",
        "start_date",
        "end_date",
    )
    ids = currencies(countries).select(
        F.col("cur_code_currency").alias("_code"), F.col("cur_idr_currency").alias("id_currency")
    )
    return rates.join(ids, rates.from_currency == ids._code, "left").select(
        "exchange_rate", "from_currency", "start_date", "end_date", "id_currency"
    )


def _usable_sku_labels(sku: DataFrame) -> DataFrame:
    nature = F.col("product_nature_label")
    return sku.where(F.col("mdl_label").isNotNull() & nature.isNotNull() & (nature != UNDEFINED_NATURE))


def sku_label_fallback(sku: DataFrame) -> DataFrame:
    """Per model, the smallest brand type, brand, model label and nature label,
    each taken on its own over the SKU rows with a model label and a defined
    nature. Strings compare in binary order, as stored."""
    return (
        _usable_sku_labels(sku)
        .groupBy("mdl_num_model_r3")
        .agg(
            F.min("brd_type_brand_libelle").alias("brd_type_brand_libelle"),
            F.min("brd_label_brand").alias("brd_label_brand"),
            F.min("mdl_label").alias("mdl_label"),
            F.min("product_nature_label").alias("product_nature_label"),
        )
    )


def _nonempty(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


def product_hierarchy(sku: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """Distinct supply-tree rows per model, with label fallbacks.

    Rows of the supply tree (``org_fa = 1``) of models that have a fallback;
    NULL brand and model labels and an ``UNDEFINED`` nature take the fallback.
    A model whose SKUs disagree keeps several rows.
    """
    fb = (fallback if fallback is not None else sku_label_fallback(sku)).select(
        "mdl_num_model_r3",
        F.col("brd_label_brand").alias("_fb_brand"),
        F.col("mdl_label").alias("_fb_label"),
        F.col("product_nature_label").alias("_fb_nature"),
    )
    tree = sku.where(
        (F.col("org_fa") == 1)
        & F.col("product_nature_label").isNotNull()
        & _nonempty("unv_label")
        & _nonempty("dpt_label")
        & _nonempty("sdp_label")
        & _nonempty("fam_label")
    )
    joined = tree.join(fb, "mdl_num_model_r3", "inner")
    nature = F.when(F.col("product_nature_label") == UNDEFINED_NATURE, F.col("_fb_nature")).otherwise(
        F.col("product_nature_label")
    )
    return joined.select(
        "dsm_code",
        "mdl_num_model_r3",
        "brd_type_brand_libelle",
        F.coalesce("brd_label_brand", "_fb_brand").alias("brd_label_brand"),
        F.coalesce("mdl_label", "_fb_label").alias("mdl_label"),
        F.col("unv_id").cast("string").alias("sector_purch_id"),
        F.col("unv_label").alias("sector_purch_label"),
        F.col("dpt_id").cast("string").alias("departement_purch_id"),
        F.col("dpt_label").alias("departement_purch_label"),
        F.col("sdp_id").cast("string").alias("subdepart_purch_id"),
        F.col("sdp_label").alias("subdepart_purch_label"),
        F.col("fam_id").cast("string").alias("merchandise_category_id"),
        F.col("fam_label").alias("merchandise_category_label"),
        F.col("pnt_num_product_nature").cast("string").alias("merch_cat_prod2_id"),
        nature.alias("merch_cat_prod2_label"),
    ).distinct()


def co2_weekly_impact(impact: DataFrame, country_3a: str = "FRA") -> DataFrame:
    """CO2 impact per model and week from the latest assessment month.

    All rows of the greatest ``yearmonth`` of a (week, model) pair are kept,
    ties included. A non-zero impact is used as is (``co2_eval = 0``); a zero
    or missing one takes the family mean (``co2_eval = 1``).
    """
    latest = Window.partitionBy("yearweek", "mdl_num_model_r3")
    rows = (
        impact.where(F.col("cnt_country_code_3a") == country_3a)
        .select("yearweek", "yearmonth", "mdl_num_model_r3", "is_eco", "product_impact", "avg_fam_impact")
        .withColumn("_latest", F.max("yearmonth").over(latest))
        .where(F.col("yearmonth") == F.col("_latest"))
    )
    own = F.col("product_impact").isNotNull() & (F.col("product_impact") != 0)
    return rows.select(
        F.col("yearweek").alias("week_id"),
        digits_to_bigint(F.col("mdl_num_model_r3")).alias("mdl_num_model_r3"),
        F.col("is_eco").cast("int").alias("is_eco"),
        F.when(own, F.lit(0)).otherwise(F.lit(1)).alias("co2_eval"),
        F.when(own, F.col("product_impact")).otherwise(F.col("avg_fam_impact")).cast("decimal(30,4)").alias("impact_co2"),
    ).distinct()


def review_summary(reviews: DataFrame, scope: Scope) -> DataFrame:
    """Review count and mean note per model code and country over the year to ``as_of``.

    Codes are trimmed and read as numbers, so ``'0012'`` and ``'12'`` merge.
    NULL notes count as reviews but not in the mean.
    """
    since = dt.datetime.combine(_minus_one_year(scope.as_of), dt.time(0), tzinfo=dt.timezone.utc)
    until = dt.datetime.combine(scope.as_of + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    kept = reviews.where(
        F.col("country_reference").isin(list(scope.countries))
        & F.col("product_reference_id").isNotNull()
        & F.col("product_code").isNotNull()
        & (F.col("published_at") >= F.lit(since))
        & (F.col("published_at") < F.lit(until))
        & F.col("unpublished_at").isNull()
    ).select(
        digits_to_bigint(F.trim(F.col("product_code"))).alias("r3_code"),
        F.col("country_reference").alias("country"),
        "id",
        "note",
    )
    return (
        kept.where(F.col("r3_code").isNotNull())
        .groupBy("r3_code", "country")
        .agg(
            F.count("id").alias("nb_view"),
            (F.sum("note").cast("decimal(20,0)") / F.count("note").cast("decimal(20,0)")).alias("_mean"),
        )
        .select("r3_code", "country", "nb_view", round_half_up("_mean", 3).cast("double").alias("av_rate"))
    )


def _minus_one_year(day: dt.date) -> dt.date:
    try:
        return day.replace(year=day.year - 1)
    except ValueError:  # 29 February
        return day.replace(year=day.year - 1, day=28)


def lifestage_intervals(material_status: DataFrame, countries: DataFrame, scope: Scope) -> DataFrame:
    """Life stage 1 intervals per model and sales organisation, with ISO week bounds.

    Rows of channel ``02`` from the ``PRT`` source whose sales organisation
    belongs to a country in scope. Open ends (``2999-12-31``) are capped.
    """
    orgs = scoped_countries(countries, scope).select("sales_org", "sales_org_text").distinct()
    end = F.when(F.col("date_end") == F.lit(dt.date(2999, 12, 31)), F.lit(scope.open_end)).otherwise(
        F.col("date_end")
    )
    rows = (
        material_status.where(
            (F.col("lifestage") == "1")
            & (F.col("distrib_channel") == "02")
            & (F.col("sap_source") == "PRT")
            & F.col("material_id").isNotNull()
        )
        .join(orgs, "sales_org", "inner")
        .select(
            "sales_org_text",
            "date_begin",
            end.alias("date_end"),
            digits_to_bigint(strip_leading_zeros(F.col("material_id"))).alias("model_r3"),
        )
        .distinct()
    )
    return rows.select(
        "sales_org_text",
        "date_begin",
        "date_end",
        iso_week_id("date_begin").alias("week_start"),
        iso_week_id("date_end").alias("week_end"),
        "model_r3",
        F.lit("1").alias("lifestage"),
    )


def lifestage_weeks(intervals: DataFrame, scope: Scope) -> DataFrame:
    """One span of weeks per model: the first start week to the last end week
    of its life stage 1 intervals anywhere in scope (gaps ignored)."""
    spans = (
        intervals.where(F.col("week_end") >= scope.first_lifestage_week)
        .groupBy(F.col("model_r3").alias("mdl_num_model_r3"))
        .agg(F.min("date_begin").alias("_first"), F.max("date_end").alias("_last"))
    )
    return spans.select(
        "mdl_num_model_r3",
        iso_week_id("_first").alias("week_start"),
        iso_week_id("_last").alias("week_end"),
        week_monday("_first").alias("day_week_start"),
        week_monday("_last").alias("day_week_end"),
    )
