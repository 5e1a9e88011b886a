"""Marts: digital performance, enriched offline sales and the dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.operators.model_ranges import RANGE, ModelRanges

DIGITAL_COLUMNS = (
    "productSKU",
    "week_id",
    "country",
    "product_qty_digital",
    "product_margin_digital",
    "product_revenue_digital",
    "has_product_view",
    "has_product_purchase",
    "unique_product_visits_trans",
)


def digital_performance(online: DataFrame, funnel: DataFrame) -> DataFrame:
    """Weekly online sales with the web funnel of the same model, week and country.

    Keys with traffic but no online sale do not appear. The visits-times-
    purchases column is recomputed on the weekly totals.
    """
    f = funnel.select(
        F.col("productSKU").alias("_sku"),
        F.col("week_id").alias("_week"),
        F.col("country").alias("_country"),
        F.col("has_product_view").alias("_v"),
        F.col("has_product_purchase").alias("_p"),
    )
    joined = online.join(
        f,
        (online.mdl_num_model_r3 == f._sku) & (online.week_id == f._week) & (online.cnt_country_code == f._country),
        "left",
    )
    grouped = joined.groupBy(
        F.col("mdl_num_model_r3").alias("productSKU"),
        "week_id",
        F.col("cnt_country_code").alias("country"),
        F.col("qty_item_digital").alias("product_qty_digital"),
        F.col("margin_online_euro").alias("product_margin_digital"),
        F.col("ca_digital").alias("product_revenue_digital"),
    ).agg(F.sum("_v").alias("has_product_view"), F.sum("_p").alias("has_product_purchase"))
    return grouped.withColumn(
        "unique_product_visits_trans", (F.col("has_product_view") * F.col("has_product_purchase")).cast("bigint")
    ).select(*DIGITAL_COLUMNS)


ENRICHED_COLUMNS = (
    "mdl_num_model_r3",
    "dsm_code",
    "brd_type_brand_libelle",
    "brd_label_brand",
    "mdl_label",
    "day_week_start",
    "week_id",
    "cnt_country_code",
    "euro_unit_price",
    "ca_offline_euro",
    "margin_offline_euro",
    "qty_item_offline",
    "nb_view",
    "av_rate",
    "count_stores",
    "impact_co2",
    "co2_eval",
    "is_eco",
    "sector_purch_id",
    "sector_purch_label",
    "departement_purch_id",
    "departement_purch_label",
    "subdepart_purch_id",
    "subdepart_purch_label",
    "merchandise_category_id",
    "merchandise_category_label",
    "merch_cat_prod2_id",
    "merch_cat_prod2_label",
)


def enrich_offline_sales(
    offline: DataFrame, hierarchy: DataFrame, reviews: DataFrame, stores: DataFrame, co2: DataFrame, ranges: ModelRanges = ModelRanges()
) -> DataFrame:
    """Weekly physical sales with product tree, review snapshot, store count and CO2.

    Left joins: a key without a match keeps NULLs. A model with several
    hierarchy rows, or a week with several CO2 rows, repeats the sales row.
    """
    h = ranges.place(hierarchy.drop("dsm_code"))
    r = ranges.place(reviews.select(F.col("r3_code").alias("mdl_num_model_r3"), F.col("country").alias("cnt_country_code"), "nb_view", "av_rate"))
    s = ranges.place(stores.select("week_id", "mdl_num_model_r3", "cnt_country_code", "count_stores"))
    c = ranges.place(co2.select("week_id", "mdl_num_model_r3", "impact_co2", "co2_eval", "is_eco"))
    # Sorted by model, country and week at first; the wide product tree comes last.
    joined = (
        ranges.place(offline).join(s, [RANGE, "mdl_num_model_r3", "cnt_country_code", "week_id"], "left")
        .join(r, [RANGE, "mdl_num_model_r3", "cnt_country_code"], "left")
        .join(c, [RANGE, "mdl_num_model_r3", "week_id"], "left")
        .join(h, [RANGE, "mdl_num_model_r3"], "left")
    )
    return joined.select(
        "mdl_num_model_r3",
        "dsm_code",
        "brd_type_brand_libelle",
        "brd_label_brand",
        "mdl_label",
        "day_week_start",
        "week_id",
        "cnt_country_code",
        F.col("r3_unit_price").cast("decimal(38,18)").alias("euro_unit_price"),
        F.col("ca_offline").alias("ca_offline_euro"),
        F.col("margin_estimate_offline").alias("margin_offline_euro"),
        "qty_item_offline",
        "nb_view",
        "av_rate",
        "count_stores",
        "impact_co2",
        "co2_eval",
        "is_eco",
        *TREE_COLUMNS,
    )


#: The product tree of a model.
TREE_COLUMNS = ENRICHED_COLUMNS[18:]

DASHBOARD_COLUMNS = (
    "mdl_num_model_r3",
    "dsm_code",
    "brd_type_brand_libelle",
    "brd_label_brand",
    "mdl_label",
    "day_week_start",
    "week_id",
    "cnt_country_code",
    "euro_unit_price",
    "ca_offline_euro",
    "margin_offline_euro",
    "qty_item_offline",
    "product_qty_digital",
    "product_margin_digital",
    "product_revenue_digital",
    "nb_view",
    "av_rate",
    "count_stores",
    "impact_co2",
    "co2_eval",
    "is_eco",
    "has_product_view",
    "has_product_purchase",
    "unique_product_visits_trans",
    "sector_purch_id",
    "sector_purch_label",
    "departement_purch_id",
    "departement_purch_label",
    "subdepart_purch_id",
    "subdepart_purch_label",
    "merchandise_category_id",
    "merchandise_category_label",
    "merch_cat_prod2_id",
    "merch_cat_prod2_label",
    "flag_lifestage1",
    "_processing_time",
)


def dashboard_dataset(enriched: DataFrame, lifestage: DataFrame, digital: DataFrame, run_ts, ranges: ModelRanges = ModelRanges()) -> DataFrame:
    """The 36-column dashboard table per model, country and week.

    Models without a life stage 1 span are left out (inner join); digital
    sales and traffic join on model, country and week. ``flag_lifestage1`` is
    1 for weeks inside the model's span.
    """
    life = lifestage.select("mdl_num_model_r3", F.col("week_start").alias("_ls_start"), F.col("week_end").alias("_ls_end"))
    d = digital.select(
        F.col("productSKU").alias("mdl_num_model_r3"),
        "week_id",
        F.col("country").alias("cnt_country_code"),
        "product_qty_digital",
        "product_margin_digital",
        "product_revenue_digital",
        "has_product_view",
        "has_product_purchase",
        "unique_product_visits_trans",
    )
    joined = ranges.place(enriched).join(ranges.place(life), [RANGE, "mdl_num_model_r3"], "inner").join(
        ranges.place(d), [RANGE, "mdl_num_model_r3", "week_id", "cnt_country_code"], "left"
    )
    flag = F.when(F.col("week_id").between(F.col("_ls_start"), F.col("_ls_end")), 1).otherwise(0)
    return joined.select(
        *[
            F.col(c).cast("string").alias(c) if c == "mdl_num_model_r3" else F.col(c)
            for c in DASHBOARD_COLUMNS[:34]
        ],
        flag.alias("flag_lifestage1"),
        F.lit(run_ts).cast("timestamp").alias("_processing_time"),
    )
