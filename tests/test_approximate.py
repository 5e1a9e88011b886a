"""Approximate jobs stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from assortment.functions import digits_to_bigint, iso_week_id
from assortment.operators import web
from assortment.plans import jobs
from dates import PUBLISHED


def _within(approx: int, exact: int, rel: float = 0.05, exact_below: int = 20) -> bool:
    if exact < exact_below:
        return approx == exact
    return abs(approx - exact) <= rel * exact


def test_approx_store_coverage_has_the_same_keys(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r.week_id, r.mdl_num_model_r3, r.cnt_country_code): r.count_stores
             for r in jobs.store_coverage_weekly_load(spark, root).collect()}
    approx = {(r.week_id, r.mdl_num_model_r3, r.cnt_country_code): r.stores_approx
              for r in jobs.approx_store_coverage(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_approx_unique_visitors(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scope = PUBLISHED
    sessions = spark.read.parquet(f"{root}/web_sessions.parquet")
    events = spark.read.parquet(f"{root}/web_events.parquet")
    ga = web.flatten_sessions(sessions, scope).where(F.col("action_label") == web.VIEW).select(
        "productSKU", "ddate", F.concat(F.lit("ga:"), F.split("visitUniqueId", "-", 2)[1]).alias("visitor")
    )
    pa = events.where((F.col("year") >= 2022) & (F.col("event_name") == "product.page_display")).select(
        F.col("product_id").alias("productSKU"), web.landing_date().alias("ddate"),
        F.concat(F.lit("pa:"), F.col("visitor_id")).alias("visitor"),
    )
    rows = ga.unionByName(pa).select(
        digits_to_bigint(F.col("productSKU"), signed=False).alias("sku"), "ddate", "visitor"
    ).where(F.col("sku").isNotNull() & F.col("ddate").isNotNull())
    exact = {(r.sku, r.w): (r.v, r.n) for r in rows.groupBy("sku", iso_week_id("ddate").alias("w")).agg(
        F.count_distinct("visitor").alias("v"), F.count("*").alias("n")).collect()}
    got = {(r.productSKU, r.week_id): (r.visitors_approx, r.views)
           for r in jobs.approx_weekly_unique_visitors(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (v, n) in exact.items():
        assert got[k][1] == n and _within(got[k][0], v, exact_below=100)


def test_price_quantiles_are_values_near_the_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    conv = jobs.currency_conversion_lines(spark, root)
    till = spark.read.parquet(f"{root}/till_lines.parquet").where(F.col("the_to_type") == "offline").select(
        "tdt_num_line", "sku_idr_sku").distinct()
    sku = spark.read.parquet(f"{root}/sku_master.parquet").select("sku_idr_sku", "mdl_num_model_r3")
    values = {}
    for r in conv.join(till, "tdt_num_line").join(sku, "sku_idr_sku").where(F.col("unit_price_eur").isNotNull()).select(
            "mdl_num_model_r3", F.col("unit_price_eur").cast("double").alias("p")).collect():
        values.setdefault(r.mdl_num_model_r3, []).append(r.p)
    got = {r.mdl_num_model_r3: r for r in jobs.approx_unit_price_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[m].lines == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[m][col]]
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_column_profile_is_exact_but_the_distinct_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    till = spark.read.parquet(f"{root}/till_lines.parquet")
    prof = {r.column_name: r for r in jobs.till_lines_column_profile(spark, root).collect()}
    assert set(prof) == set(till.columns)
    total = till.count()
    for c in till.columns:
        exact_distinct = till.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert prof[c].row_count == total
        assert prof[c].null_count == till.where(F.col(c).isNull()).count()
        assert _within(prof[c].distinct_approx, exact_distinct, exact_below=100)
    assert prof["f_to_tax_in"].min_value == str(till.agg(F.min("f_to_tax_in")).first()[0])
    assert len(prof["the_date_transaction"].max_value) == 19
