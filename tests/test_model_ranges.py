"""Tables placed by ranges of models: same results, and no row moves twice."""

import datetime as dt

import pytest
from dates import PUBLISHED
from pyspark.sql import functions as F

from assortment.operators import availability, marts, sales
from assortment.operators.model_ranges import RANGE, ModelRanges, line_parts, model_ranges
from assortment.operators.reconciliation import dashboard_sales_reconciliation
from assortment.sources.lake import Lake

RANGES = ModelRanges((10, 20, 30, 40, 50, 60, 70))


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are between large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_models_lie_in_ranges(spark):
    rows = spark.createDataFrame([(m,) for m in (None, -5, *range(0, 90, 5))], "mdl_num_model_r3 bigint")
    placed = RANGES.place(rows).withColumn("part", F.spark_partition_id()).collect()
    for r in placed:
        expected = 0 if r.mdl_num_model_r3 is None else sum(b <= r.mdl_num_model_r3 for b in RANGES.bounds)
        assert r[RANGE] == r.part == expected


def test_ranges_and_parts_grow_with_the_lines(spark):
    sku = spark.range(1000).select(F.col("id").alias("mdl_num_model_r3"))
    assert model_ranges(sku, 1000).count == 1
    assert [model_ranges(sku, n, 100).count for n in (1000, 5000)] == [10, 50]
    assert line_parts(10_000_000) == 50


def _mart_inputs(spark):
    keys = spark.range(400).select((F.col("id") % 80).alias("mdl_num_model_r3"), F.lit("FR").alias("cnt_country_code"), (F.col("id") % 5 + 202401).cast("string").alias("week_id"))
    offline = keys.select(
        "*", *[F.lit("x").alias(c) for c in ("dsm_code", "day_week_start")],
        *[F.lit(1).alias(c) for c in ("r3_unit_price", "ca_offline", "margin_estimate_offline", "qty_item_offline")],
    )
    models = spark.range(60).select(F.col("id").alias("mdl_num_model_r3"))
    tree = models.select("*", *[F.lit("t").alias(c) for c in ("dsm_code", "brd_type_brand_libelle", "brd_label_brand", "mdl_label", *marts.TREE_COLUMNS)])
    reviews = models.select(F.col("mdl_num_model_r3").alias("r3_code"), F.lit("FR").alias("country"), F.lit(2).alias("nb_view"), F.lit(4.0).alias("av_rate"))
    stores = keys.where("mdl_num_model_r3 % 3 = 0").select("*", F.lit(7).alias("count_stores"))
    co2 = models.select("*", F.lit("202402").alias("week_id"), F.lit(3).alias("impact_co2"), F.lit(0).alias("co2_eval"), F.lit(1).alias("is_eco"))
    return offline, tree, reviews, stores, co2


def test_each_input_of_the_marts_moves_once(spark, no_broadcast):
    inputs = _mart_inputs(spark)
    enriched = marts.enrich_offline_sales(*inputs, RANGES)
    assert _moves(enriched) == len(inputs)
    assert _rows(enriched) == _rows(marts.enrich_offline_sales(*inputs))

    life = spark.range(70).select(F.col("id").alias("mdl_num_model_r3"), F.lit("202401").alias("week_start"), F.lit("202403").alias("week_end"))
    sold = ("product_qty_digital", "product_margin_digital", "product_revenue_digital", "has_product_view", "has_product_purchase", "unique_product_visits_trans")
    digital = inputs[3].select(F.col("mdl_num_model_r3").alias("productSKU"), "week_id", F.col("cnt_country_code").alias("country"), *[F.lit(1).alias(c) for c in sold])
    stored = spark.createDataFrame(enriched.collect(), enriched.schema)
    board = marts.dashboard_dataset(stored, life, digital, PUBLISHED.run_ts, RANGES)
    assert _moves(board) == 3
    assert _rows(board) == _rows(marts.dashboard_dataset(stored, life, digital, PUBLISHED.run_ts))


def test_store_coverage_is_counted_where_the_periods_are(spark):
    """Made-up listings: two SKUs of a model whose periods in one store overlap."""
    day = lambda *d: dt.datetime(*d, tzinfo=dt.timezone.utc)
    spans = [(1, "01", [(day(2024, 1, 1), day(2024, 1, 20)), (day(2024, 1, 10), day(2024, 1, 24))]), (1, "02", [(day(2024, 1, 3), day(2024, 1, 9))]), (2, "02", [(day(2024, 1, 8), day(2024, 1, 9))])]
    listings = spark.createDataFrame(spans, "site_id bigint, article_id string, availability_period array<struct<availability_starts: timestamp, availability_ends: timestamp>>")
    stores = spark.createDataFrame([(1, 11, 7, 0, "FR"), (2, 12, 7, 0, "FR")], "but_num_business_unit bigint, but_idr_business_unit bigint, but_num_typ_but int, but_closed int, cnt_country_code string")
    sku = spark.createDataFrame([(1, 15), (2, 15)], "sku_num_sku_r3 bigint, mdl_num_model_r3 bigint")
    for ranges in (ModelRanges(), RANGES):
        found = availability.store_coverage_weekly(listings, stores, sku, PUBLISHED, ranges=ranges)
        plan = found._jdf.queryExecution().executedPlan().toString()
        if ranges.bounds:
            assert "Exchange" not in plan[: plan.index("explode(array_distinct")]  # weeks don't move
        assert sorted((r.week_id, r.count_stores) for r in found.collect()) == [("202401", 1), ("202402", 2), ("202403", 1), ("202404", 1)]


def test_sales_lines_move_once_before_skus_are_looked_up(spark, data_dir):
    lines, countries = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("till_lines", "countries"))
    summed = sales._pre_aggregate(sales.scoped_lines(lines, sales.TILL, countries, PUBLISHED), sales.TILL)
    plan = summed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sku_idr_sku") == 1
    assert "tdt_num_line" not in "".join(x for x in plan.splitlines() if "ENSURE_REQUIREMENTS" in x)


def test_the_reconciliation_cuts_its_work_by_the_number_of_lines(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lake = Lake(spark, root)
    life = spark.range(10_000_000, 10_000_100).select(F.col("id").alias("mdl_num_model_r3"))
    inputs = (lake.till_lines, lake.delivery_lines, lake.sku_master, lake.countries, lake.fx_rates, lake.store_units, life, PUBLISHED)
    cut = dashboard_sales_reconciliation(*inputs, model_ranges(lake.sku_master, lake.sales_lines(), 50), 9)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 9), REPARTITION_BY_NUM") == 2 and "shufflepartitionidpassthrough" in plan
    assert _rows(cut) == _rows(dashboard_sales_reconciliation(*inputs))
