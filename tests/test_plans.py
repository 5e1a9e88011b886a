"""Physical plans: no nested-loop range join, no Python UDF, filters reach the scan."""

from assortment.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_coverage_has_no_nested_loop_join(spark, data_dir):
    from assortment.operators import availability
    from dates import PUBLISHED
    from assortment.sources.lake import Lake

    lake = Lake(spark, f"{data_dir}/sf0.001")
    plan = _plan(availability.store_coverage_weekly(lake.store_listings, lake.store_units, lake.sku_master, PUBLISHED))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_jobs_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("till_sales_weekly", "approx_weekly_unique_visitors", "kpi_percentile_scores", "listed_not_sold",
                 "sold_without_listing", "channel_mix_weekly"):
        plan = _plan(getattr(jobs, name)(spark, root))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan, name


def test_sales_filters_reach_the_parquet_scan(spark, data_dir):
    df = jobs.till_sales_weekly(spark, f"{data_dir}/sf0.001")
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(the_to_type,offline)" in plan
    assert "GreaterThanOrEqual(year,2022)" in plan
    assert "GreaterThanOrEqual(the_date_transaction" in plan
