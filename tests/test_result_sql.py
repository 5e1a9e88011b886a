"""Every query with a DuckDB statement of its result returns the same rows,
on a scale-factor folder and on the small tables with nulls and repeats."""

import os

import pytest

from assortment.operators.result_sql import RETURNED_BY_NAME
from assortment.plans import jobs
from compare import diff, duckdb_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(RETURNED_BY_NAME))
def test_query_matches_duckdb(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    df = getattr(jobs, name)(spark, root)
    spark_rows = [tuple(r) for r in df.collect()]
    duck = duckdb_rows(root, RETURNED_BY_NAME[name], df.columns)
    assert diff(spark_rows, duck) == ""


@pytest.mark.parametrize("name", ["currency_conversion_lines", "review_monthly_trend", "web_events_late_rows", "late_lines_catchup"])
def test_statements_do_not_depend_on_the_time_zone(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(jobs, name)(spark, root)
        spark_rows = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    duck = duckdb_rows(root, RETURNED_BY_NAME[name], df.columns, time_zone="Asia/Tokyo")
    assert diff(spark_rows, duck) == ""
