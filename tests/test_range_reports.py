"""Reports on the size of the range, against counts done by hand."""

from assortment.operators.reports import range_reduction_progress
from dates import PUBLISHED


def test_range_is_compared_over_the_same_weeks_of_each_year(spark):
    coverage = spark.createDataFrame(
        [("202201", 1, "FR"), ("202226", 2, "FR"), ("202227", 3, "FR"), ("202302", 1, "FR"), ("202303", 1, "FR"), ("202401", 4, "DE")],
        "week_id string, mdl_num_model_r3 bigint, cnt_country_code string",
    )
    sku = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, None)], "mdl_num_model_r3 bigint, dsm_code string")
    rows = {tuple(r) for r in range_reduction_progress(coverage, sku, PUBLISHED).collect()}
    assert rows == {("FR", "2022", 2, 2, 1.0, 1.0), ("FR", "2023", 1, 2, 0.5, 1.0), ("DE", "2024", 1, 0, None, None)}
