"""Data-quality checks. Each returns the offending rows: empty means pass."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values=(0, 1)) -> DataFrame:
    """Rows whose value is not one of ``values``; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows outside ``[lo, hi]``; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def check_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose text is not exactly ``n`` characters long; NULL passes."""
    return df.where(F.col(col).isNotNull() & (F.length(col) != n))


def check_numeric_id(df: DataFrame, col: str, max_len: int = 10) -> DataFrame:
    """Rows whose id is not only digits, or longer than ``max_len``; NULL passes."""
    c = F.col(col).cast("string")
    return df.where(c.isNotNull() & (c.rlike("[^0-9]") | (F.length(c) > max_len) | (F.length(c) == 0)))


def _fails_not_null(c):
    return c.isNull()


def _fails_accepted(c, values=(0, 1)):
    return c.isNotNull() & ~c.isin(list(values))


def _fails_range(c, lo, hi):
    return c.isNotNull() & ~c.between(lo, hi)


def _fails_length(c, n):
    return c.isNotNull() & (F.length(c) != n)


def _fails_numeric_id(c, max_len):
    t = c.cast("string")
    return t.isNotNull() & (t.rlike("[^0-9]") | (F.length(t) > max_len) | (F.length(t) == 0))


# The dashboard's data tests: name, tested column, failing condition.
DASHBOARD_TESTS = (
    ("not_null_mdl_num_model_r3", "mdl_num_model_r3", _fails_not_null),
    ("accepted_values_is_eco", "is_eco", _fails_accepted),
    ("accepted_values_co2_eval", "co2_eval", _fails_accepted),
    ("accepted_values_flag_lifestage1", "flag_lifestage1", _fails_accepted),
    ("av_rate_between_0_and_5", "av_rate", partial(_fails_range, lo=0, hi=5)),
    ("country_code_length_2", "cnt_country_code", partial(_fails_length, n=2)),
    ("model_key_numeric_max_10", "mdl_num_model_r3", partial(_fails_numeric_id, max_len=10)),
)


def dashboard_test_failures(dashboard: DataFrame) -> DataFrame:
    """Every failing row of the seven dashboard tests, in one scan of the table:
    test name, the tested column and value, and the row's key."""
    keys = ["mdl_num_model_r3", "week_id", "cnt_country_code"]
    failed = F.array(
        *[
            F.when(fails(F.col(col)), F.struct(F.lit(name).alias("test_name"), F.lit(col).alias("column_name"),
                                               F.col(col).cast("string").alias("value")))
            for name, col, fails in DASHBOARD_TESTS
        ]
    )
    rows = dashboard.select(*keys, F.filter(failed, lambda f: f.isNotNull()).alias("_failed")).where(F.size("_failed") > 0)
    return rows.select(*keys, F.explode("_failed").alias("_f")).select(
        "_f.test_name", "_f.column_name", "_f.value", *keys
    )


def count_failures(dashboard: DataFrame) -> DataFrame:
    """Number of failing rows per test, in one aggregation."""
    return dashboard.agg(
        *[F.count(F.when(fails(F.col(col)), 1)).alias(name) for name, col, fails in DASHBOARD_TESTS]
    )


def sku_model_key_check(sku: DataFrame) -> DataFrame:
    """SKU rows whose model key is missing, negative or longer than ten digits."""
    m = F.col("mdl_num_model_r3")
    rule = (
        F.when(m.isNull(), "null")
        .when(m < 0, "not_digits")
        .when(F.length(m.cast("string")) > 10, "too_long")
    )
    return sku.select("sku_idr_sku", "mdl_num_model_r3", rule.alias("rule")).where(F.col("rule").isNotNull())


def review_note_range_check(reviews: DataFrame) -> DataFrame:
    return check_range(reviews, "note", 0, 5).select("id", "note")


def country_code_length_check(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Distinct country codes that are not two characters, per table, with row counts."""
    parts = [
        check_length(df.select(F.col(col).alias("value")), "value", 2)
        .groupBy("value")
        .agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("table_name"), "value", "rows")
        for name, (df, col) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def impact_flag_check(impact: DataFrame) -> DataFrame:
    return (
        check_accepted_values(impact, "is_eco")
        .groupBy(F.col("is_eco").cast("int").alias("is_eco"))
        .agg(F.count("*").alias("rows"))
    )
