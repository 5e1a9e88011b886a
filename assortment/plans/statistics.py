"""Statistics of all columns of a table: row count, NULL count, smallest and largest value, distinct values.

They are kept as one wide row for each part of a table, with a theta sketch for the distinct values of a column. Such
rows merge by sums, minima, maxima and sketch unions, so a table's statistics follow from those of its loads.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Log2 of the values that a sketch of a load holds: distinct counts are exact up to 4,096 and within some 2% beyond.
LOAD_SKETCH = 12


def _sketched(col: str) -> Column:
    """The column's values as numbers that a distinct-count sketch takes without turning them into text."""
    return F.when(F.col(col).isNotNull(), F.xxhash64(col))


def gathered(schema: T.StructType, sketch: int = LOAD_SKETCH, measures: bool = False) -> list[Column]:
    """Aggregates over a table that make up its wide row. Distinct values of decimals
    and doubles, the ``measures``, cost most and say least, so loads don't count them."""
    out = [F.count("*").alias("_rows")]
    for f in schema.fields:
        counted = measures or not isinstance(f.dataType, (T.DecimalType, T.DoubleType))
        distinct = F.theta_sketch_agg(_sketched(f.name), sketch) if counted else F.lit(None).cast("binary")
        out += [F.count(f.name).alias(f"{f.name}__n"), F.min(f.name).alias(f"{f.name}__min"), F.max(f.name).alias(f"{f.name}__max"), distinct.alias(f"{f.name}__d")]
    return out


def local_rows(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    """Wide rows that came to the driver, as a table."""
    aware = [{k: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in rows]
    return spark.createDataFrame(pa.Table.from_pylist(aware, to_arrow_schema(schema)))


def _as_text(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    # Decimals cast to plain notation with all their scale digits ("12.30").
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def per_column(wide: DataFrame) -> DataFrame:
    """A wide row as one row per column."""
    names = [n.removesuffix("__n") for n in wide.columns if n.endswith("__n")]
    parts = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.coalesce(f"{n}__n", F.lit(0))).alias("null_count"),
            _as_text(f"{n}__min", wide.schema[f"{n}__min"].dataType).alias("min_value"),
            _as_text(f"{n}__max", wide.schema[f"{n}__max"].dataType).alias("max_value"),
            F.theta_sketch_estimate(f"{n}__d").cast("bigint").alias("distinct_approx"),
        )
        for n in names
    ]
    return wide.select(F.inline(F.array(*parts)))


def column_profile(df: DataFrame) -> DataFrame:
    """Row count, NULL count, min, max (as text) and approximate distinct count
    of every column, in one aggregation pass over the table. Distinct counts
    are exact up to 16,384 values and within about 1% beyond."""
    return per_column(df.agg(*gathered(df.schema, 14, measures=True)))


def observed_write(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``path``, and return the wide row of what was written: it
    is gathered on the way, without another pass."""
    seen = Observation()
    wide = gathered(rows.schema)
    schema = rows.limit(0).agg(*wide).schema
    rows.observe(seen, *wide).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return local_rows(rows.sparkSession, [seen.get], schema)


def merged_wide(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One wide row from those stored at ``paths``. Columns that some lack count as NULL there."""
    rows = spark.read.option("mergeSchema", True).parquet(*paths)
    names = [n.removesuffix("__n") for n in rows.columns if n.endswith("__n")]
    return rows.agg(
        F.sum("_rows").alias("_rows"),
        *[a for n in names for a in (F.sum(f"{n}__n").alias(f"{n}__n"), F.min(f"{n}__min").alias(f"{n}__min"), F.max(f"{n}__max").alias(f"{n}__max"), F.theta_union_agg(f"{n}__d", LOAD_SKETCH).alias(f"{n}__d"))],
    )
