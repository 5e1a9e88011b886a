"""Table upkeep jobs on the till lines: validated read with quarantine,
late-line catch-up with a stored mark, compaction by model and week, and
per-column statistics."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assortment.functions import iso_week_id, utc_date, utc_year
from assortment.plans.incremental import cluster_table, rebuild_table
from assortment.plans.statistics import column_profile
from assortment.scope import Scope, iso_week_text
from assortment.sources.storage import publish, read_published, table_exists

TILL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("tdt_num_line", T.LongType()),
        T.StructField("sku_idr_sku", T.LongType()),
        T.StructField("but_idr_business_unit", T.LongType()),
        T.StructField("cnt_idr_country", T.LongType()),
        T.StructField("cur_idr_currency", T.LongType()),
        T.StructField("the_date_transaction", T.TimestampType()),
        T.StructField("tdt_date_to_ordered", T.TimestampType()),
        T.StructField("the_to_type", T.StringType()),
        T.StructField("f_pri_regular_sales_unit", T.DecimalType(18, 2)),
        T.StructField("f_to_tax_in", T.DecimalType(18, 2)),
        T.StructField("f_margin_estimate", T.DecimalType(18, 2)),
        T.StructField("f_qty_item", T.IntegerType()),
        T.StructField("tdt_upd_date", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
    ]
)


class SchemaMismatchError(ValueError):
    """A source lacks an expected column or has it with another type."""


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError("; ".join(problems))


def read_till_lines_checked(spark: SparkSession, path: str) -> DataFrame:
    """Read till lines with their expected schema, after failing unless the
    stored files hold every expected column with its type (an explicit schema
    alone would read a missing column as NULLs)."""
    check_schema(spark.read.parquet(path), TILL_LINES_SCHEMA)
    return spark.read.schema(TILL_LINES_SCHEMA).parquet(path)


VALIDATION_RULES = ("country", "currency", "sku", "type", "price", "future", "year")


def unknown_skus(till_lines: DataFrame, sku: DataFrame) -> DataFrame:
    """SKU ids on till lines that the SKU master lacks."""
    used = till_lines.where(F.col("sku_idr_sku").isNotNull()).select("sku_idr_sku").distinct()
    return used.join(sku.select("sku_idr_sku"), "sku_idr_sku", "left_anti")


def validate_till_lines(till_lines: DataFrame, countries: DataFrame, unknown: DataFrame, scope: Scope) -> DataFrame:
    """Each till line with ``is_valid`` and the first failing rule as ``reason``.
    ``unknown`` comes from :func:`unknown_skus`: few rows to join, none on a
    best-selling SKU."""
    ctry = countries.select(F.col("cnt_idr_country").alias("_ctry"), F.lit(True).alias("_ctry_ok")).distinct()
    cur = countries.select(F.col("cur_idr_currency").alias("_cur"), F.lit(True).alias("_cur_ok")).distinct()
    skus = unknown.select(F.col("sku_idr_sku").alias("_sku"))
    joined = (
        till_lines.join(ctry, F.col("cnt_idr_country") == F.col("_ctry"), "left")
        .join(cur, F.col("cur_idr_currency") == F.col("_cur"), "left")
        .join(skus, F.col("sku_idr_sku") == F.col("_sku"), "left")
    )
    limit = dt.datetime.combine(scope.as_of, dt.time(23, 59, 59), tzinfo=dt.timezone.utc)
    reason = (
        F.when(F.col("_ctry_ok").isNull(), "country")
        .when(F.col("_cur_ok").isNull(), "currency")
        .when(F.col("sku_idr_sku").isNull() | F.col("_sku").isNotNull(), "sku")
        .when(F.col("the_to_type").isNull(), "type")
        .when(F.col("f_pri_regular_sales_unit") < 0, "price")
        .when(F.col("the_date_transaction") > F.lit(limit), "future")
        .when(F.col("year") != utc_year("the_date_transaction"), "year")
    )
    return joined.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull()).drop(
        "_ctry", "_ctry_ok", "_cur", "_cur_ok", "_sku"
    )


def split_till_lines(
    spark: SparkSession, till_path: str, countries: DataFrame, sku: DataFrame, out: str, scope: Scope
) -> DataFrame:
    """Validated read: clean rows to ``out/till_lines_clean``, failing rows with
    their reason to ``out/till_lines_quarantine``. Returns line id, validity and
    reason, read from the two tables.

    Unknown SKU ids are stored first (``out/unknown_skus``), so that Spark knows
    how few they are and checks the lines without shuffling them.
    """
    lines = read_till_lines_checked(spark, till_path)
    unknown = rebuild_table(unknown_skus(lines, sku), f"{out}/unknown_skus")
    checked = validate_till_lines(lines, countries, unknown, scope)
    cols = [f.name for f in TILL_LINES_SCHEMA.fields]
    clean = rebuild_table(checked.where("is_valid").select(*cols), f"{out}/till_lines_clean")
    bad = rebuild_table(checked.where(~F.col("is_valid")).select(*cols, "reason"), f"{out}/till_lines_quarantine")
    return clean.select("tdt_num_line", F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason")).unionByName(
        bad.select("tdt_num_line", F.lit(False).alias("is_valid"), "reason")
    )


MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampType())])


def read_mark(spark: SparkSession, path: str, default: dt.datetime) -> dt.datetime:
    """The stored load mark, or ``default`` when none was stored yet."""
    if not table_exists(spark, path):
        return default
    row = read_published(spark, path, MARK_SCHEMA).agg(F.max("mark")).first()
    return _aware(row[0]) if row and row[0] is not None else default


def _aware(ts: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive local times; make them UTC-aware."""
    return ts.astimezone(dt.timezone.utc)


def late_lines_summary(till_lines: DataFrame, mark: dt.datetime) -> DataFrame:
    """Per ISO sale week touched by lines landed after ``mark``: new lines, those
    in weeks already closed at the mark, and their quantity."""
    mark_week = iso_week_text(mark.astimezone(dt.timezone.utc).date())
    new = (
        till_lines.where(F.col("tdt_upd_date") > F.lit(mark))
        .select("tdt_num_line", "the_date_transaction", "f_qty_item", "tdt_upd_date")
        .dropDuplicates()
        .withColumn("week_id", iso_week_id(utc_date("the_date_transaction")))
    )
    return new.groupBy("week_id").agg(
        F.count_distinct("tdt_num_line").alias("new_lines"),
        F.count_distinct(F.when(F.col("week_id") < mark_week, F.col("tdt_num_line"))).alias("late_lines"),
        F.sum("f_qty_item").cast("bigint").alias("qty"),
    )


def week_totals(till_lines: DataFrame, weeks: list[str]) -> DataFrame:
    """Distinct lines, units and local turnover of the given ISO sale weeks,
    and the last time that one of their lines landed."""
    lines = (
        till_lines.withColumn("week_id", iso_week_id(utc_date("the_date_transaction")))
        .where(F.col("week_id").isin(weeks))
        .select("week_id", "tdt_num_line", "cur_idr_currency", "f_qty_item", "f_to_tax_in", "tdt_upd_date")
        .dropDuplicates()
    )
    return lines.groupBy("week_id", "cur_idr_currency").agg(
        F.count_distinct("tdt_num_line").alias("lines"),
        F.sum("f_qty_item").cast("bigint").alias("units"),
        F.sum("f_to_tax_in").cast("decimal(28,2)").alias("turnover"),
        F.max("tdt_upd_date").alias("loaded_to"),
    )


def catch_up_late_lines(
    spark: SparkSession, till_lines: DataFrame, out: str, default_mark: dt.datetime
) -> DataFrame:
    """Load lines landed after the stored mark, whatever their sale date.

    Each week that they touch is recomputed from all its lines and rewritten in
    ``out/till_weeks`` (dynamic partition overwrite on ``week_id``), so several
    loads store what one would. The new mark (the latest landing time loaded)
    is stored only after that write commits, so a stop before it reuses the old
    mark and the rerun rewrites the same weeks. Returns the new lines per week.
    """
    mark_path = f"{out}/late_lines_mark"
    mark = read_mark(spark, mark_path, default_mark)
    summary = late_lines_summary(till_lines, mark)
    found = f"{out}/late_lines/after_{mark:%Y%m%dT%H%M%S%f}"
    publish(summary, found, "overwrite")
    summary = read_published(spark, found, summary.schema)
    weeks = [r.week_id for r in summary.select("week_id").collect()]  # at most the calendar's weeks
    if weeks:
        totals = week_totals(till_lines, weeks)
        table = f"{out}/till_weeks"
        publish(totals, table, "append_partitions", partition_by=("week_id",))
        new_mark = read_published(spark, table, totals.schema).agg(F.max("loaded_to")).first()[0]
        publish(spark.createDataFrame([(new_mark,)], MARK_SCHEMA), mark_path, "overwrite")
    return summary


#: Till lines per file of the compacted table: a few hundred megabytes.
LINES_PER_FILE = 4_000_000


def compact_till_lines(till_lines: DataFrame, sku: DataFrame, target: str, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """Rewrite till lines clustered on (model, sale week) with a Z-order key, so
    per-file min/max of model and date are narrow. Rows and columns unchanged.

    The number of files follows the number of lines. The bounds of the key come
    from the SKU master and one column of the lines, before any join.
    """
    day = F.unix_date(utc_date("the_date_transaction"))
    size = till_lines.agg(F.count("*").alias("lines"), F.min(day).alias("first"), F.max(day).alias("last")).first()
    top = sku.agg(F.max("mdl_num_model_r3")).first()[0]
    bounds = {"_model": (-1, top or 0), "_week": ((size["first"] or 0) // 7, (size["last"] or 0) // 7)}
    partitions = max(1, -(-size["lines"] // lines_per_file))
    models = sku.select("sku_idr_sku", F.col("mdl_num_model_r3").alias("_model"))
    keyed = till_lines.join(models, "sku_idr_sku", "left").withColumn(
        "_week", F.unix_date(utc_date("the_date_transaction")).cast("bigint") / F.lit(7)
    ).withColumn("_week", F.floor("_week")).withColumn("_model", F.coalesce("_model", F.lit(-1)))
    clustered = cluster_table(keyed, ("_model", "_week"), partitions, bounds=bounds).sortWithinPartitions("_model", "the_date_transaction")
    cols = till_lines.columns
    publish(clustered.select(*cols), target, "overwrite")
    return read_published(till_lines.sparkSession, target, till_lines.schema).select(*cols)


def store_column_profile(df: DataFrame, target: str) -> DataFrame:
    """Compute the statistics and store them beside the table."""
    stats = column_profile(df)
    publish(stats, target, "overwrite")
    return read_published(df.sparkSession, target, stats.schema)
