"""Streaming versions of the web and till feeds.

Sources are read with ``readStream`` from the lake path where files land;
each job runs with ``trigger(availableNow=True)`` (process what has landed,
then stop) or a processing-time trigger, and keeps its progress in a
checkpoint folder under the shared storage root, so a restart after a stop
neither loses nor double-counts rows.

Results that must be exact over all rows seen so far (distinct counts,
deduplicated sums) are kept with an *upsert by day* pattern instead of
in-memory streaming state: each micro-batch appends its not-yet-seen rows to
a row store partitioned by day, then recomputes the touched days from that
store and overwrites those partitions of the result. The store lives on
the shared file system, so it survives executor loss, and a late row simply
makes its old day recomputed. A micro-batch that is replayed after a failure
finds its rows already stored and rewrites the same partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assortment.functions import digits_to_bigint, utc_date
from assortment.operators import web
from assortment.operators.sales import OFFLINE
from assortment.scope import Scope
from assortment.sources.storage import publish, read_published


def stream_path(path: str) -> str:
    """A lake table path usable by the streaming file source: a folder as is, a
    single file as a one-file glob (the source lists a folder or a pattern)."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


#: Files that a micro-batch takes up at most: enough for a backlog to be read in few batches.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream a lake table, a bounded number of files per micro-batch."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(path))


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything that has landed, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_row", F.xxhash64(*[F.col(c) for c in df.columns]))


PERIOD_COLUMN = "period_part"
PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}


def upsert_days(
    batch: DataFrame,
    store: str,
    result: str,
    day_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    period: str = "day",
) -> None:
    """Add the batch's unseen rows to the row store, then recompute the
    periods they touch into the result table (dynamic partition overwrite).

    Both tables are partitioned by the ``period`` (day or month) of
    ``day_col``: a micro-batch reads and rewrites only the periods its rows
    fall in, so a late row costs the recomputation of its own day.
    """
    spark = batch.sparkSession
    period_of = F.date_format(F.col(day_col), PERIOD_FORMATS[period])
    rows = _row_key(batch.dropDuplicates()).withColumn(PERIOD_COLUMN, period_of).persist()
    try:
        # The periods of one micro-batch: a short list that prunes partitions.
        periods = [r[0] for r in rows.select(PERIOD_COLUMN).distinct().collect()]
        if not periods:
            return
        schema = rows.schema
        stored = read_published(spark, store, schema).where(F.col(PERIOD_COLUMN).isin(periods))
        same = reduce(
            lambda a, b: a & b,
            [rows[c].eqNullSafe(stored[c]) for c in rows.columns if c not in ("_row", PERIOD_COLUMN)],
            rows["_row"] == stored["_row"],
        )
        unseen = rows.join(stored, same, "left_anti")
        publish(unseen, store, "append", partition_by=(PERIOD_COLUMN,))
        touched = read_published(spark, store, schema).where(F.col(PERIOD_COLUMN).isin(periods))
        recomputed = aggregate(touched.drop("_row", PERIOD_COLUMN)).withColumn(PERIOD_COLUMN, period_of)
        publish(recomputed, result, "append_partitions", partition_by=(PERIOD_COLUMN,), sort_by=(day_col,))
    finally:
        rows.unpersist()


def _result_schema(probe: DataFrame) -> StructType:
    return StructType(list(probe.schema.fields) + [StructField(PERIOD_COLUMN, StringType(), True)])


# -- web events funnel -------------------------------------------------------------

FUNNEL_EVENTS = {"product.page_display": "view", "product.purchased": "purchase"}


def funnel_rows(events: DataFrame) -> DataFrame:
    """Product view and purchase events with a numeric product and the UTC event day."""
    return (
        events.where(F.col("event_name").isin(list(FUNNEL_EVENTS)))
        .withColumn("productSKU", digits_to_bigint(F.col("product_id"), signed=False))
        .where(F.col("productSKU").isNotNull())
        .withColumn("event_date", utc_date("event_time"))
    )


def funnel_counts(rows: DataFrame) -> DataFrame:
    """Distinct view rows, purchase rows and visits per product, country and day."""
    return rows.groupBy("productSKU", F.col("partition_0").alias("country"), "event_date").agg(
        F.count(F.when(F.col("event_name") == "product.page_display", 1)).alias("views"),
        F.count(F.when(F.col("event_name") == "product.purchased", 1)).alias("purchases"),
        F.count_distinct("visit_id").alias("visits"),
    )


def stream_web_funnel(spark: SparkSession, events_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep daily product views, purchases and visits up to date from the event stream."""
    store, result = f"{out}/funnel_rows", f"{out}/funnel_daily"
    stream = funnel_rows(read_stream(spark, events_path, files_per_batch))
    writer = stream.writeStream.foreachBatch(
        lambda batch, _id: upsert_days(batch, store, result, "event_date", funnel_counts)
    )
    run_available(writer, f"{out}/_checkpoints/funnel")
    probe = funnel_counts(funnel_rows(spark.read.parquet(events_path)).limit(0))
    schema = _result_schema(probe)
    return read_published(spark, result, schema).select(
        "productSKU", "country", "event_date", "views", "purchases", "visits"
    )


# -- session flattening ----------------------------------------------------------------


def stream_flatten_sessions(spark: SparkSession, sessions_path: str, out: str, scope: Scope, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append flattened session rows to a Parquet sink as sessions land.

    The file sink commits each micro-batch in its own log, so a restart
    resumes after the last committed batch and readers see each row once.
    """
    sink = f"{out}/ga_sessions_flat"
    stream = web.flatten_sessions(read_stream(spark, sessions_path, files_per_batch), scope)
    run_available(stream.writeStream.format("parquet").option("path", sink), f"{out}/_checkpoints/sessions")
    return spark.read.parquet(sink).select(*web.FEED_COLUMNS)


# -- till lines daily sales -----------------------------------------------------------------


def till_daily_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("the_to_type") == OFFLINE).withColumn("sale_date", utc_date("the_date_transaction"))


def till_daily_sales(rows: DataFrame) -> DataFrame:
    """Local-currency turnover, units and distinct lines per store, currency and day."""
    return rows.groupBy("but_idr_business_unit", "cur_idr_currency", "sale_date").agg(
        F.sum("f_to_tax_in").cast("decimal(28,2)").alias("turnover"),
        F.sum("f_qty_item").cast("bigint").alias("units"),
        F.count_distinct("tdt_num_line").alias("lines"),
    )


def stream_till_daily_sales(spark: SparkSession, till_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep daily turnover and units per store up to date as till lines land;
    a line landing weeks late recomputes its own (old) day."""
    store, result = f"{out}/till_rows", f"{out}/till_daily"
    stream = till_daily_rows(read_stream(spark, till_path, files_per_batch))
    writer = stream.writeStream.foreachBatch(
        lambda batch, _id: upsert_days(batch, store, result, "sale_date", till_daily_sales)
    )
    run_available(writer, f"{out}/_checkpoints/till_daily")
    schema = _result_schema(till_daily_sales(till_daily_rows(spark.read.parquet(till_path)).limit(0)))
    return read_published(spark, result, schema).select(
        "but_idr_business_unit", "cur_idr_currency", "sale_date", "turnover", "units", "lines"
    )


# -- landing delay monitor --------------------------------------------------------------------


def landing_delays(sessions: DataFrame) -> DataFrame:
    """Sessions, late sessions, invalid dates and the largest delay per landing day and country."""
    landing = web.landing_date()
    session_day = F.try_to_date(F.col("date"), "yyyyMMdd")
    rows = sessions.select(landing.alias("landing_date"), F.col("partition_0").alias("country"), session_day.alias("_d"))
    return rows.groupBy("landing_date", "country").agg(
        F.count("*").alias("sessions"),
        F.count(F.when(F.col("_d") < F.col("landing_date"), 1)).alias("late_sessions"),
        F.count(F.when(F.col("_d").isNull(), 1)).alias("invalid_dates"),
        F.max(F.datediff("landing_date", "_d")).cast("int").alias("max_delay_days"),
    )


def stream_landing_delays(spark: SparkSession, sessions_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming aggregation of landing delays; the running state is kept in
    the checkpoint's state store and the full (small) table is rewritten per
    micro-batch."""
    result = f"{out}/session_landing_delay"
    stream = landing_delays(read_stream(spark, sessions_path, files_per_batch))
    writer = stream.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _id: publish(batch, result, "overwrite")
    )
    run_available(writer, f"{out}/_checkpoints/landing_delay")
    return spark.read.parquet(result).select(
        "landing_date", "country", "sessions", "late_sessions", "invalid_dates", "max_delay_days"
    )
