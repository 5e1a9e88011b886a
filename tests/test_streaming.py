"""Streams give the batch result, and a restart neither loses nor double-counts rows."""

from pyspark.sql import functions as F

from assortment.operators import web
from dates import PUBLISHED
from assortment.streaming import feeds


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_event_funnel_restarts_without_loss_or_double_count(spark, data_dir, tmp_path):
    events = spark.read.parquet(f"{data_dir}/sf0.01/web_events.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = events.where(F.col("month") <= 3)
    _land(first, landing)
    feeds.stream_web_funnel(spark, landing, out)
    # Later files: the rest, plus exact repeats of rows already counted.
    _land(events.where(F.col("month") > 3), landing)
    _land(first.limit(50), landing)
    got = feeds.stream_web_funnel(spark, landing, out)
    expected = feeds.funnel_counts(feeds.funnel_rows(events.dropDuplicates())).select(
        "productSKU", "country", "event_date", "views", "purchases", "visits"
    )
    assert _rows(got) == _rows(expected)


def test_till_daily_sales_updates_old_days_from_late_lines(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/till_lines.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    mark = "2023-06-01"
    _land(lines.where(F.col("tdt_upd_date") < mark), landing)
    feeds.stream_till_daily_sales(spark, landing, out)
    _land(lines.where(F.col("tdt_upd_date") >= mark), landing)
    got = feeds.stream_till_daily_sales(spark, landing, out)
    expected = feeds.till_daily_sales(feeds.till_daily_rows(lines.dropDuplicates())).select(
        "but_idr_business_unit", "cur_idr_currency", "sale_date", "turnover", "units", "lines"
    )
    assert _rows(got) == _rows(expected)


def test_session_streams_equal_batch(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.01/web_sessions.parquet"
    sessions = spark.read.parquet(path)
    flat = feeds.stream_flatten_sessions(spark, path, str(tmp_path / "flat"), PUBLISHED)
    assert _rows(flat) == _rows(web.flatten_sessions(sessions, PUBLISHED))
    delays = feeds.stream_landing_delays(spark, path, str(tmp_path / "delay"))
    assert _rows(delays) == _rows(feeds.landing_delays(sessions).select(*delays.columns))
