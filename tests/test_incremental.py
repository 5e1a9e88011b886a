"""Weekly loads: history and current split, reruns, resumption and full refresh."""

import datetime as dt
import threading

from pyspark.sql import functions as F

from assortment.plans import incremental, jobs
from assortment.plans.incremental import BATCH_COLUMN, Batch, WeeklyTable, load_weekly, read_weekly, replaced_batches, stored_batches, weekly_statistics
from dates import PUBLISHED
from assortment.plans.refresh import Refresh
from assortment.plans.statistics import column_profile
from assortment.scope import iso_week_text
from assortment.sources.lake import Lake
from assortment.sources.storage import publish


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_history_and_current_split_at_the_cutoff_week(spark, data_dir, tmp_path):
    scope = PUBLISHED
    run = Refresh(spark, Lake(spark, f"{data_dir}/sf0.001"), str(tmp_path), scope)
    view = run.store_coverage()
    table = WeeklyTable(str(tmp_path), "store_coverage")
    history = read_weekly(spark, table, view.schema).where(F.col("week_id") < scope.cutoff_week)
    hist_weeks = {r.week_id for r in spark.read.parquet(table.history).select("week_id").distinct().collect()}
    cur_weeks = {r.week_id for r in spark.read.parquet(table.current).select("week_id").distinct().collect()}
    assert hist_weeks and cur_weeks and not hist_weeks & cur_weeks
    assert max(hist_weeks) < scope.cutoff_week <= min(cur_weeks)
    assert history.count() == view.where(F.col("week_id") < scope.cutoff_week).count()


def test_rerun_changes_nothing(spark, data_dir, tmp_path):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    first = _rows(Refresh(spark, lake, str(tmp_path), PUBLISHED).offline_sales())
    second = _rows(Refresh(spark, lake, str(tmp_path), PUBLISHED).offline_sales())
    assert first == second


def test_weekly_runs_equal_a_full_refresh(spark, data_dir, tmp_path):
    """Store coverage and the web funnel use no run-date rates, so a run one
    week later on top of an earlier run equals a full rebuild."""
    lake = Lake(spark, f"{data_dir}/sf0.01")
    scope = PUBLISHED
    earlier = scope.with_as_of(scope.as_of - dt.timedelta(days=21))
    inc, full = str(tmp_path / "inc"), str(tmp_path / "full")
    Refresh(spark, lake, inc, earlier).store_coverage()
    Refresh(spark, lake, inc, earlier).web_funnel()
    stepped_cov = Refresh(spark, lake, inc, scope).store_coverage()
    stepped_funnel = Refresh(spark, lake, inc, scope).web_funnel()
    cov_hist = _rows(stepped_cov.where(F.col("week_id") < earlier.cutoff_week))
    rebuilt = Refresh(spark, lake, full, scope, full_refresh=True)
    assert cov_hist == _rows(rebuilt.store_coverage().where(F.col("week_id") < earlier.cutoff_week))
    assert _rows(stepped_cov) == _rows(rebuilt.store_coverage())
    assert _rows(stepped_funnel) == _rows(rebuilt.web_funnel())


def test_retried_load_does_not_duplicate_weeks(spark, tmp_path):
    scope = PUBLISHED
    rows = spark.createDataFrame(
        [("202401", 1), ("202402", 2), ("202420", 3), ("202425", 4)], "week_id string, v int"
    )
    table = WeeklyTable(str(tmp_path), "t")
    first = _rows(load_weekly(spark, table, lambda mark: rows, scope))
    again = _rows(load_weekly(spark, table, lambda mark: rows, scope))
    assert first == again == _rows(rows)
    refreshed = load_weekly(spark, table, lambda mark: rows, scope, full_refresh=True)
    assert _rows(refreshed) == _rows(rows)


def test_day_marked_ingest_loads_only_later_landing_days(spark, data_dir, tmp_path):
    events = spark.read.parquet(f"{data_dir}/sf0.01/web_events.parquet")
    early = str(tmp_path / "early")
    landing = F.make_date("year", "month", "day")
    events.where(landing <= F.lit(dt.date(2023, 6, 30))).write.parquet(f"{early}/web_events.parquet")
    out = str(tmp_path / "out")
    first_scope = PUBLISHED.with_as_of(dt.date(2023, 7, 2))
    first = Refresh(spark, Lake(spark, early), out, first_scope).web_events().count()
    later = Refresh(spark, Lake(spark, f"{data_dir}/sf0.01"), out, PUBLISHED)
    total = later.web_events()
    kept = events.where((F.col("year") >= 2022) & F.col("event_name").isin("product.page_display", "product.purchased"))
    mark = spark.read.parquet(f"{early}/web_events.parquet").where(
        F.col("event_name").isin("product.page_display", "product.purchased")).agg(F.max(landing)).first()[0]
    assert total.count() == first + kept.where(landing > F.lit(mark)).count()
    stamps = {r[0] for r in total.select("_processing_time").distinct().collect()}
    assert len(stamps) == 2
    rebuilt = Refresh(spark, Lake(spark, f"{data_dir}/sf0.01"), out, PUBLISHED, full_refresh=True).web_events()
    assert rebuilt.count() == kept.count()


def test_visits_consolidate_only_rows_stamped_after_the_mark(spark, data_dir, tmp_path):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path)
    earlier = PUBLISHED.with_as_of(dt.date(2024, 6, 23))
    run = Refresh(spark, lake, out, earlier)
    first = run.visits(run.ga_sessions(), run.web_events()).count()
    again = Refresh(spark, lake, out, PUBLISHED)
    visits = again.visits(again.ga_sessions(), again.web_events())
    # Nothing landed after the first load's days, so nothing new is consolidated.
    assert visits.count() == first


def test_stepped_dashboard_equals_a_rebuild_where_run_date_inputs_do_not_enter(spark, data_dir, tmp_path):
    """Weekly runs keep history as loaded; columns that do not depend on the
    run date (rates, review snapshot) match a full rebuild. Euro countries
    only, as other currencies take the run date's rate."""
    lake = Lake(spark, f"{data_dir}/sf0.01")
    scope = PUBLISHED
    earlier = scope.with_as_of(scope.as_of - dt.timedelta(days=21))
    stepped_out, full_out = str(tmp_path / "stepped"), str(tmp_path / "full")
    Refresh(spark, lake, stepped_out, earlier, full_refresh=True).run()
    stepped = Refresh(spark, lake, stepped_out, scope).run()
    rebuilt = Refresh(spark, lake, full_out, scope, full_refresh=True).run()
    cols = ["mdl_num_model_r3", "week_id", "cnt_country_code", "ca_offline_euro", "qty_item_offline", "count_stores",
            "impact_co2", "product_qty_digital", "product_revenue_digital", "has_product_view",
            "has_product_purchase", "flag_lifestage1"]
    euro = F.col("cnt_country_code").isin("FR", "DE", "ES", "IT", "BE", "NL", "PT")
    assert _rows(stepped.where(euro).select(*cols)) == _rows(rebuilt.where(euro).select(*cols))
    weeks = {r.week_id for r in stepped.select("week_id").distinct().collect()}
    assert weeks == {r.week_id for r in rebuilt.select("week_id").distinct().collect()}


def test_a_load_after_a_schema_change_keeps_the_old_weeks(spark, tmp_path):
    old = spark.createDataFrame([("202401", 1, 0), ("202402", 2, 0)], "week_id string, v int, gone int")
    new = [("202402", 9, "x"), ("202410", 3, "x"), ("202425", 4, "x")]
    expected = [("202401", 1, None), ("202402", 2, None), ("202410", 3, "x"), ("202425", 4, "x")]
    for kind, files_kept in (("int", True), ("string", False)):
        table = WeeklyTable(str(tmp_path), kind)
        load_weekly(spark, table, lambda mark: old, PUBLISHED)
        changed = spark.createDataFrame(new, "week_id string, v int, added string").withColumn("v", F.col("v").cast(kind))
        view = load_weekly(spark, table, lambda mark: changed, PUBLISHED)
        assert view.schema["v"].dataType.simpleString() == kind
        assert _rows(view.withColumn("v", F.col("v").cast("int"))) == expected
        assert (replaced_batches(spark, table) == []) == files_kept


def test_a_load_writes_new_files_alone_until_small_batches_are_merged(spark, tmp_path):
    """Ten weekly runs over made-up rows of 300 models: settled files stay, and a model is in few of them."""
    table = WeeklyTable(str(tmp_path), "t")
    weeks = [f"2024{w:02d}" for w in range(1, 22)]
    rows = spark.range(300).select(F.col("id").alias("m"), F.explode(F.array(*map(F.lit, weeks))).alias("week_id"), F.lit("x").alias("s"))
    before = {}
    for run in range(10):
        scope = PUBLISHED.with_as_of(dt.date(2024, 4, 14) + dt.timedelta(days=7 * run))
        view = load_weekly(spark, table, lambda mark: rows.where(F.col("week_id") <= F.lit(iso_week_text(scope.as_of))), scope, cluster_by=("m",))
        files = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "t_history").rglob("*.parquet")}
        assert before.items() <= files.items()
        before = files
    assert len(stored_batches(spark, table.history)) == 3 and len(replaced_batches(spark, table)) == 8
    assert _rows(view) == _rows(rows)
    stats = {r["column_name"]: r for r in weekly_statistics(spark, table).collect()}
    full = {r["column_name"]: r for r in column_profile(view).collect()}  # one scan of the whole table
    assert stats == full


def test_a_filter_on_the_model_skips_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_FILE", 100)
    table = WeeklyTable(str(tmp_path), "t")
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("m"), F.lit("202401").alias("week_id"))
    load_weekly(spark, table, lambda mark: rows, PUBLISHED, cluster_by=("m",))
    spans = spark.read.parquet(table.history).groupBy(F.input_file_name()).agg(F.min("m"), F.max("m")).collect()
    assert len(spans) == 10
    assert sum(low <= 500 <= high for _, low, high in spans) == 1


def test_a_load_stopped_between_its_writes_shows_each_week_once(spark, tmp_path):
    rows = spark.createDataFrame([("202401", 1), ("202402", 2), ("202405", 3), ("202425", 4)], "week_id string, v int")
    table = WeeklyTable(str(tmp_path), "t")
    load_weekly(spark, table, lambda mark: rows, PUBLISHED.with_as_of(dt.date(2024, 2, 20)))
    closed = rows.where("week_id = '202405'").withColumn(BATCH_COLUMN, F.lit(Batch("202402", "202405").name))
    publish(closed, table.history, "append_partitions", partition_by=(BATCH_COLUMN,))
    assert _rows(read_weekly(spark, table, rows.schema)) == _rows(rows)


def test_a_job_continues_in_its_folder(spark, data_dir, tmp_path):
    """Of feeds that grew since the first call, a second one adds only the new landing days."""
    events = spark.read.parquet(f"{data_dir}/sf0.001/web_events.parquet")
    early, out = str(tmp_path / "early"), str(tmp_path / "out")
    events.where(F.make_date("year", "month", "day") <= F.lit(dt.date(2023, 6, 30))).write.parquet(f"{early}/web_events.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/web_sessions.parquet").where("year < 2023").write.parquet(f"{early}/web_sessions.parquet")
    first = jobs.visit_consolidation_ingest(spark, early, out=out).count()
    second = jobs.visit_consolidation_ingest(spark, f"{data_dir}/sf0.001", out=out).count()
    again = jobs.visit_consolidation_ingest(spark, f"{data_dir}/sf0.001", out=out).count()
    assert first < second == again == jobs.visit_consolidation_ingest(spark, f"{data_dir}/sf0.001").count()


def test_loads_that_do_not_need_each_other_run_together(spark, tmp_path, monkeypatch):
    """Each of the first loads of a run waits until all of them have begun."""
    first = ("offline_sales", "store_coverage", "lifestage_weeks", "online_sales", "ga_sessions", "web_events")
    begun = threading.Barrier(len(first), timeout=20)
    for name in first:
        monkeypatch.setattr(Refresh, name, lambda self, name=name: (begun.wait(), name)[1])
    for name in ("visits", "funnel", "digital", "enrichment", "dashboard"):
        monkeypatch.setattr(Refresh, name, lambda self, *read, name=name: (name, *read))
    digital = ("digital", "online_sales", ("funnel", ("visits", "ga_sessions", "web_events")))
    done = Refresh(spark, Lake(spark, str(tmp_path)), str(tmp_path), PUBLISHED).run()
    assert done == ("dashboard", ("enrichment", "offline_sales", "store_coverage"), "lifestage_weeks", digital)
