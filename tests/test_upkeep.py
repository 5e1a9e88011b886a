"""Validated reads, late-line catch-up, compaction and schema alignment."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assortment.plans import upkeep
from assortment.plans.incremental import sync_columns
from dates import PUBLISHED
from assortment.sources.lake import Lake

UTC = dt.timezone.utc


def test_validated_read_splits_every_row(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    lake = Lake(spark, root)
    out = str(tmp_path)
    result = upkeep.split_till_lines(spark, f"{root}/till_lines.parquet", lake.countries, lake.sku_master, out, PUBLISHED)
    total = lake.till_lines.count()
    assert result.count() == total
    clean = spark.read.parquet(f"{out}/till_lines_clean")
    bad = spark.read.parquet(f"{out}/till_lines_quarantine")
    assert clean.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= set(upkeep.VALIDATION_RULES)


def test_validated_read_rejects_a_changed_schema(spark, tmp_path):
    path = str(tmp_path / "till")
    spark.createDataFrame([(1, "x")], "tdt_num_line bigint, the_to_type string").write.parquet(path)
    with pytest.raises(upkeep.SchemaMismatchError):
        upkeep.read_till_lines_checked(spark, path)


def test_late_lines_mark_moves_only_after_the_write(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/till_lines.parquet")
    mark = dt.datetime(2024, 5, 31, tzinfo=UTC)
    first = upkeep.catch_up_late_lines(spark, lines, str(tmp_path), mark).collect()
    assert first and sum(r.new_lines for r in first) == lines.where(F.col("tdt_upd_date") > mark).select(
        "tdt_num_line").distinct().count()
    stored = upkeep.read_mark(spark, f"{tmp_path}/late_lines_mark", mark)
    assert stored == lines.agg(F.max("tdt_upd_date")).first()[0].astimezone(UTC)
    assert upkeep.catch_up_late_lines(spark, lines, str(tmp_path), mark).count() == 0


def test_two_late_line_loads_store_what_one_does(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/till_lines.parquet")
    mark = dt.datetime(2024, 5, 31, tzinfo=UTC)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    upkeep.catch_up_late_lines(spark, lines.where(F.col("tdt_upd_date") <= "2024-06-15"), two, mark)
    upkeep.catch_up_late_lines(spark, lines, two, mark)
    upkeep.catch_up_late_lines(spark, lines, one, mark)
    stored = [spark.read.parquet(f"{folder}/till_weeks") for folder in (one, two)]
    assert stored[0].count() > 0
    assert stored[0].exceptAll(stored[1]).count() == 0 and stored[1].exceptAll(stored[0]).count() == 0


def test_column_profile_counts_small_columns_exactly(spark):
    rows = spark.range(3000).selectExpr(
        "id", "cast(id % 90 as decimal(18,2)) as money", "timestamp_seconds(id % 99) as at", "if(id % 50 = 0, '', string(id % 50)) as name"
    )
    counts = {r.column_name: r.distinct_approx for r in upkeep.column_profile(rows).collect()}
    assert counts == {"id": 3000, "money": 90, "at": 99, "name": 50}


def test_compaction_keeps_the_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    lines = spark.read.parquet(f"{root}/till_lines.parquet")
    sku = spark.read.parquet(f"{root}/sku_master.parquet")
    out = upkeep.compact_till_lines(lines, sku, str(tmp_path / "compact"), lines_per_file=-(-lines.count() // 4))
    assert len(out.inputFiles()) == 4
    assert out.schema == lines.schema
    assert out.exceptAll(lines).count() == 0 and lines.exceptAll(out).count() == 0


def test_sync_columns_nulls_added_and_drops_removed(spark):
    old = spark.createDataFrame([("202401", 1, 2.0)], "week_id string, a int, gone double")
    new = T.StructType([T.StructField("week_id", T.StringType()), T.StructField("a", T.LongType()),
                        T.StructField("added", T.StringType())])
    rows = sync_columns(old, new).collect()
    assert sync_columns(old, new).schema == new
    assert [tuple(r) for r in rows] == [("202401", 1, None)]
