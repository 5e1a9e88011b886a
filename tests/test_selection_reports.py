"""Reports on the range and the history, and scores of a selection, on small rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from assortment.operators import scoring
from assortment.plans import jobs
from assortment.scope import RUN_DATE, iso_week_text

UTC = dt.timezone.utc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _dashboard(spark, rows):
    """Made-up dashboard rows: model, country, week, turnover, online turnover, rating, product tree."""
    full = [(str(m), c, w, "d", Decimal(1), Decimal(t), Decimal(t), 10 * m, 1, Decimal(1), Decimal(o) if o is not None else None, 5, r, 2, Decimal(1), 4, 1, 1, tree) for m, c, w, t, o, r, tree in rows]
    return spark.createDataFrame(full, """mdl_num_model_r3 string, cnt_country_code string, week_id string, dsm_code string, euro_unit_price decimal(38,18), ca_offline_euro decimal(38,6),
        margin_offline_euro decimal(38,6), qty_item_offline bigint, product_qty_digital bigint, product_margin_digital decimal(38,6), product_revenue_digital decimal(38,6), nb_view bigint,
        av_rate double, count_stores bigint, impact_co2 decimal(30,4), has_product_view bigint, has_product_purchase bigint, flag_lifestage1 int, sector_purch_label string""")


def test_department_ranks_ignore_other_departments(spark):
    kpis = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 9.0), (5, None), (6, 2.0)], "mdl_num_model_r3 bigint, exit_rate double")
    kpis = kpis.selectExpr("*", "exit_rate as turnover_per_store", "exit_rate as rating", "exit_rate as sustainability", "exit_rate as conversion")
    tree = spark.createDataFrame([("A", 1), ("A", 2), ("A", 3), ("A", 3), ("A", 5), ("A", 6), ("B", 3), ("B", 4), (None, 4)], "departement_purch_id string, mdl_num_model_r3 bigint")
    got = scoring.department_scores(kpis, tree).select("departement_purch_id", "mdl_num_model_r3", "score_exit_rate", "global_score", "department_rank")
    expected = {("A", 1): (0.0, 4), ("A", 2): (10 / 3, 2), ("A", 3): (10.0, 1), ("A", 5): (None, None), ("A", 6): (10 / 3, 2), ("B", 3): (0.0, 2), ("B", 4): (10.0, 1)}
    found = {(r[0], r[1]): r for r in got.collect()}
    assert found.keys() == expected.keys()
    for key, (score, rank) in expected.items():
        assert (found[key][2], found[key][4]) == (score, rank)
        assert found[key][3] == (pytest.approx(score) if score is not None else None)


def test_scores_follow_the_selection_and_read_stored_sums_alone(spark, tmp_path):
    rows = [(m, c, w, m * (1 if c == "FR" else 10 - 2 * m), 1, float(m), "x" if m < 3 else "y") for m in (1, 2, 3) for c in ("FR", "DE") for w in ("202401", "202402")]
    dash = _dashboard(spark, rows + rows[:2])
    missing = [c for c in jobs.marts.TREE_COLUMNS if c not in dash.columns]
    jobs.store_selection_sums(dash.withColumns({c: F.lit("t") for c in missing}), str(tmp_path))

    def turnover(**selection):
        return {r["mdl_num_model_r3"]: (r["turnover_per_store"], r["score_turnover"]) for r in jobs.score_selection(spark, str(tmp_path), **selection).collect()}

    assert turnover(countries=["FR"]) == {1: (0.5, 0.0), 2: (1.0, 5.0), 3: (1.5, 10.0)}
    assert turnover(countries=["DE"]) == {1: (4.0, 0.0), 2: (6.0, 5.0), 3: (6.0, 5.0)}
    assert turnover(countries=["FR"], models=[1, 3], last_week="202401") == {1: (0.5, 0.0), 3: (1.5, 10.0)}
    assert set(turnover(hierarchy={"sector_purch_label": ["y"]})) == {3}


def test_jobs_cover_sales_of_today_by_default(spark, data_dir, tmp_path, monkeypatch):
    """A made-up sale of this moment, beside the given tables."""
    monkeypatch.delenv(RUN_DATE)
    root = f"{data_dir}/sf0.001"
    for name in ("countries", "sku_master"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    now = dt.datetime.now(UTC)
    spark.read.parquet(f"{root}/fx_rates.parquet").limit(0).write.parquet(f"{tmp_path}/fx_rates.parquet")
    line = spark.read.parquet(f"{root}/till_lines.parquet").where("the_to_type = 'offline' and cur_idr_currency is not null").join(
        spark.read.parquet(f"{root}/countries.parquet").where("cnt_country_code = 'FR'"), ["cnt_idr_country", "cur_idr_currency"], "left_semi").limit(1)
    line.withColumns({"the_date_transaction": F.lit(now), "year": F.lit(now.year)}).write.parquet(f"{tmp_path}/till_lines.parquet")
    assert [r["week_id"] for r in jobs.till_sales_weekly(spark, str(tmp_path)).collect()] == [iso_week_text(now.date())]
