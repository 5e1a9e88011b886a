"""Reports that compare models, stores, words and half-years, on small rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from assortment.operators import reconciliation, review_terms, scoring, web
from assortment.scope import Scope
from dates import PUBLISHED

UTC = dt.timezone.utc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_visit_passes_over_what_it_sees_and_never_buys(spark):
    feeds = [
        ("v1", "1", "product_view"), ("v1", "1", "product_view"), ("v1", "2", "product_purchase"), ("v1", "2", "product_purchase"), ("v1", "0003", "product_purchase"),
        ("v2", "1", "product_view"), ("v3", "1", "product_purchase"), ("v3", "1", "product_view"), ("v3", "2", "product_view"), ("v3", "(not set)", "product_purchase"),
        (None, "1", "product_view"), (None, "9", "product_purchase"),
    ]
    visits = web.visit_models(spark.createDataFrame(feeds, "visitUniqueId string, productSKU string, action_label string"))
    assert _rows(web.bought_instead(visits)) == [(1, 2, 1, 2, 0.5), (1, 3, 1, 2, 0.5), (2, 1, 1, 1, 1.0)]


def _sku(spark, rows):
    return spark.createDataFrame(rows, "sku_idr_sku bigint, mdl_num_model_r3 bigint, org_fa int, unv_label string, dpt_label string, dsm_code string")


def test_words_of_low_notes(spark):
    """Made-up reviews: model 1 in a department, 2 without a label in the tree, 3 outside the tree."""
    reviews = [
        ("1", 1, "Été", "ÉTÉ, e\u0301te\u0301! 2x cassé", None), (" 01", 5, None, "cassé-neuf", None), ("1", 4, "x", "", None), ("1", 3, None, "42 ...", None),
        ("2", 5, None, "bon", None), ("3", 2, "a", "a", None), ("1", None, "skipped", "a", None), ("1", 1, "skipped", "a", dt.datetime(2024, 1, 1)), ("1-XL", 1, "skipped", "a", None),
    ]
    got = review_terms.low_note_review_terms(
        spark.createDataFrame(reviews, "product_code string, note int, title string, body string, unpublished_at timestamp"),
        _sku(spark, [(1, 1, 1, "U", "D", None), (2, 2, 1, "U", None, None), (3, 3, 2, "U", "D", None)]),
    )
    assert _rows(got) == sorted([
        ("D", "été", 1, 1, 4.0), ("D", "e\u0301te\u0301", 1, 1, 4.0), ("D", "x", 2, 1, 2.0), ("D", "cassé", 2, 1, 2.0), ("D", "neuf", 1, 0, 0.0),
        (None, "bon", 1, 0, None), ("UNKNOWN", "a", 1, 1, 1.0),
    ], key=str)


def test_every_line_has_the_first_outcome_that_applies(spark):
    """Made-up lines, one for each reason."""
    day, late = dt.datetime(2024, 1, 3, tzinfo=UTC), dt.datetime(2024, 7, 1, tzinfo=UTC)
    till = [
        (1, day, 1, 1, 1, "offline"), (1, day, 1, 1, 1, "offline"), (1, day, 1, 1, 1, "offline"), (2, late, 1, 1, 1, "return"), (3, late, 9, 1, 1, "offline"), (4, day, 2, 9, 1, "offline"),
        (5, day, 1, 9, 7, "offline"), (6, day, 1, 1, 7, "offline"), (7, day, 1, 3, 1, "offline"), (8, day, 1, 1, 2, "offline"), (9, day, 1, None, 1, "offline"), (10, day, None, 1, 1, None),
    ]
    delivered = [
        (1, day, 1, 1, 1, "HomeDelivery", 5), (2, day + dt.timedelta(days=7), 1, 1, 1, "HomeDelivery", 5), (3, day, 1, 1, 1, "HomeDelivery", 6), (4, day, 1, 1, 1, None, 5),
        (5, day + dt.timedelta(days=14), 1, 1, 1, "DigitalInStore", 5), (6, day, 1, 1, 2, "HomeDelivery", None), (7, day + dt.timedelta(days=14), 1, 1, 1, "Marketplace", 5),
    ]
    common = "the_date_transaction timestamp, cnt_idr_country bigint, cur_idr_currency bigint, sku_idr_sku bigint"
    one = "cast(2 as decimal(18,2)) as f_to_tax_in"
    countries = spark.createDataFrame([(1, "FR", 1, "EUR"), (2, "US", 2, "USD"), (3, "SE", 3, "SEK")], "cnt_idr_country bigint, cnt_country_code string, cur_idr_currency bigint, cur_code_currency string")
    got = reconciliation.dashboard_sales_reconciliation(
        spark.createDataFrame(till, f"tdt_num_line bigint, {common}, the_to_type string").selectExpr("*", one),
        spark.createDataFrame(delivered, f"dlv_num_line bigint, {common}, rdt_reallocated_digital_type string, but_idr_business_unit_economical bigint").selectExpr("*", one),
        _sku(spark, [(1, 1, 1, None, None, None), (2, 2, 1, None, None, None)]), countries,
        spark.createDataFrame([], "from_currency string, to_currency string, rate_type string, rate decimal(18,6), base decimal(18,6), start_date date, end_date date"),
        spark.createDataFrame([(5,)], "but_idr_business_unit bigint"), spark.createDataFrame([(1,)], "mdl_num_model_r3 bigint"), PUBLISHED,
    )
    expected = {
        "till_lines": {("01", 1, "shown"): 1, ("01", 1, "repeat"): 2, ("07", 1, "channel"): 1, ("07", 1, "date"): 1, ("01", 9, "country"): 1, ("01", 9, "currency"): 1,
                       ("01", 1, "sku"): 1, ("01", 3, "rate"): 1, ("01", 1, "lifestage"): 1, ("01", None, "currency"): 1, ("01", 1, "channel"): 1},
        "delivery_lines": {("01", 1, "shown"): 3, ("01", 1, "online only"): 1, ("01", 1, "unit"): 2, ("01", 1, "channel"): 1},
    }
    assert _rows(got) == sorted([(s, f"2024-{m}", c, o, n, Decimal(2 * n)) for s, found in expected.items() for (m, c, o), n in found.items()], key=str)


def test_half_years_end_on_their_last_sunday():
    assert scoring.half_years(PUBLISHED) == {
        "2022-H1": dt.date(2022, 7, 3), "2022-H2": dt.date(2023, 1, 1), "2023-H1": dt.date(2023, 7, 2), "2023-H2": dt.date(2023, 12, 31), "2024-H1": dt.date(2024, 6, 30),
    }
    assert scoring.half_years(Scope(start=dt.date(2024, 1, 1)).with_as_of(dt.date(2024, 8, 7))) == {"2024-H1": dt.date(2024, 6, 30), "2024-H2": dt.date(2024, 8, 7)}


def test_half_years_are_scored_apart_and_follow_each_other(spark):
    measures = [(m, w, u, 1) for m, w, u in ((1, "202226", 1), (2, "202201", 2), (3, "202215", 3), (1, "202227", 9), (2, "202252", 1), (3, "202301", 5), (1, "202152", 5))]
    measures = spark.createDataFrame(measures, "mdl_num_model_r3 bigint, week_id string, units bigint, store_weeks bigint").selectExpr(
        "*", "cast(null as decimal(38,6)) as turnover", "cast(null as decimal(38,6)) as margin", "cast(null as decimal(38,4)) as co2", "true as has_kpi")
    traffic = spark.createDataFrame([(4, "202201", 0, 0), (1, "202201", 4, 1)], "productSKU bigint, week_id string, has_product_view bigint, has_product_purchase bigint")
    ratings = spark.createDataFrame([(1, "2022-H1", 4.0), (2, "2022-H1", 2.0)], "r3_code bigint, half_year string, rating double")
    kpis = scoring.half_year_kpis(measures, traffic, ratings, ["2022-H1", "2022-H2", "2023-H1"])
    got = {(r["half_year"], r["mdl_num_model_r3"]): (r["score_exit_rate"], r["score_rating"], r["score_conversion"], r["global_score"], r["previous_global_score"]) for r in scoring.half_year_scores(kpis).collect()}
    assert got == {
        ("2022-H1", 1): (0.0, 10.0, 0.0, pytest.approx(3 / 0.7), None), ("2022-H1", 2): (5.0, 0.0, None, pytest.approx(2.5), None), ("2022-H1", 3): (10.0, None, None, pytest.approx(10), None),
        ("2022-H2", 1): (10.0, None, None, pytest.approx(10), pytest.approx(3 / 0.7)), ("2022-H2", 2): (0.0, None, None, 0.0, pytest.approx(2.5)),
        ("2023-H1", 3): (0.0, None, None, 0.0, None),
    }
