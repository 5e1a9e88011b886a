"""Hand-computed cases on small made-up rows, including odd ones."""

import datetime as dt
import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assortment.functions import digits_to_bigint, iso_week_id, utc_date, week_monday
from assortment.operators import availability, currency, dimensions, identity, quality, sales, scoring, web
from dates import PUBLISHED
from assortment.scope import Scope

UTC = dt.timezone.utc
SCOPE = PUBLISHED
D = Decimal

FX = T.StructType(
    [
        T.StructField("from_currency", T.StringType()),
        T.StructField("to_currency", T.StringType()),
        T.StructField("rate_type", T.StringType()),
        T.StructField("rate", T.DecimalType(18, 6)),
        T.StructField("base", T.DecimalType(18, 6)),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)
COUNTRIES = T.StructType(
    [
        T.StructField("cnt_idr_country", T.LongType()),
        T.StructField("cnt_country_code", T.StringType()),
        T.StructField("cnt_country_code_3a", T.StringType()),
        T.StructField("cur_idr_currency", T.LongType()),
        T.StructField("cur_code_currency", T.StringType()),
        T.StructField("sales_org", T.StringType()),
        T.StructField("sales_org_text", T.StringType()),
    ]
)


def countries(spark):
    return spark.createDataFrame(
        [
            (11, "FR", "FRA", 1, "EUR", "Z001", "SO FRANCE"),
            (15, "BE", "BEL", 1, "EUR", "Z005", "SO BELGIUM"),
            (18, "GB", "GBR", 2, "GBP", "Z008", "SO UNITED KINGDOM"),
            (19, "PL", "POL", 3, "PLN", "Z009", "SO POLAND"),
            (25, "US", "USA", 9, "USD", "Z015", "SO UNITED STATES"),
        ],
        COUNTRIES,
    )


def test_column_functions(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame(
            [(dt.date(2023, 1, 1), dt.datetime(2024, 1, 2, 1, 30, tzinfo=UTC), "12"),
             (dt.date(2024, 12, 30), dt.datetime(2024, 1, 1, 23, 59, tzinfo=UTC), "+7"),
             (dt.date(2024, 2, 18), None, " 12"),
             (dt.date(2024, 2, 19), None, "12-XL"),
             (dt.date(2024, 2, 25), None, "99999999999999999999")],
            "d date, ts timestamp, s string",
        ).select(
            iso_week_id("d").alias("w"), week_monday("d").alias("m"), utc_date("ts").alias("u"),
            digits_to_bigint(F.col("s")).alias("n"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.w for r in rows] == ["202252", "202501", "202407", "202408", "202408"]
    assert rows[0].m == dt.date(2022, 12, 26) and rows[2].m == dt.date(2024, 2, 12) and rows[3].m == dt.date(2024, 2, 19)
    assert rows[0].u == dt.date(2024, 1, 2) and rows[1].u == dt.date(2024, 1, 1)
    assert [r.n for r in rows] == [12, 7, None, None, None]


def test_rate_base_and_conversion(spark):
    fx = spark.createDataFrame(
        [("PLN", "EUR", "CLO", D("23"), D("100"), dt.date(2024, 6, 1), dt.date(2024, 6, 30)),
         ("PLN", "EUR", "AVG", D("24"), D("100"), dt.date(2024, 6, 1), dt.date(2024, 6, 30)),
         ("GBP", "EUR", "CLO", D("1.2"), D("1"), dt.date(2024, 5, 1), dt.date(2024, 5, 31))],
        FX,
    )
    df = spark.createDataFrame(
        [("PLN", D("200.00")), ("GBP", D("10.00")), ("EUR", D("5.55"))], "cur_code_currency string, amt decimal(18,2)"
    )
    out = {r.cur_code_currency: r for r in currency.convert_to_euro(df, currency.rates_on(fx, SCOPE.as_of), {"amt": "eur"}).collect()}
    assert out["PLN"].eur == D("46.000000") and out["PLN"].exchange_rate == pytest.approx(0.23)
    assert "GBP" not in out  # only an expired rate
    assert out["EUR"].eur == D("5.550000") and out["EUR"].exchange_rate is None


def test_two_valid_rates_fail_the_run(spark):
    fx = spark.createDataFrame(
        [("GBP", "EUR", "CLO", D("1.2"), D("1"), dt.date(2024, 6, 1), dt.date(2024, 6, 30)),
         ("GBP", "EUR", "CLO", D("1.3"), D("1"), dt.date(2024, 6, 15), dt.date(2024, 7, 15))],
        FX,
    )
    with pytest.raises(currency.RateConflictError):
        currency.rates_on(fx, SCOPE.as_of)


TILL = T.StructType(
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
DELIVERY = T.StructType(
    [
        T.StructField("dlv_num_line", T.LongType()),
        T.StructField("sku_idr_sku", T.LongType()),
        T.StructField("cnt_idr_country", T.LongType()),
        T.StructField("cur_idr_currency", T.LongType()),
        T.StructField("but_idr_business_unit_economical", T.LongType()),
        T.StructField("rdt_idr_reallocated_digital_type", T.LongType()),
        T.StructField("rdt_reallocated_digital_type", T.StringType()),
        T.StructField("the_date_transaction", T.TimestampType()),
        T.StructField("tdt_date_to_ordered", T.TimestampType()),
        T.StructField("f_tdt_pri_regular_sales_unit", T.DecimalType(18, 2)),
        T.StructField("f_to_tax_in", T.DecimalType(18, 2)),
        T.StructField("f_margin_real", T.DecimalType(18, 2)),
        T.StructField("f_qty_item", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def _sku(spark, rows):
    return spark.createDataFrame(
        rows,
        "sku_idr_sku bigint, sku_num_sku_r3 bigint, mdl_num_model_r3 bigint, dsm_code string, mdl_label string, "
        "brd_type_brand_libelle string, brd_label_brand string, pnt_num_product_nature bigint, "
        "product_nature_label string, unv_id int, unv_label string, dpt_id int, dpt_label string, sdp_id int, "
        "sdp_label string, fam_id int, fam_label string, org_fa int",
    )


def _sku_row(sku, number, model, label="L", brand_type="T", brand="B", nature="N", org=1, unv="U"):
    return (sku, number, model, "DSM", label, brand_type, brand, 5, nature, 1, unv, 2, "D", 3, "S", 4, "F", org)


def test_offline_price_is_mean_of_channel_means(spark):
    day = dt.datetime(2024, 1, 15, 10, tzinfo=UTC)
    till = spark.createDataFrame(
        [(i, 1, 7, 11, 1, day, day, "offline", D("10.00"), D("10.00"), D("1.00"), 1, day, 2024) for i in (1, 2, 3)]
        # A delivered-twice line (made up): identical rows count once.
        + [(3, 1, 7, 11, 1, day, day, "offline", D("10.00"), D("10.00"), D("1.00"), 1, day, 2024)],
        TILL,
    )
    dlv = spark.createDataFrame(
        [(9, 1, 11, 1, 7, 1, "DigitalInStore", day, day, D("20.00"), D("20.00"), D("2.00"), 1, 2024),
         (10, 1, 11, 1, 7, 6, None, day, day, D("99.00"), D("99.00"), D("9.00"), 1, 2024)],
        DELIVERY,
    )
    units = spark.createDataFrame([(7,)], "but_idr_business_unit bigint")
    fx = spark.createDataFrame([], FX)
    sku = _sku(spark, [_sku_row(1, 100, 120)])
    out = sales.offline_sales_weekly(till, dlv, sku, countries(spark), fx, units, SCOPE).collect()
    assert len(out) == 1
    row = out[0]
    assert row.week_id == "202403" and row.day_week_start == dt.date(2024, 1, 15)
    assert row.r3_unit_price == pytest.approx(15.0)
    assert row.ca_offline == D("50.000000") and row.qty_item_offline == 4
    online = sales.online_sales_weekly(dlv, sku, countries(spark), fx, units, SCOPE).collect()
    assert online == []  # a NULL channel is neither in-store nor online


def test_label_fallback_takes_each_minimum_on_its_own(spark):
    sku = _sku(spark, [_sku_row(1, 1, 5, label="X", brand="B"), _sku_row(2, 2, 5, label="Y", brand="A"),
                       _sku_row(3, 3, 5, label=None, brand="0"), _sku_row(4, 4, 5, label="W", nature="UNDEFINED")])
    row = dimensions.sku_label_fallback(sku).collect()[0]
    assert (row.brd_label_brand, row.mdl_label) == ("A", "X")


def test_hierarchy_fallbacks_and_drops(spark):
    sku = _sku(spark, [_sku_row(1, 1, 5, label="X", brand=None), _sku_row(2, 2, 5, label="X", nature="UNDEFINED"),
                       _sku_row(3, 3, 5, nature=None), _sku_row(4, 4, 6, label=None),
                       _sku_row(5, 5, 5, unv="")])
    rows = dimensions.product_hierarchy(sku).collect()
    assert {r.mdl_num_model_r3 for r in rows} == {5}
    assert {(r.brd_label_brand, r.merch_cat_prod2_label) for r in rows} == {("B", "N")}


def test_co2_latest_month_and_family_mean(spark):
    impact = spark.createDataFrame(
        [("202405", "202401", "120", "FRA", 1, D("3"), D("7")),
         ("202405", "202402", "120", "FRA", 0, D("0"), D("7")),
         ("202405", "202403", "120", "BEL", 0, D("9"), D("7"))],
        "yearweek string, yearmonth string, mdl_num_model_r3 string, cnt_country_code_3a string, is_eco int, "
        "product_impact decimal(30,4), avg_fam_impact decimal(30,4)",
    )
    rows = dimensions.co2_weekly_impact(impact).collect()
    assert [(r.impact_co2, r.co2_eval, r.is_eco) for r in rows] == [(D("7.0000"), 1, 0)]


def test_review_summary_window_and_notes(spark):
    def ts(day):
        return dt.datetime.combine(day, dt.time(12), tzinfo=UTC)

    recent = ts(dt.date(2024, 3, 1))
    rows = [(1, 10, "0120", "FR", 5, recent, None), (2, 10, "120", "FR", 4, recent, None),
            (3, 10, " 120", "FR", 4, recent, None), (4, 10, "120", "FR", None, recent, None),
            (5, 10, "120", "FR", 1, recent, recent), (6, 10, "120", "FR", 1, ts(dt.date(2023, 6, 29)), None),
            (7, 10, "120", "fr", 1, recent, None), (8, 10, "12-X", "FR", 1, recent, None)]
    reviews = spark.createDataFrame(
        rows, "id bigint, product_reference_id bigint, product_code string, country_reference string, note int, "
        "published_at timestamp, unpublished_at timestamp",
    )
    out = dimensions.review_summary(reviews, SCOPE).collect()
    assert [(r.r3_code, r.country, r.nb_view, r.av_rate) for r in out] == [(120, "FR", 4, 4.333)]


def test_lifestage_interval_strips_zeros_and_caps_open_end(spark):
    status = spark.createDataFrame(
        [("000120", "Z001", "02", "1", "PRT", dt.date(2023, 10, 2), dt.date(2999, 12, 31)),
         ("000120", "Z001", "02", "1", "PRT", dt.date(2023, 10, 2), dt.date(2999, 12, 31)),
         ("000121", "Z015", "02", "1", "PRT", dt.date(2023, 10, 2), dt.date(2024, 1, 1)),
         ("000122", "Z001", "01", "1", "PRT", dt.date(2023, 10, 2), dt.date(2024, 1, 1))],
        "material_id string, sales_org string, distrib_channel string, lifestage string, sap_source string, "
        "date_begin date, date_end date",
    )
    rows = dimensions.lifestage_intervals(status, countries(spark), SCOPE).collect()
    assert [(r.model_r3, r.week_start, r.week_end, r.date_end) for r in rows] == [
        (120, "202340", "203101", dt.date(2030, 12, 31))
    ]


def test_store_coverage_equals_naive_day_join(spark):
    rng = random.Random(11)
    units = spark.createDataFrame(
        [(1, 101, 7, 0, "FR"), (2, 102, 7, 0, "BE"), (3, 103, 7, 1, "FR"), (4, 104, 2, 0, "FR"), (5, 105, 7, 0, "US")],
        "but_idr_business_unit bigint, but_num_business_unit bigint, but_num_typ_but int, but_closed int, cnt_country_code string",
    )
    sku = _sku(spark, [_sku_row(1, 50, 900), _sku_row(2, 51, 900), _sku_row(3, 52, 901), _sku_row(4, 52, 902)])
    listings = []
    for _ in range(150):
        start = dt.datetime(2021, 11, 1, tzinfo=UTC) + dt.timedelta(days=rng.randint(0, 1100), hours=rng.randint(0, 23))
        end = start + dt.timedelta(days=rng.randint(-5, 60))
        period = {"availability_starts": start, "availability_ends": None if rng.random() < 0.1 else end}
        article = rng.choice(["50", "000000000000000051", "0052", "53"])
        periods = [] if rng.random() < 0.05 else [period]
        listings.append((rng.choice([101, 102, 103, 104, 105]), article, None if rng.random() < 0.03 else periods))
    schema = ("site_id bigint, article_id string, availability_period array<struct<availability_starts: timestamp, "
              "availability_ends: timestamp>>")
    df = spark.createDataFrame(listings, schema)
    got = {(r.week_id, r.mdl_num_model_r3, r.cnt_country_code): r.count_stores
           for r in availability.store_coverage_weekly(df, units, sku, SCOPE).collect()}
    # Brute force: every day of every period.
    stores = {101: "FR", 102: "BE"}
    models = {"50": [900], "51": [900], "52": [901, 902]}
    seen: dict = {}
    for site, article, periods in listings:
        if site not in stores or not periods:
            continue
        for p in periods:
            if p["availability_ends"] is None:
                continue
            day, last = p["availability_starts"].date(), p["availability_ends"].date()
            while day <= last:
                if SCOPE.start <= day <= SCOPE.as_of:
                    y, w, _ = day.isocalendar()
                    for m in models.get(article.lstrip("0"), []):
                        seen.setdefault((f"{y}{w:02d}", m, stores[site]), set()).add(site)
                day += dt.timedelta(days=1)
    assert got == {k: len(v) for k, v in seen.items()}


def test_funnel_counts_a_view_then_purchase_twice(spark):
    visits = spark.createDataFrame(
        [(120, "v1", None, "FR", dt.date(2024, 1, 15), "202403", 1, 0),
         (120, "v1", "T1", "FR", dt.date(2024, 1, 15), "202403", 0, 1),
         (120, "v2", None, "FR", None, None, 1, 0)],
        "productSKU bigint, visitUniqueId string, transactionID string, country string, day_id_day date, "
        "week_id string, has_product_view int, has_product_purchase int",
    )
    row = web.weekly_funnel(visits).collect()[0]
    assert (row.has_product_view, row.has_product_purchase, row.unique_product_visits_trans) == (2, 1, 1)
    row = web.weekly_funnel(visits, per_visit=True).collect()[0]
    assert (row.has_product_view, row.has_product_purchase, row.unique_product_visits_trans) == (1, 1, 1)


def test_percentile_scores_and_global_score(spark):
    kpis = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 3.0), (4, None)], "m bigint, k double")
    got = {r.m: r.s for r in kpis.select("m", scoring.percentile_score("k").alias("s")).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 10.0, 4: None}
    scores = spark.createDataFrame(
        [(1, 8.0, 8.0, 6.0, 4.0, 10.0), (2, 8.0, None, 6.0, 4.0, None), (3, None, None, None, None, None)],
        "mdl_num_model_r3 bigint, score_exit_rate double, score_turnover double, score_rating double, "
        "score_sustainability double, score_conversion double",
    )
    got = {r.mdl_num_model_r3: r.global_score for r in scoring.global_score(scores).collect()}
    assert got[1] == pytest.approx(6.4) and got[2] == pytest.approx(6.0) and got[3] is None


def test_interval_merge_matches_day_sets(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(60):
        b = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        rows.append((rng.choice([1, 2]), "SO FRANCE", b, b + dt.timedelta(days=rng.randint(0, 6))))
    df = spark.createDataFrame(rows, "model_r3 bigint, sales_org_text string, date_begin date, date_end date").distinct()
    merged = identity.lifestage_interval_merge(df).collect()
    for model in (1, 2):
        days = set()
        for m, _, b, e in set(rows):
            if m == model:
                days |= {b + dt.timedelta(days=i) for i in range((e - b).days + 1)}
        periods = sorted((r.date_begin, r.date_end) for r in merged if r.model_r3 == model)
        covered = set()
        for b, e in periods:
            covered |= {b + dt.timedelta(days=i) for i in range((e - b).days + 1)}
        assert covered == days
        assert all(periods[i][1] + dt.timedelta(days=1) < periods[i + 1][0] for i in range(len(periods) - 1))
    assert sum(r.intervals for r in merged) == len(set(rows))


def test_quality_checks_find_one_violation_each(spark):
    df = spark.createDataFrame(
        [Row(mdl_num_model_r3=None, is_eco=0, co2_eval=0, flag_lifestage1=0, av_rate=4.0, cnt_country_code="FR", week_id="202401"),
         Row(mdl_num_model_r3="12A", is_eco=0, co2_eval=0, flag_lifestage1=0, av_rate=4.0, cnt_country_code="FR", week_id="202401"),
         Row(mdl_num_model_r3="12345678901", is_eco=0, co2_eval=0, flag_lifestage1=2, av_rate=5.1, cnt_country_code="FRA", week_id="202401"),
         Row(mdl_num_model_r3="120", is_eco=None, co2_eval=None, flag_lifestage1=None, av_rate=None, cnt_country_code=None, week_id="202401")],
        "mdl_num_model_r3 string, is_eco int, co2_eval int, flag_lifestage1 int, av_rate double, cnt_country_code string, week_id string",
    )
    counts = {}
    for r in quality.dashboard_test_failures(df).collect():
        counts[r.test_name] = counts.get(r.test_name, 0) + 1
    assert counts == {
        "not_null_mdl_num_model_r3": 1,
        "accepted_values_flag_lifestage1": 1,
        "av_rate_between_0_and_5": 1,
        "country_code_length_2": 1,
        "model_key_numeric_max_10": 2,
    }


def test_bucketed_percent_rank_equals_the_window(spark):
    rng = random.Random(3)
    values = [(i, None if rng.random() < 0.1 else float(rng.randint(0, 40)) / 7) for i in range(400)]
    df = spark.createDataFrame(values, "mdl_num_model_r3 bigint, k double")
    want = {r.mdl_num_model_r3: r.s for r in df.select("mdl_num_model_r3", scoring.percentile_score("k").alias("s")).collect()}
    for buckets in (1, 4, 64):
        got = {r.mdl_num_model_r3: r.s for r in scoring.with_percentile_scores(df, {"k": "s"}, buckets=buckets).collect()}
        assert got.keys() == want.keys()
        for m, s in want.items():
            assert (s is None and got[m] is None) or got[m] == pytest.approx(s, abs=1e-12)
    grouped = df.withColumn("g", F.col("mdl_num_model_r3") % 3)
    want = {r.mdl_num_model_r3: r.s for r in grouped.select(
        "mdl_num_model_r3", scoring.percentile_score("k", by=("g",)).alias("s")).collect()}
    got = {r.mdl_num_model_r3: r.s for r in scoring.with_percentile_scores(grouped, {"k": "s"}, buckets=8, by=("g",)).collect()}
    assert got.keys() == want.keys()
    assert all((s is None and got[m] is None) or got[m] == pytest.approx(s, abs=1e-12) for m, s in want.items())


def test_lines_are_dated_by_the_chosen_timestamp(spark):
    ordered = dt.datetime(2024, 1, 14, 18, tzinfo=UTC)
    sold = dt.datetime(2024, 1, 15, 10, tzinfo=UTC)
    till = spark.createDataFrame(
        [(1, 1, 7, 11, 1, sold, ordered, "offline", D("10.00"), D("10.00"), D("1.00"), 1, sold, 2024)], TILL
    )
    sku = _sku(spark, [_sku_row(1, 100, 120)])
    fx = spark.createDataFrame([], FX)
    by_sale = sales.till_sales_weekly(till, sku, countries(spark), fx, SCOPE).collect()
    by_order = sales.till_sales_weekly(
        till, sku, countries(spark), fx, replace(PUBLISHED, line_date="tdt_date_to_ordered")
    ).collect()
    assert [r.week_id for r in by_sale] == ["202403"] and [r.week_id for r in by_order] == ["202402"]


def test_visits_keep_their_week_whatever_the_run_date(spark):
    rows = [("8500000", "v1", None, "FR", dt.date(2024, 7, 17), "product view")]
    feeds = spark.createDataFrame(rows, "productSKU string, visitUniqueId string, transactionID string, country string, ddate date, action_label string")
    assert web.consolidate_visits(feeds, Scope().with_as_of(dt.date(2024, 7, 31))).first().week_id == "202429"
    assert web.consolidate_visits(feeds, PUBLISHED).first().week_id is None


def test_a_scope_is_for_today_unless_dated():
    first = Scope()
    assert first.as_of >= dt.date(2024, 7, 1) and first.run_ts <= Scope().run_ts
