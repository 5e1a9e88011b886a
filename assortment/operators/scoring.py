"""Product KPIs and 0-10 scores.

KPIs are computed per model from the weekly tables. Each KPI is then turned
into a score by its percentile rank among the models that have it, and the
scores are combined with fixed weights: 30% economic, 30% client, 30%
sustainability, 10% digital.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assortment.functions import ratio
from assortment.scope import Scope

WEIGHTS = {"economic": 0.3, "client": 0.3, "sustainability": 0.3, "digital": 0.1}
KPI_SCORES = {
    "exit_rate": "score_exit_rate",
    "turnover_per_store": "score_turnover",
    "rating": "score_rating",
    "sustainability": "score_sustainability",
    "conversion": "score_conversion",
}


def select_products(
    df: DataFrame,
    countries: list[str] | None = None,
    first_week: str | None = None,
    last_week: str | None = None,
    models: list[int] | None = None,
    hierarchy: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Restrict dashboard rows to the user's selection before any KPI or rank:
    countries, a week range, models, or product-tree labels (column -> values)."""
    cond = F.lit(True)
    if countries:
        cond = cond & F.col("cnt_country_code").isin(countries)
    if first_week:
        cond = cond & (F.col("week_id") >= first_week)
    if last_week:
        cond = cond & (F.col("week_id") <= last_week)
    if models:
        cond = cond & F.col("mdl_num_model_r3").cast("bigint").isin(models)
    for col, values in (hierarchy or {}).items():
        cond = cond & F.col(col).isin(values)
    return df.where(cond)


def counted_store_weeks(offline: DataFrame, stores: DataFrame, lifestage: DataFrame) -> DataFrame:
    """(model, country, week) keys of physical sales inside the model's life
    stage 1 span that have a store count: units, euro turnover, stores."""
    sales = offline.groupBy("mdl_num_model_r3", "cnt_country_code", "week_id").agg(
        F.sum("qty_item_offline").alias("q"), F.sum("ca_offline").alias("t")
    )
    life = lifestage.select("mdl_num_model_r3", "week_start", "week_end")
    s = stores.select("mdl_num_model_r3", "cnt_country_code", "week_id", "count_stores")
    return (
        sales.join(life, "mdl_num_model_r3", "inner")
        .where(F.col("week_id").between(F.col("week_start"), F.col("week_end")))
        .join(s, ["mdl_num_model_r3", "cnt_country_code", "week_id"], "inner")
        .select("mdl_num_model_r3", "cnt_country_code", "week_id", "q", "t", "count_stores")
    )


def kpi_exit_rate(offline: DataFrame, stores: DataFrame, lifestage: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units sold per store-week in the life stage 1 span, per model (and ``by``)."""
    keys = counted_store_weeks(offline, stores, lifestage)
    agg = keys.groupBy("mdl_num_model_r3", *by).agg(
        F.sum("q").cast("bigint").alias("units"), F.sum("count_stores").cast("bigint").alias("store_weeks")
    )
    return agg.withColumn("exit_rate", ratio("units", "store_weeks"))


def kpi_turnover_per_store(offline: DataFrame, stores: DataFrame, lifestage: DataFrame) -> DataFrame:
    """Euro physical turnover per store-week in the life stage 1 span, per model."""
    keys = counted_store_weeks(offline, stores, lifestage)
    agg = keys.groupBy("mdl_num_model_r3").agg(
        F.sum("t").cast("decimal(38,6)").alias("turnover_eur"),
        F.sum("count_stores").cast("bigint").alias("store_weeks"),
    )
    return agg.withColumn("turnover_per_store", ratio("turnover_eur", "store_weeks"))


def kpi_rating(review_summary: DataFrame) -> DataFrame:
    """Mean rating per model across countries, weighted by each country's review count."""
    rated = review_summary.where(F.col("av_rate").isNotNull())
    agg = rated.groupBy("r3_code").agg(
        F.sum("nb_view").cast("bigint").alias("reviews"),
        F.sum(F.col("av_rate") * F.col("nb_view")).alias("_weighted"),
    )
    return agg.select("r3_code", "reviews", ratio("_weighted", "reviews").alias("rating"))


def kpi_sustainability(offline: DataFrame, online: DataFrame, co2: DataFrame) -> DataFrame:
    """Digital plus physical euro margin per kilogram of CO2 of the units sold.

    Keys come from physical sales; keys without a CO2 impact are skipped; the
    largest impact of a (model, week) is used.
    """
    keys = ["mdl_num_model_r3", "cnt_country_code", "week_id"]
    off = offline.groupBy(*keys).agg(
        F.sum("margin_estimate_offline").alias("margin_off"), F.sum("qty_item_offline").alias("qty_off")
    )
    on = online.groupBy(*keys).agg(F.sum("margin_online_euro").alias("margin_on"), F.sum("qty_item_digital").alias("qty_on"))
    impact = co2.where(F.col("mdl_num_model_r3").isNotNull()).groupBy("mdl_num_model_r3", "week_id").agg(
        F.max("impact_co2").alias("impact")
    )
    rows = off.join(on, keys, "left").join(impact, ["mdl_num_model_r3", "week_id"], "inner")
    margin = F.coalesce(F.col("margin_off"), F.lit(0)) + F.coalesce(F.col("margin_on"), F.lit(0))
    units = F.coalesce(F.col("qty_off"), F.lit(0)) + F.coalesce(F.col("qty_on"), F.lit(0))
    agg = rows.groupBy("mdl_num_model_r3").agg(
        F.sum(margin).cast("decimal(38,6)").alias("margin_eur"),
        F.sum(F.col("impact") * units.cast("decimal(20,0)")).cast("decimal(38,4)").alias("co2_kg"),
    )
    return agg.withColumn("sustainability", ratio("margin_eur", "co2_kg"))


def kpi_conversion(funnel: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Web purchases over product page views per model (and ``by``), all weeks and countries."""
    agg = funnel.groupBy("productSKU", *by).agg(
        F.sum("has_product_view").cast("bigint").alias("views"),
        F.sum("has_product_purchase").cast("bigint").alias("purchases"),
    )
    return agg.withColumn("conversion", ratio("purchases", "views"))


def percentile_score(value: Column | str, by: tuple[str, ...] = (), scale: int = 6) -> Column:
    """10 x percent rank of the value rounded to ``scale`` decimals among the
    non-NULL values (of the same ``by`` group). Ties share a score, the largest
    gets 10, a lone value gets 0, NULL stays NULL.

    With no ``by`` columns the ranking window is global: call it on one row per
    model (after aggregation), never on line-level data.
    """
    v = F.round(F.col(value) if isinstance(value, str) else value, scale)
    w = Window.partitionBy(*by, v.isNull()).orderBy(v)
    return F.when(v.isNotNull(), F.lit(10.0) * F.percent_rank().over(w))


def weekly_sales_measures(
    offline: DataFrame, stores: DataFrame, lifestage: DataFrame, online: DataFrame, co2: DataFrame
) -> DataFrame:
    """What the sales KPIs sum, per model, country and week with physical sales.

    Units, turnover and stores are NULL outside the model's life stage 1 span or
    without a store count; margin and CO2 are NULL without an impact. Stored, this
    table gives the KPIs of any weeks without reading sales again.
    """
    keys = ["mdl_num_model_r3", "cnt_country_code", "week_id"]
    off = offline.groupBy(*keys).agg(
        F.sum("qty_item_offline").alias("q"),
        F.sum("ca_offline").alias("t"),
        F.sum("margin_estimate_offline").alias("m_off"),
    )
    on = online.groupBy(*keys).agg(F.sum("margin_online_euro").alias("m_on"), F.sum("qty_item_digital").alias("q_on"))
    impact = co2.where(F.col("mdl_num_model_r3").isNotNull()).groupBy("mdl_num_model_r3", "week_id").agg(
        F.max("impact_co2").alias("impact")
    )
    life = lifestage.select("mdl_num_model_r3", "week_start", "week_end")
    s = stores.select(*keys, "count_stores")
    rows = (
        off.join(s, keys, "left")
        .join(life, "mdl_num_model_r3", "left")
        .join(on, keys, "left")
        .join(impact, ["mdl_num_model_r3", "week_id"], "left")
    )
    counted = F.col("week_id").between(F.col("week_start"), F.col("week_end")) & F.col("count_stores").isNotNull()
    has_impact = F.col("impact").isNotNull()
    margin = F.coalesce(F.col("m_off"), F.lit(0)) + F.coalesce(F.col("m_on"), F.lit(0))
    units = (F.coalesce(F.col("q"), F.lit(0)) + F.coalesce(F.col("q_on"), F.lit(0))).cast("decimal(20,0)")
    return rows.select(
        *keys,
        F.when(counted, F.col("q")).alias("units"),
        F.when(counted, F.col("t")).alias("turnover"),
        F.when(counted, F.col("count_stores")).alias("store_weeks"),
        F.when(has_impact, margin).alias("margin"),
        F.when(has_impact, F.col("impact") * units).alias("co2"),
        (counted | has_impact).alias("has_kpi"),
    )


def sales_kpis(measures: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exit rate, turnover per store-week and margin per kilogram of CO2 per
    model (and ``by``) having either, from :func:`weekly_sales_measures`.

    The three KPIs share one (model, country, week) table, so the weekly
    sales are read and shuffled once rather than once per KPI. Values equal
    :func:`kpi_exit_rate`, :func:`kpi_turnover_per_store` and
    :func:`kpi_sustainability`; a model lacking what a KPI needs gets NULL.
    """
    agg = measures.groupBy("mdl_num_model_r3", *by).agg(
        F.sum("units").alias("_units"),
        F.sum("turnover").alias("_turnover"),
        F.sum("store_weeks").alias("_store_weeks"),
        F.sum("margin").cast("decimal(38,6)").alias("_margin"),
        F.sum("co2").cast("decimal(38,4)").alias("_co2"),
        F.max("has_kpi").alias("_has_kpi"),
    )
    return agg.where(F.col("_has_kpi")).select(
        "mdl_num_model_r3",
        *by,
        ratio("_units", "_store_weeks").alias("exit_rate"),
        ratio("_turnover", "_store_weeks").alias("turnover_per_store"),
        ratio("_margin", "_co2").alias("sustainability"),
    )


def kpi_table(sales: DataFrame, rating: DataFrame, conversion: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per model (and ``by``) having any KPI: the sales KPIs (:func:`sales_kpis`),
    rating and conversion."""
    keys = ["mdl_num_model_r3", *by]
    return sales.join(
        rating.select(F.col("r3_code").alias("mdl_num_model_r3"), *by, "rating"), keys, "full_outer"
    ).join(conversion.select(F.col("productSKU").alias("mdl_num_model_r3"), *by, "conversion"), keys, "full_outer")


def scores_from_kpis(kpis: DataFrame, buckets: int = 256) -> DataFrame:
    """0-10 percentile score of each KPI of :func:`kpi_table` (read it from a
    stored table: the ranking scans it once per KPI)."""
    return with_percentile_scores(kpis, KPI_SCORES, buckets=buckets).select("mdl_num_model_r3", *KPI_SCORES.values())


def with_percentile_scores(
    df: DataFrame,
    columns: dict[str, str],
    ids: tuple[str, ...] = ("mdl_num_model_r3",),
    buckets: int = 256,
    by: tuple[str, ...] = (),
    scale: int = 6,
) -> DataFrame:
    """Add ``10 x percent rank`` scores of several value columns (within
    ``by`` groups) to ``df``, whose rows are identified by ``ids``.

    The values are unpivoted into one long table and ranked together, one
    group per (``by``, value column), then pivoted back. Ranking uses no
    window over a whole group: values (rounded to ``scale`` decimals) are
    split into ordered buckets at ``percentile_approx`` bounds of their
    group; a value's count of smaller values is the count in lower buckets
    (at most ``buckets`` rows per group) plus the count of smaller values in
    its own bucket (a window over one bucket). The result is exact whatever
    the approximation of the bounds.
    """
    keep = list(dict.fromkeys([*ids, *by]))
    long = df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("_kpi"), F.round(F.col(c), scale).alias("_v")) for c in columns])).alias("_e"),
    ).select(*keep, "_e._kpi", "_e._v").where(F.col("_v").isNotNull())
    groups = [*by, "_kpi"]
    counts = long.groupBy(*groups, "_v").count()
    probs = [i / buckets for i in range(1, buckets)]
    if probs:
        bounds = counts.groupBy(*groups).agg(F.percentile_approx("_v", probs, 4 * buckets).alias("_bounds"))
        # One row per group holding a bounded array of bucket bounds.
        counts = counts.join(bounds, groups).withColumn(
            "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))
        ).drop("_bounds")
    else:
        counts = counts.withColumn("_bucket", F.lit(0))
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_below", F.coalesce(F.sum("count").over(in_bucket), F.lit(0)))
    totals = counts.groupBy(*groups, "_bucket").agg(F.sum("count").alias("_n"))
    # At most `buckets` rows per group in these windows.
    lower = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"),
    )
    ranked = local.join(offsets, [*groups, "_bucket"]).select(
        *groups,
        "_v",
        F.when(F.col("_total") > 1, F.lit(10.0) * (F.col("_offset") + F.col("_below")) / (F.col("_total") - 1))
        .otherwise(F.lit(0.0))
        .alias("_score"),
    )
    scored = long.join(ranked, [*groups, "_v"]).groupBy(*keep).agg(
        *[F.max(F.when(F.col("_kpi") == c, F.col("_score"))).alias(name) for c, name in columns.items()]
    )
    return df.join(scored, keep, "left")


def global_score(scores: DataFrame, keys: tuple[str, ...] = ("mdl_num_model_r3",)) -> DataFrame:
    """Economic (mean of exit-rate and turnover scores), client, sustainability
    and digital parts, and their weighted mean over the parts present, per ``keys``."""
    economic = F.when(
        F.col("score_exit_rate").isNull() & F.col("score_turnover").isNull(), F.lit(None).cast("double")
    ).otherwise(
        (F.coalesce("score_exit_rate", F.lit(0.0)) + F.coalesce("score_turnover", F.lit(0.0)))
        / (F.col("score_exit_rate").isNotNull().cast("int") + F.col("score_turnover").isNotNull().cast("int"))
    )
    parts = scores.select(
        *keys,
        economic.alias("economic"),
        F.col("score_rating").alias("client"),
        F.col("score_sustainability").alias("sustainability"),
        F.col("score_conversion").alias("digital"),
    )
    num = reduce(lambda a, b: a + b, [F.coalesce(F.col(p) * w, F.lit(0.0)) for p, w in WEIGHTS.items()])
    den = reduce(lambda a, b: a + b, [F.when(F.col(p).isNotNull(), F.lit(w)).otherwise(0.0) for p, w in WEIGHTS.items()])
    return parts.withColumn("global_score", F.when(den > 0, num / den))


def country_exit_rate_scores(offline: DataFrame, stores: DataFrame, lifestage: DataFrame) -> DataFrame:
    """Exit rate per model and country, scored among the models of the same country."""
    rates = kpi_exit_rate(offline, stores, lifestage, by=("cnt_country_code",))
    return with_percentile_scores(rates, {"exit_rate": "score"}, by=("cnt_country_code",)).select(
        "mdl_num_model_r3", "cnt_country_code", "units", "store_weeks", "exit_rate", "score"
    )


def department_scores(kpis: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Scores, global score and rank of every model among the models of its department. ``kpis`` is a stored
    :func:`kpi_table`; a model in several departments is scored in each."""
    keys = ("departement_purch_id", "mdl_num_model_r3")
    places = hierarchy.where(F.col(keys[0]).isNotNull()).select(*keys).distinct()
    scored = with_percentile_scores(kpis.join(places, "mdl_num_model_r3"), KPI_SCORES, by=keys[:1])
    total = global_score(scored, keys).select(*keys, "global_score")
    # Window over one department: a row for each of its models.
    ahead = F.rank().over(Window.partitionBy(keys[0]).orderBy(F.round("global_score", 9).desc_nulls_last()))
    ranked = total.withColumn("department_rank", F.when(F.col("global_score").isNotNull(), ahead.cast("bigint")))
    return scored.select(*keys, *KPI_SCORES.values()).join(ranked, [*keys])


def half_year(week: str) -> Column:
    """``YYYY-H1`` for ISO weeks 01 to 26 of a ``YYYYWW`` column, ``YYYY-H2`` for the year's others."""
    return F.concat(F.substring(week, 1, 4), F.when(F.substring(week, 5, 2) <= "26", F.lit("-H1")).otherwise(F.lit("-H2")))


def half_years(scope: Scope) -> dict[str, dt.date]:
    """The half-years from the scope's first year to its run date, each with its last
    Sunday, or the run date within the half-year that it falls in."""
    found = {}
    for year in range(scope.start.year, scope.as_of.isocalendar().year + 1):
        middle = dt.date.fromisocalendar(year, 27, 1)
        for name, first, after in (
            (f"{year}-H1", dt.date.fromisocalendar(year, 1, 1), middle),
            (f"{year}-H2", middle, dt.date.fromisocalendar(year + 1, 1, 1)),
        ):
            if first <= scope.as_of:
                found[name] = min(after - dt.timedelta(days=1), scope.as_of)
    return found


def half_year_kpis(measures: DataFrame, traffic: DataFrame, ratings: DataFrame, names: list[str]) -> DataFrame:
    """The five KPIs per model and half-year of ``names``, of models that have one, from
    stored weekly sums (:func:`weekly_sales_measures`, the weekly funnel) and ``ratings``
    with their ``half_year``."""
    by = ("half_year",)
    weekly = [t.withColumn("half_year", half_year("week_id")).where(F.col("half_year").isin(names)) for t in (measures, traffic)]
    kpis = kpi_table(sales_kpis(weekly[0], by), ratings, kpi_conversion(weekly[1], by), by)
    return kpis.where(F.coalesce(*KPI_SCORES).isNotNull())


def half_year_scores(kpis: DataFrame) -> DataFrame:
    """Scores of every model among those of the same half-year, beside its global score in
    the half-year just before. ``kpis`` is a stored :func:`half_year_kpis`."""
    scored = with_percentile_scores(kpis, KPI_SCORES, by=("half_year",))
    kept = ("half_year", "mdl_num_model_r3", *KPI_SCORES.values())
    total = global_score(scored, kept).select(*kept, "global_score")
    number = F.substring("half_year", 1, 4).cast("int") * 2 + F.substring("half_year", 7, 1).cast("int")
    # Window over one model: a row for each half-year.
    before = F.lag(F.struct("_number", "global_score")).over(Window.partitionBy("mdl_num_model_r3").orderBy("_number"))
    rows = total.withColumn("_number", number).withColumn("_before", before)
    previous = F.when(F.col("_before._number") == F.col("_number") - 1, F.col("_before.global_score"))
    return rows.select(*kept, "global_score", previous.alias("previous_global_score"))


SEGMENTS = ("keep", "improve", "rethink", "remove")


def product_segments(scores: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster models on their four part scores (k-means, distributed) and name
    the clusters keep / improve / rethink / remove by their centre's weighted
    global score, best first. A missing part takes the model's global score,
    so it neither helps nor hurts the model's position."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    parts = list(WEIGHTS)
    filled = scores.where(F.col("global_score").isNotNull()).select(
        "mdl_num_model_r3",
        "global_score",
        *[F.coalesce(F.col(p), F.col("global_score")).alias(f"_{p}") for p in parts],
    )
    features = VectorAssembler(inputCols=[f"_{p}" for p in parts], outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, maxIter=15, initSteps=2, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    weights = [WEIGHTS[p] for p in parts]
    order = sorted(range(len(centres)), key=lambda i: -sum(w * c for w, c in zip(weights, centres[i])))
    names = {cluster: SEGMENTS[min(rank, len(SEGMENTS) - 1)] for rank, cluster in enumerate(order)}
    label = F.create_map(*[x for c, n in names.items() for x in (F.lit(c), F.lit(n))])
    clustered = model.transform(features)
    return clustered.select(
        "mdl_num_model_r3",
        *[F.col(f"_{p}").alias(p) for p in parts],
        "global_score",
        F.col("cluster").cast("int").alias("cluster"),
        label[F.col("cluster")].alias("segment"),
    )


DASHBOARD_KPI_SCORES = {
    "exit_rate": "score_exit_rate",
    "turnover_per_store": "score_turnover",
    "rating": "score_rating",
    "margin_per_kg_co2": "score_sustainability",
    "conversion": "score_conversion",
}


def score_dashboard_kpis(kpis: DataFrame, buckets: int = 256) -> DataFrame:
    """Scores and global score for the output of :func:`dashboard_kpis` (read
    it from a stored table: the ranking scans it once per KPI)."""
    scored = with_percentile_scores(kpis, DASHBOARD_KPI_SCORES, buckets=buckets)
    return scored.join(global_score(scored), "mdl_num_model_r3", "inner")


def dashboard_kpis(dashboard: DataFrame) -> DataFrame:
    """The five KPIs per model from (selected) dashboard rows."""
    return kpis_from_sums(weekly_kpi_sums(dashboard))


def weekly_kpi_sums(dashboard: DataFrame) -> DataFrame:
    """What the KPIs of any selection need, per model, country and week.

    The dashboard may repeat a sales row for one key (several hierarchy rows
    or CO2 ties); measures are deduplicated per key before summing so repeats
    do not inflate the KPIs. Traffic is repeated for each currency of a key's
    online sales, and counts once.
    """
    keys = ["mdl_num_model_r3", "cnt_country_code", "week_id"]
    d = dashboard.withColumn("mdl_num_model_r3", F.col("mdl_num_model_r3").cast("bigint"))
    offline = F.struct("euro_unit_price", F.col("ca_offline_euro").alias("eur"), F.col("margin_offline_euro").alias("margin"), F.col("qty_item_offline").alias("qty"))
    online = F.struct(F.col("product_qty_digital").alias("qty"), F.col("product_margin_digital").alias("margin"), "product_revenue_digital")
    sums = d.groupBy(*keys).agg(
        F.collect_set(offline).alias("_off"),  # some rows at most, one for each currency
        F.collect_set(online).alias("_on"),
        F.max("has_product_view").alias("views"),
        F.max("has_product_purchase").alias("purchases"),
        F.max("count_stores").alias("stores"),
        F.max("flag_lifestage1").alias("flag"),
        F.max("impact_co2").alias("impact"),
        F.max(F.when(F.col("av_rate").isNotNull(), F.struct("nb_view", "av_rate"))).alias("reviews"),
    )

    def total(column: str, name: str, kind: str) -> Column:
        return F.aggregate(F.col(column)[name], F.lit(0).cast(kind), lambda a, x: (a + F.coalesce(x, F.lit(0))).cast(kind))

    units = total("_off", "qty", "bigint")
    counted = (F.col("flag") == 1) & F.col("stores").isNotNull()
    money = "decimal(38,6)"
    margin = (total("_off", "margin", money) + total("_on", "margin", money)).cast(money)
    return sums.select(
        *keys,
        F.when(counted, units).alias("units"),
        F.when(counted, total("_off", "eur", money)).alias("turnover"),
        F.when(counted, F.col("stores")).alias("store_weeks"),
        F.when(F.col("impact").isNotNull(), margin).alias("margin"),
        (F.col("impact") * (units + total("_on", "qty", "bigint")).cast("decimal(20,0)")).alias("co2"),
        "views",
        "purchases",
        "reviews",
    )


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """The five KPIs per model from :func:`weekly_kpi_sums`. Reviews are a snapshot
    copied to every week, so a country's latest rated week counts."""
    measures = ("units", "turnover", "store_weeks", "margin", "co2", "views", "purchases")
    rated = F.when(F.col("reviews").isNotNull(), F.col("week_id"))
    per_country = sums.groupBy("mdl_num_model_r3", "cnt_country_code").agg(
        *[F.sum(c).alias(c) for c in measures], F.max_by("reviews", rated).alias("_r")
    )
    per_model = per_country.groupBy("mdl_num_model_r3").agg(
        *[F.sum(c).alias(c) for c in measures],
        F.sum("_r.nb_view").alias("_reviews"),
        F.sum(F.col("_r.av_rate") * F.col("_r.nb_view")).alias("_weighted"),
    )
    return per_model.select(
        "mdl_num_model_r3",
        ratio("units", "store_weeks").alias("exit_rate"),
        ratio("turnover", "store_weeks").alias("turnover_per_store"),
        ratio("_weighted", "_reviews").alias("rating"),
        ratio("margin", "co2").alias("margin_per_kg_co2"),
        ratio("purchases", "views").alias("conversion"),
    )
