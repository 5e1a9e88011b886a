"""Web analytics: product views and purchases from two feeds, per visit and per week.

The nested session feed is flattened with two explodes. Only the hit fields
used are extracted (so the Parquet reader skips the others), and hits are
filtered with a higher-order ``filter`` before the second explode so that only
product-view and purchase hits are multiplied by their products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.functions import digits_to_bigint, iso_week_id
from assortment.scope import Scope

VIEW = "product_view"
PURCHASE = "product_purchase"
EVENT_LABELS = {"product.page_display": VIEW, "product.purchased": PURCHASE}
FEED_COLUMNS = ("productSKU", "visitUniqueId", "ddate", "country", "transactionID", "action_label")


def landing_date() -> F.Column:
    """Landing day from the ``year``/``month``/``day`` columns (NULL if not a real day)."""
    return F.try_to_date(F.concat_ws("-", "year", "month", "day"), "y-M-d")


def flatten_sessions(sessions: DataFrame, scope: Scope, since: dt.date | None = None) -> DataFrame:
    """One row per session x product-view/purchase hit x product.

    Action ``2`` is a product view; action ``6`` with a transaction id is a
    purchase; other hits are dropped. ``since`` keeps only sessions that
    landed after that day (an incremental load).
    """
    rows = sessions.where(F.col("partition_0").isin(list(scope.countries)) & (F.col("year") >= scope.start_year))
    if since is not None:
        rows = rows.where(_landed_after(since))
    # Only three leaf fields of the hits are read: extracting them as arrays
    # lets Parquet skip the rest of the nested hit and product structs.
    hits = F.arrays_zip(
        F.col("hits.eCommerceAction.action_type").alias("action"),
        F.col("hits.transaction.transactionId").alias("txn"),
        F.transform(F.col("hits.product"), lambda products: products["productSKU"]).alias("skus"),
    )
    kept_hits = F.filter(hits, lambda h: (h["action"] == "2") | ((h["action"] == "6") & h["txn"].isNotNull()))
    exploded = rows.select(
        F.concat(F.col("visitId").cast("string"), F.lit("-"), F.col("fullVisitorId")).alias("visitUniqueId"),
        F.try_to_date(F.col("date"), "yyyyMMdd").alias("ddate"),
        F.col("partition_0").alias("country"),
        F.explode(kept_hits).alias("_hit"),
    )
    products = exploded.select(
        "visitUniqueId",
        "ddate",
        "country",
        F.col("_hit.txn").alias("transactionID"),
        F.when(F.col("_hit.action") == "2", F.lit(VIEW)).otherwise(F.lit(PURCHASE)).alias("action_label"),
        F.explode(F.col("_hit.skus")).alias("productSKU"),
    )
    return products.select(*FEED_COLUMNS)


def _landed_after(since: dt.date) -> F.Column:
    """Landing day after ``since``, written on the ``year``/``month``/``day``
    partition columns so that partition pruning applies."""
    y, m, d = since.year, since.month, since.day
    return (
        (F.col("year") > y)
        | ((F.col("year") == y) & (F.col("month") > m))
        | ((F.col("year") == y) & (F.col("month") == m) & (F.col("day") > d))
    )


def normalize_events(events: DataFrame, scope: Scope, since: dt.date | None = None) -> DataFrame:
    """Flat page events as product view and purchase rows (every country).

    Only the exact event names count; a purchase needs no transaction id. The
    date is the landing day.
    """
    rows = events.where((F.col("year") >= scope.start_year) & F.col("event_name").isin(list(EVENT_LABELS)))
    if since is not None:
        rows = rows.where(_landed_after(since))
    label = F.when(F.col("event_name") == "product.page_display", F.lit(VIEW)).otherwise(F.lit(PURCHASE))
    return rows.select(
        F.col("product_id").alias("productSKU"),
        F.concat(F.col("visit_id"), F.lit("-"), F.col("visitor_id")).alias("visitUniqueId"),
        landing_date().alias("ddate"),
        F.col("partition_0").alias("country"),
        F.col("transaction_ID").alias("transactionID"),
        label.alias("action_label"),
    )


VISIT_COLUMNS = (
    "productSKU",
    "visitUniqueId",
    "transactionID",
    "country",
    "day_id_day",
    "week_id",
    "has_product_view",
    "has_product_purchase",
)


def consolidate_visits(feeds: DataFrame, scope: Scope) -> DataFrame:
    """One row per product, visit, transaction, country and day with 0/1 view
    and purchase flags. Product texts that are not whole numbers are dropped;
    days outside the calendar get a NULL day and week."""
    rows = feeds.select(
        digits_to_bigint(F.col("productSKU")).alias("productSKU"),
        "visitUniqueId",
        "transactionID",
        "country",
        "ddate",
        "action_label",
    ).where(F.col("productSKU").isNotNull())
    flags = rows.groupBy("productSKU", "visitUniqueId", "transactionID", "country", "ddate").agg(
        F.max(F.when(F.col("action_label") == VIEW, 1).otherwise(0)).alias("has_product_view"),
        F.max(F.when(F.col("action_label") == PURCHASE, 1).otherwise(0)).alias("has_product_purchase"),
    )
    in_calendar = F.col("ddate").between(F.lit(scope.calendar_first), F.lit(scope.calendar_last))
    day = F.when(in_calendar, F.col("ddate"))
    return flags.select(
        "productSKU",
        "visitUniqueId",
        "transactionID",
        "country",
        day.alias("day_id_day"),
        iso_week_id(day).alias("week_id"),
        F.col("has_product_view").cast("int").alias("has_product_view"),
        F.col("has_product_purchase").cast("int").alias("has_product_purchase"),
    )


FUNNEL_COLUMNS = (
    "productSKU",
    "week_id",
    "country",
    "has_product_view",
    "has_product_purchase",
    "unique_product_visits_trans",
)


def weekly_funnel(visits: DataFrame, per_visit: bool = False) -> DataFrame:
    """Weekly views and purchases per model and country.

    Visits are deduplicated on product, visit, week, country and both flags;
    a purchase then implies a view. A visit that viewed without a transaction
    id and bought with one therefore counts two views; ``per_visit=True``
    counts each visit once instead.
    """
    rows = visits.where(F.col("week_id").isNotNull())
    if per_visit:
        distinct = rows.groupBy("productSKU", "visitUniqueId", "week_id", "country").agg(
            F.max("has_product_view").alias("has_product_view"),
            F.max("has_product_purchase").alias("has_product_purchase"),
        )
    else:
        distinct = rows.select(
            "productSKU", "visitUniqueId", "week_id", "country", "has_product_view", "has_product_purchase"
        ).distinct()
    view = F.greatest("has_product_view", "has_product_purchase")
    return (
        distinct.select("productSKU", "week_id", "country", view.alias("_v"), F.col("has_product_purchase").alias("_p"))
        .groupBy("productSKU", "week_id", "country")
        .agg(
            F.sum("_v").cast("bigint").alias("has_product_view"),
            F.sum("_p").cast("bigint").alias("has_product_purchase"),
            F.sum(F.col("_v") * F.col("_p")).cast("bigint").alias("unique_product_visits_trans"),
        )
    )


def visit_models(feeds: DataFrame) -> DataFrame:
    """What a visit did with each model that it met: ``viewed`` and ``bought``, over all of its rows in the feeds."""
    rows = feeds.select("visitUniqueId", digits_to_bigint(F.col("productSKU")).alias("productSKU"), "action_label")
    return rows.where(F.col("productSKU").isNotNull() & F.col("visitUniqueId").isNotNull()).groupBy("visitUniqueId", "productSKU").agg(
        F.max(F.col("action_label") == VIEW).alias("viewed"), F.max(F.col("action_label") == PURCHASE).alias("bought")
    )


def bought_instead(visits: DataFrame) -> DataFrame:
    """For each model that visits looked at but did not buy, the models that they bought.

    ``visits`` is a stored :func:`visit_models`, since it is read for both sides. Only
    what one visit bought meets what the same visit passed over.
    """
    passed = visits.where(F.col("viewed") & ~F.col("bought")).select("visitUniqueId", F.col("productSKU").alias("mdl_num_model_r3"))
    bought = visits.where("bought").select("visitUniqueId", F.col("productSKU").alias("instead_model"))
    pairs = passed.join(bought, "visitUniqueId").groupBy("mdl_num_model_r3", "instead_model").agg(F.count("*").alias("visits"))
    totals = passed.groupBy("mdl_num_model_r3").agg(F.count("*").alias("passed_over_visits"))
    return pairs.join(totals, "mdl_num_model_r3").select(
        "mdl_num_model_r3", "instead_model", "visits", "passed_over_visits", (F.col("visits") / F.col("passed_over_visits")).alias("share")
    )


def both_feeds(sessions: DataFrame, events: DataFrame, scope: Scope) -> DataFrame:
    return flatten_sessions(sessions, scope).unionByName(normalize_events(events, scope))


def approx_weekly_unique_visitors(sessions: DataFrame, events: DataFrame, scope: Scope) -> DataFrame:
    """Approximate distinct visitors per model and ISO week who viewed the
    product page, over both feeds. Visitor ids are prefixed by feed, since the
    feeds have separate id spaces. Counts are exact up to 16,384 visitors and
    within about 1% beyond."""
    rows = sessions.where(F.col("partition_0").isin(list(scope.countries)) & (F.col("year") >= scope.start_year))
    hits = F.arrays_zip(
        F.col("hits.eCommerceAction.action_type").alias("action"),
        F.transform(F.col("hits.product"), lambda products: products["productSKU"]).alias("skus"),
    )
    session_views = rows.select(
        F.concat(F.lit("ga:"), F.col("fullVisitorId")).alias("visitor"),
        F.try_to_date(F.col("date"), "yyyyMMdd").alias("ddate"),
        F.explode(F.filter(hits, lambda h: h["action"] == "2")).alias("_hit"),
    ).select("visitor", "ddate", F.explode(F.col("_hit.skus")).alias("productSKU"))
    event_views = events.where(
        (F.col("year") >= scope.start_year) & (F.col("event_name") == "product.page_display")
    ).select(
        F.concat(F.lit("pa:"), F.col("visitor_id")).alias("visitor"),
        landing_date().alias("ddate"),
        F.col("product_id").alias("productSKU"),
    )
    views = (
        session_views.unionByName(event_views)
        .select(digits_to_bigint(F.col("productSKU"), signed=False).alias("productSKU"), "visitor", "ddate")
        .where(F.col("productSKU").isNotNull() & F.col("ddate").isNotNull())
    )
    return views.groupBy("productSKU", iso_week_id("ddate").alias("week_id")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("visitor", 14)).alias("visitors_approx"),
        F.count("*").alias("views"),
    )
