"""SKU identities and merged life-stage periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sku_identity_resolution(sku: DataFrame) -> DataFrame:
    """Group SKU surrogates that share a business SKU number into one identity.

    Each surrogate carries exactly one business number, so "shares a number"
    is already transitive: the connected components are the groups of one
    number. A group aggregate (partial, then final) replaces an iterative
    graph search: identity = smallest surrogate of the group, members = its size.
    """
    nodes = sku.select("sku_idr_sku", "sku_num_sku_r3").distinct()
    groups = nodes.groupBy("sku_num_sku_r3").agg(
        F.min("sku_idr_sku").alias("identity"), F.count("*").alias("members")
    )
    return nodes.join(groups, "sku_num_sku_r3", "inner").select("sku_idr_sku", "identity", "members")


def merge_intervals(intervals: DataFrame, keys: tuple[str, ...], start: str, end: str) -> DataFrame:
    """Merge overlapping or touching inclusive date intervals per ``keys``.

    Gaps and islands: ordered by start, an interval opens a new period when it
    begins more than one day after the latest end seen so far in its group.
    The window holds one group's intervals, which stay few per key.
    """
    ordered = Window.partitionBy(*keys).orderBy(start, end)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = intervals.withColumn("_reach", F.max(end).over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col(start) > F.date_add("_reach", 1)), 1).otherwise(0)
    )
    numbered = flagged.withColumn("_period", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_period").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.count("*").alias("intervals")
    ).drop("_period")


def lifestage_interval_merge(intervals: DataFrame) -> DataFrame:
    """Maximal continuous life stage 1 periods per model and sales organisation."""
    rows = intervals.select("model_r3", "sales_org_text", "date_begin", "date_end").distinct()
    merged = merge_intervals(rows, ("model_r3", "sales_org_text"), "date_begin", "date_end")
    return merged.select("model_r3", "sales_org_text", "date_begin", "date_end", "intervals")
