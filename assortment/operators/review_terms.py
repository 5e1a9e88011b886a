"""Words that stand out in reviews with low notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assortment.functions import digits_to_bigint, ratio
from assortment.operators.reports import with_category

LOW_NOTE = 2


def distinct_words(*texts: str) -> Column:
    """The different words of text columns: longest runs of letters and combining marks, lower-cased. NULL has none."""
    words = [F.coalesce(F.regexp_extract_all(F.col(t), F.lit(r"[\p{L}\p{M}]+"), 0), F.array().cast("array<string>")) for t in texts]
    return F.array_distinct(F.transform(F.concat(*words), F.lower))


def low_note_review_terms(reviews: DataFrame, sku: DataFrame) -> DataFrame:
    """Per department and word, how much more often reviews with a low note have the word than all reviews.

    Counts are made per model and word where reviews are read, so that no text is
    shuffled and a model with many reviews arrives as one row per word.
    """
    rated = reviews.where(F.col("note").isNotNull() & F.col("unpublished_at").isNull()).withColumn(
        "mdl_num_model_r3", digits_to_bigint(F.trim("product_code"))
    ).where(F.col("mdl_num_model_r3").isNotNull())
    low = F.col("note") <= LOW_NOTE

    def counted(rows: DataFrame, *by: str) -> DataFrame:
        per_model = rows.groupBy("mdl_num_model_r3", *by).agg(F.count("*").alias("reviews"), F.count_if("_low").alias("low_reviews"))
        return with_category(per_model, sku).groupBy("dpt_label", *by).agg(F.sum("reviews").alias("reviews"), F.sum("low_reviews").alias("low_reviews"))

    words = counted(rated.select("mdl_num_model_r3", low.alias("_low"), F.explode(distinct_words("title", "body")).alias("word")), "word")
    totals = counted(rated.select("mdl_num_model_r3", low.alias("_low"))).select(
        F.col("dpt_label").alias("_dpt"), F.col("reviews").alias("_all"), F.col("low_reviews").alias("_all_low")
    )
    return words.join(totals, F.col("dpt_label").eqNullSafe(F.col("_dpt"))).select(
        "dpt_label", "word", "reviews", "low_reviews", ratio(ratio("low_reviews", "_all_low"), ratio("reviews", "_all")).alias("lift")
    )
