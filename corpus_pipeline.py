"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the one before kept, and returns a DataFrame;
all but the last return the columns of `docs`. `run` applies them to the documents of a folder of corpus tables.
Null and empty texts have nothing that a filter looks for, so they stay, and nulls in other columns change nothing.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assortment.llm import toxicity
from assortment.llm.decontamination import contained_items
from assortment.llm.jobs import piece_model
from assortment.llm.near_duplicates import near_duplicate_groups
from assortment.llm.piece_sampling import sampled_segmentations
from assortment.llm.scratch import stored
from assortment.llm.substring_dedup import remove_repeated_passages
from assortment.sources.lake import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half, learnt from the labelled ones."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), "toxic")
    scored = toxicity.score(docs, model, keep=[F.struct("*").alias("row")])
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates on five-word shingles, the one with the smallest id."""
    groups = near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(groups.where("not kept and doc_id is not null").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those of which nothing is left go."""
    cut = remove_repeated_passages(docs)
    kept = cut.where("removed_sentences = 0 or length(trim(text)) > 0")
    return kept.withColumn("n_chars", F.when(F.col("removed_sentences") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    found = stored(contained_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of each document into pieces."""
    return sampled_segmentations(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn; each result is written, and read by the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
