"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assortment.llm import toxicity
from assortment.llm.decontamination import contained_items
from assortment.llm.exact_search import best_products
from assortment.llm.near_duplicates import near_duplicate_groups
from assortment.llm.page_text import page_texts
from assortment.llm.piece_sampling import sampled_segmentations
from assortment.llm.source_divergence import source_divergence
from assortment.llm.substring_dedup import remove_repeated_passages
from assortment.llm.token_counts import token_counts
from assortment.llm.url_filter import judged_urls
from assortment.llm.vector_codes import vector_codes
from assortment.llm.vector_search import nearest_vectors
from assortment.sources.lake import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts(read_table(spark, folder, "documents"), piece_model())


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different sampled segmentations of every document into pieces."""
    return sampled_segmentations(read_table(spark, folder, "documents"), piece_model())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled keys; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(documents, labels.where(~held_out), "toxic")
    scored = toxicity.score(documents, model, keep=[F.col("doc_id")])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents on four-word shingles, with one document of each kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=4, percent=80)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages cut that an earlier document or part has already."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def main_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_table(spark, folder, "pages"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judged_urls(read_table(spark, folder, "pages"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How differently the sources of each language use words, and the words that stand out in each."""
    return source_divergence(read_table(spark, folder, "documents"))


def best_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the largest inner product for every fiftieth vector, exactly."""
    return best_products(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector as hex digits with its error, the error of its label, and a digest of the codebooks."""
    codes = vector_codes(read_table(spark, folder, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codes.books.ravel().tolist())).encode()).hexdigest()
    labels = codes.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = codes.rows.join(labels, F.col("label").eqNullSafe(F.col("of")))
    text = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return rows.select("vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
