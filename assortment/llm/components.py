"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.llm.scratch import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node` and `root`, the smallest node it is linked with over any number of links.

    Only nodes with a link to another node are returned. Links are re-hung onto ever smaller
    nodes (large star, then small star) until each node hangs on its root; a chain of n links
    takes about log n rounds. Every step is an aggregation and a join, so a node with very many
    links is handled like any skewed join key.
    """
    hung = stored(_down(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    before = _state(hung)
    while before[0]:
        hung = stored(_small_star(_large_star(hung)), "links")
        now = _state(hung)
        if now == before:
            break
        before = now
    return hung.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    ends = links.where("u is not null and v is not null and u != v")
    return ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node beside it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _down(links.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _down(moved.union(least.select("u", F.col("m").alias("v"))))
