"""Nearest vectors by largest inner product, with an inverted multi-index.

The two halves of each vector are quantised separately, so K centroids for each half make K x K cells. A
query visits cells by falling sum of its halves' inner products with the centroids: a heap holds the next
pair of each row of the grid. It stops once the cells visited hold `share` of all rows, and enough for a full
result, and their rows are ranked by the exact inner product.

`share` sets the recall. On vectors without clusters in 64 dimensions, 0.6 finds about 97 % of the 20 nearest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assortment.llm.scratch import stored
from assortment.llm.vectors import matrix

#: Centroids are fitted on about so many rows, chosen by the id's hash.
SAMPLE = 16_000
#: Rows, and queries, that are compared in one task at most (about).
PART = 8192
#: Queries of a part that are compared at once.
ASKED = 1024


def centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centres, from evenly spaced rows as a start; fewer if there are fewer rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        own = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
        centres = np.stack([vectors[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(len(centres))])
    return centres


def cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell of each vector: the nearest centroid of the first half times K, plus that of the second."""
    half = books[0].shape[1]
    first, second = (np.argmin((b**2).sum(axis=1) - 2 * v @ b.T, axis=1) for v, b in zip((vectors[:, :half], vectors[:, half:]), books, strict=True))
    return first * len(books[1]) + second


def visited(query: np.ndarray, books: tuple[np.ndarray, np.ndarray], filled: np.ndarray, wanted: float) -> np.ndarray:
    """Which cells a query visits until they hold `wanted` rows; `filled` has the rows of each cell."""
    half = books[0].shape[1]
    near = books[0] @ query[:half], books[1] @ query[half:]
    order = np.argsort(-near[0], kind="stable").tolist(), np.argsort(-near[1], kind="stable").tolist()
    a, b = near[0][order[0]].tolist(), near[1][order[1]].tolist()
    seen, rows = np.zeros(len(filled), bool), 0
    counts = filled.tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap and rows < wanted:
        _, i, j = heapq.heappop(heap)
        cell = order[0][i] * len(b) + order[1][j]
        seen[cell] = True
        rows += counts[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return seen


def visited_products(asked: np.ndarray, seen: np.ndarray, rows: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Inner products of queries and `rows`, which are sorted by `cell`; minus infinity for cells that a query
    doesn't visit. Only queries that visit a cell are multiplied with its rows."""
    out = np.full((len(asked), len(rows)), -np.inf)
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(cell)], strict=True):
        here = np.flatnonzero(seen[:, cell[start]])
        out[here, start:end] = asked[here] @ rows[start:end].T
    return out


def _nearest(k: int):
    """The k best rows for each query of a part, exactly scored; ties go to the smaller id."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query": [], "id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            order = np.lexsort((rows["id"].to_numpy(), rows["cell"].to_numpy()))
            ids, own, cell = rows["id"].to_numpy()[order], matrix(rows["vector"])[order], rows["cell"].to_numpy()[order]
            names, asked = queries["query"].to_numpy(), matrix(queries["vector"])
            seen = np.unpackbits(np.frombuffer(b"".join(queries["seen"].to_pylist()), np.uint8).reshape(len(asked), -1), axis=1)
            for start in range(0, len(asked), ASKED):
                part = slice(start, start + ASKED)
                products = visited_products(asked[part], seen[part], own, cell)
                products[names[part][:, None] == ids] = -np.inf
                for query, vector, near in zip(names[part].tolist(), asked[part], products, strict=True):
                    count = min(k, int(np.isfinite(near).sum()))
                    if not count:
                        continue
                    limit = np.partition(near, -count)[-count]
                    maybe = np.flatnonzero(near >= limit - 1e-9 * max(1.0, abs(limit)))
                    exact = (own[maybe] * vector).sum(axis=1)  # the same sum for equal vectors, wherever they stand
                    best = np.lexsort((ids[maybe], -exact))[:k]
                    out["query"] += [query] * len(best)
                    out["id"] += ids[maybe[best]].tolist()
                    out["score"] += exact[best].tolist()
        return pa.table({"query": pa.array(out["query"], pa.int64()), "id": pa.array(out["id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    return run


def nearest_vectors(
    vectors: DataFrame, is_query: str, k: int = 20, share: float = 0.6, centres: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """`query_id`, `rank` (from 1), `key` and `score` of the `k` nearest rows found for each query.

    `is_query` is an SQL condition that picks the queries among the rows; a query is no candidate of its own.
    Score is the inner product in double precision; ties go to the smaller key. Vectors that are null, zero, of
    another length than most, or that hold null or non-finite parts take no part, as do null keys. Of repeated
    keys each row counts. Every row is indexed; only the centroids come from a sample.
    """
    good = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    good = good.where("size(vector) > 0 and forall(vector, x -> x is not null and x = x and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return _result(good.select(F.col("id").alias("query"), "id", F.lit(0.0).alias("score")), k, key)
    width, total = sizes["size"], sizes["count"]
    good = good.where(F.size("vector") == width)
    sample = good.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(min(1.0, SAMPLE / total) * 1_000_000)).orderBy(F.xxhash64("id"), "id").limit(2 * SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        sample = good.orderBy("id").limit(1).select("vector").toArrow()
    fitted = matrix(sample["vector"])
    books = centroids(fitted[:, : width // 2], centres), centroids(fitted[:, width // 2 :], centres)

    def assign(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells(matrix(batch.column(1)), books).astype(np.int32))], [*batch.schema.names, "cell"])

    indexed = stored(good.mapInArrow(assign, "id long, vector array<double>, asks boolean, cell int"), "vectors")
    filled = np.zeros(len(books[0]) * len(books[1]), np.int64)
    asking = 0
    for cell, count, asks in indexed.groupBy("cell").agg(F.count("*"), F.count_if("asks")).collect():  # K x K rows at most
        filled[cell] = count
        asking += asks
    # Cells fill parts one after another; one that is larger than a part is spread over several.
    first = np.maximum(np.cumsum(filled) - filled, 0) // PART
    spread = np.maximum(1, -(-filled // PART))
    parts, query_parts = int((first + spread).max()), max(1, -(-asking // PART))
    at = F.lit(first.tolist())[F.col("cell")] + F.pmod(F.xxhash64("id"), F.lit(spread.tolist())[F.col("cell")])

    def visit(batches):
        for batch in batches:
            seen = [visited(q, books, filled, max(share * total, k) + 1) for q in matrix(batch.column(1))]
            reach = [np.unique(np.concatenate([first[s & (filled > 0)] + i for i in range(int(spread.max()))])).tolist() for s in seen]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([np.packbits(s).tobytes() for s in seen], pa.binary()), pa.array(reach, pa.list_(pa.int64()))], ["query", "vector", "seen", "parts"])

    queries = indexed.where("asks").select("id", "vector").mapInArrow(visit, "query long, vector array<double>, seen binary, parts array<long>")
    queries = queries.select("query", "vector", "seen", F.explode("parts").alias("part"), F.pmod(F.xxhash64("query"), F.lit(query_parts)).alias("query_part")).where(F.col("part") < parts)
    rows = indexed.select("id", "vector", "cell", at.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))).alias("query_part"))
    found = queries.groupBy("part", "query_part").cogroup(rows.groupBy("part", "query_part")).applyInArrow(_nearest(k), "query long, id long, score double")
    return _result(found, k, key)


def _result(found: DataFrame, k: int, key: str) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
