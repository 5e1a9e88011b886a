"""The exact best matches by inner product, with a table of distances to pivots.

Pivots are some of the vectors. The distances of a query q and a row x to a pivot differ by at most the distance
between q and x, so the largest difference over all pivots is a lower bound of it. With the lengths of both, that
is an upper bound of their inner product. A query takes the rows by falling bound, and stops where no bound
reaches the k-th best product found. Its products with the pivots give it a limit to begin with.

Vectors are whole numbers, and so are their products: nothing is rounded but the bounds, which have a margin.
The bounds leave out much where vectors form groups, and little where they are spread evenly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assortment.llm.scratch import stored
from assortment.llm.vectors import lists, matrix, whole_vectors

#: Components of this size or more take no part: products would leave 64 bits.
LARGEST = 2.0**20
#: Pivots are picked among about so many rows, chosen by the key's hash.
SAMPLE = 4096
#: Rows and queries that one task compares (about).
ROWS, QUERIES = 2048, 4096
#: Rows whose products a query computes first; then twice as many, and so on.
FIRST = 64


def spread_rows(rows: np.ndarray, count: int) -> np.ndarray:
    """Indexes of up to `count` different rows far from each other: each next one is the farthest from those before."""
    picked = [0]
    away = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(picked) < count and away.max() > 0:
        picked.append(int(away.argmax()))
        away = np.minimum(away, ((rows - rows[picked[-1]]) ** 2).sum(axis=1))
    return np.array(picked)


def upper_bounds(asked: np.ndarray, asked_far: np.ndarray, rows: np.ndarray, rows_far: np.ndarray) -> np.ndarray:
    """For each pair of a query and a row, a number that their inner product doesn't exceed.

    `asked` and `rows` are squared lengths, the others distances to the pivots, one column for each.
    """
    apart = np.zeros((len(asked), len(rows)))
    for q, x in zip(asked_far.T, rows_far.T, strict=True):
        np.maximum(apart, np.abs(q[:, None] - x), out=apart)
    both = asked[:, None] + rows
    return (both - apart**2) / 2 + 1e-9 * both + 1e-6


def best_rows(query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and products of the `k` best rows, as far as they reach `limit`; ties go to the smaller id."""
    order = np.flatnonzero(bounds >= limit)
    order = order[np.argsort(-bounds[order], kind="stable")]
    at, step, found, products = 0, FIRST, order[:0], np.zeros(0, rows.dtype)
    while at < len(order) and bounds[order[at]] >= limit:
        some = order[at : at + step]
        found, products = np.concatenate([found, some]), np.concatenate([products, rows[some] @ query])
        best = np.lexsort((ids[found], -products))[:k]
        found, products = found[best], products[best]
        if len(found) == k:
            limit = max(limit, products[-1])
        at, step = at + step, 2 * step
    return found[products >= limit], products[products >= limit]


def _compare(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query": [], "id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            own, asked = matrix(rows["whole"], np.int64), matrix(queries["whole"], np.int64)
            if own.shape[1] * float(np.abs(own).max()) * float(np.abs(asked).max()) < 2**53:  # then doubles are exact, and faster
                own, asked = own.astype(np.float64), asked.astype(np.float64)
            ids, far = rows["id"].to_numpy(), matrix(rows["far"])
            sizes, asked_sizes, asked_far = ((own.astype(np.float64)) ** 2).sum(axis=1), ((asked.astype(np.float64)) ** 2).sum(axis=1), matrix(queries["far"])
            names, limits = queries["id"].to_numpy(), queries["limit"].to_numpy()
            for start in range(0, len(asked), 256):  # bounds for some queries at a time
                part = slice(start, start + 256)
                bounds = upper_bounds(asked_sizes[part], asked_far[part], sizes, far)
                bounds[names[part][:, None] == ids] = -np.inf
                for name, query, row, limit in zip(names[part].tolist(), asked[part], bounds, limits[part], strict=True):
                    found, products = best_rows(query, row, ids, own, k, max(limit, -1e300))
                    out["query"] += [name] * len(found)
                    out["id"] += ids[found].tolist()
                    out["score"] += products.astype(np.int64).tolist()
        return pa.table({n: pa.array(v, pa.int64()) for n, v in out.items()})

    return run


def best_products(
    vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, pivots: int = 32, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """`query_id`, `rank` (from 1), `key` and `score` of the `k` rows with the largest inner product for each query.

    Components become floor(`scale` * x), and `score` is the inner product of these whole numbers. `is_query` is an
    SQL condition on the rows' columns. A query is compared with all rows of other keys; if there are fewer than
    `k`, it gets these. Ties go to the smaller key.

    Left out are rows with a null key, and vectors that are null or empty, hold null or non-finite components or
    some of 1,048,576 or more in size, or have another length than most. Of rows with the same key each is a
    candidate, and the smallest vector asks. Without vectors or queries there are no rows.
    """
    good = whole_vectors(vectors.where(F.col(key).isNotNull()), vector, scale, LARGEST)
    good = good.select(F.col(key).cast("long").alias("id"), "whole", F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    total, asking = good.agg(F.count("*"), F.count_if("asks")).first()
    share = int(1_000_000 * min(1.0, SAMPLE / max(total, 1)))
    sample = good.where((F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= share) | (F.lit(total) <= SAMPLE)).orderBy(F.xxhash64("id"), "id", "whole").limit(2 * SAMPLE).select("id", "whole").toArrow()
    chosen = spread_rows(matrix(sample["whole"]), max(pivots, k + 1)) if sample.num_rows else np.zeros(0, int)
    corners = matrix(sample["whole"])[chosen] if sample.num_rows else np.zeros((0, 1))
    names = sample["id"].to_numpy()[chosen]

    def measure(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, ids = matrix(batch["whole"]), batch["id"].to_numpy()
            far = np.sqrt(np.stack([((rows - c) ** 2).sum(axis=1) for c in corners], axis=1))
            products = np.where(ids[:, None] == names, -np.inf, rows @ corners.T)
            sure = np.sort(products, axis=1)[:, -k] if len(corners) >= k else np.full(len(rows), -np.inf)
            sure = np.where(np.isfinite(sure), sure - 1e-9 * np.abs(sure), -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(far, pa.float64()), pa.array(sure)], [*batch.schema.names, "far", "limit"])

    measured = stored(good.mapInArrow(measure, "id long, whole array<int>, asks boolean, far array<double>, limit double"), "pivot-table")
    row_parts, query_parts = max(1, -(-total // ROWS)), max(1, -(-asking // QUERIES))
    asks = measured.where("asks").groupBy("id").agg(F.min(F.struct("whole", "far", "limit")).alias("q")).select("id", "q.*")
    asks = asks.select("*", F.pmod(F.xxhash64("id"), F.lit(query_parts)).alias("query_part"), F.explode(F.sequence(F.lit(0), F.lit(row_parts - 1))).alias("row_part"))
    # Rows that share a key go to different parts, as do all others.
    rows = measured.select("id", "whole", "far", F.pmod(F.xxhash64("id", "whole"), F.lit(row_parts)).cast("int").alias("row_part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))).alias("query_part"))
    found = asks.groupBy("row_part", "query_part").cogroup(rows.groupBy("row_part", "query_part")).applyInArrow(_compare(k), "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
