"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are fitted by Lloyd's rounds over all vectors, in whole numbers, so that the result is the same
however the rows are dealt out. A part remembers its entry and the exact distance to it. After a round most
entries rest: a part whose own entry did not move is compared with the moved entries alone, since all others
have lost to its own entry before. Only parts whose own entry moved are compared with all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assortment.llm.scratch import removed, stored_at
from assortment.llm.vectors import lists, matrix, whole_vectors

#: Components of this size or more take no part: sums of squares would leave 64 bits.
LARGEST = 2.0**15


class Codes(NamedTuple):
    """`rows`: key, kept columns, `code` (an entry's index for each part) and `error`. `books`: part x entry x position."""

    rows: DataFrame
    books: np.ndarray


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to each entry, all of whole numbers."""
    top = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * rows.shape[1] * int(top) ** 2 < 2**53 else np.int64  # doubles hold these exactly, and are faster
    a, b = rows.astype(kind), entries.astype(kind)
    return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, away: np.ndarray) -> None:
    """Bring `code` and `away`, each row's nearest entry and its distance, up to date after the entries in `moved`
    have moved. Of equally near entries the first counts. A row without an entry has code -1."""
    stale = (code < 0) | moved[code]
    if stale.any():
        near = squared_distances(rows[stale], entries)
        code[stale] = near.argmin(axis=1)
        away[stale] = near.min(axis=1)
    active, rest = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(active) and len(rest):
        near = squared_distances(rows[rest], entries[active])
        entry, distance = active[near.argmin(axis=1)], near.min(axis=1)
        closer = (distance < away[rest]) | ((distance == away[rest]) & (entry < code[rest]))
        code[rest[closer]], away[rest[closer]] = entry[closer], distance[closer]


def _pass(books: np.ndarray, moved: np.ndarray):
    """Assign all parts of each batch anew; its first row carries the batch's sum and count for every entry."""
    parts, size, width = books.shape

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch["whole"], np.int64).reshape(-1, parts, width)
            code, away = matrix(batch["code"], np.int64).copy(), matrix(batch["away"], np.int64).copy()
            totals = np.zeros((parts, size, width + 1), np.int64)
            for j in range(parts):
                own, distance = code[:, j].copy(), away[:, j].copy()
                reassign(rows[:, j], books[j], moved[j], own, distance)
                code[:, j], away[:, j] = own, distance
                np.add.at(totals[j], own, np.column_stack([rows[:, j], np.ones(len(rows), np.int64)]))
            new = {"code": lists(code, pa.int32()), "away": lists(away, pa.int64()), "totals": pa.array([totals.ravel().tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([new.get(n, batch[n]) for n in batch.schema.names], batch.schema.names)

    return run


def vector_codes(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()
) -> Codes:
    """Codes of all vectors, and the codebooks they point into.

    Components become floor(`scale` * x). Vectors are cut into `parts` equal consecutive parts. The codebook of a
    part starts as that part of the `entries` rows with the smallest keys, and is fitted in `rounds` rounds:
    every part goes to its nearest entry, of equally near ones to the first, and each entry then moves to the
    rounded-down mean of its parts. An entry without parts stays. `error` sums a vector's squared distances.

    Left out are rows with a null key, and vectors that are null or empty, hold null or non-finite components or
    some of 32,768 or more in size, or have another length than most. Each row counts, also with a repeated key.
    An empty table gives no rows and no codebooks. A length that `parts` does not divide raises ValueError.
    """
    spark = vectors.sparkSession
    good = whole_vectors(vectors.where(F.col(key).isNotNull()), vector, scale, LARGEST)
    state = good.select(
        F.col(key).alias("key"), F.struct(*keep).alias("kept") if keep else F.lit(None).cast("struct<none:int>").alias("kept"), "whole",
        F.array_repeat(F.lit(-1), parts).alias("code"), F.array_repeat(F.lit(0).cast("long"), parts).alias("away"), F.lit(None).cast("array<long>").alias("totals"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in state.schema])
    state, folder = stored_at(state, "vector-codes")
    first = np.array([r["whole"] for r in state.orderBy("key", "whole").select("whole").limit(entries).collect()], np.int64)
    width = first.shape[1] if len(first) else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    books = first.reshape(len(first), parts, width // parts).swapaxes(0, 1).copy()
    moved = np.ones(books.shape[:2], bool)
    for i in range(rounds + 1 if len(first) else 0):
        state, done = stored_at(state.mapInArrow(_pass(books, moved), schema), "vector-codes")[0:2]
        removed(spark, folder)
        folder = done
        if i < rounds:
            sums = state.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect()  # a row for each position of the codebooks
            totals = np.zeros(books.size + moved.size, np.int64)
            for at, value in sums:
                totals[at] = value
            totals = totals.reshape(*moved.shape, -1)
            count = totals[:, :, -1:]
            new = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)
            moved, books = (new != books).any(axis=2), new
    error = F.aggregate("away", F.lit(0).cast("long"), lambda a, b: a + b)
    return Codes(state.select(F.col("key").alias(key), *[F.col(f"kept.{c}").alias(c) for c in keep], "code", error.alias("error")), books)
