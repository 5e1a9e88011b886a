"""Vectors held as arrays, for jobs that compare them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix, a row for each list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(lists), -1)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel(), kind))


def whole_vectors(vectors: DataFrame, vector: str, scale: int, largest: float) -> DataFrame:
    """`vectors` with `whole`: each component x as the integer floor(scale * x), with x in double precision.

    Left out are vectors that are null or empty, that hold a null, a non-finite component or one of `largest`
    or more in size, and vectors of another length than most have (of several such lengths, the smallest stays).
    """
    good = vectors.withColumn("whole", F.col(vector).cast("array<double>")).where(
        f"size(whole) > 0 and forall(whole, x -> x is not null and x = x and abs(x) < double({largest}))"
    )
    common = good.groupBy(F.size("whole").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = common["size"] if common else 0
    return good.where(F.size("whole") == width).withColumn("whole", F.expr(f"transform(whole, x -> cast(floor({scale} * x) as int))"))
