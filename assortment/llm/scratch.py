"""Intermediate tables that several later steps read, kept where every executor can reach them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from assortment.sources.storage import new_run_folder


#: Bytes of a table that Spark hands to Python at once while a table is stored.
BATCH_BYTES = 8 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within the block, jobs pass rows to Python in batches of few bytes, however long their texts are."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Folders that this process has written and not removed.
_made: set[str] = set()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    Later steps then read files instead of repeating the work, also after an executor is lost.
    """
    return stored_at(df, label)[0]


def stored_at(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Like `stored`, with the folder, which `removed` takes once nothing reads it any more."""
    path = new_run_folder(df.sparkSession, label)
    _made.add(path)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def removed(spark: SparkSession, path: str) -> None:
    """Remove a folder that `stored_at` has written in this process; others are refused."""
    if path not in _made:
        raise ValueError(f"not written here: {path}")
    _made.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
