"""Where results are written, and how.

Tables are Parquet datasets. Appends that must be safe to retry go to their
own partition (a load batch, a month) and are written with dynamic partition
overwrite, so a retried write replaces that partition instead of adding
duplicate files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints: ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach. When it
    is unset (a local session, as in tests) a fresh local folder is created and
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="assortment-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run, under the shared storage root."""
    return f"{storage_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def publish(
    df: DataFrame,
    target: str,
    mode: str = "overwrite",
    partition_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
) -> None:
    """Publish ``df``.

    ``view`` registers a temporary view named ``target``; ``overwrite``
    replaces the whole table; ``append`` adds rows; ``append_partitions``
    adds partitions, replacing any partition it writes again (a retried load
    does not duplicate rows).
    """
    if mode == "view":
        df.createOrReplaceTempView(target)
        return
    if mode not in ("overwrite", "append", "append_partitions"):
        raise ValueError(f"unknown publish mode {mode!r}")
    if mode == "append_partitions" and not partition_by:
        raise ValueError("append_partitions needs partition columns")
    if partition_by or sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("append" if mode == "append" else "overwrite")
    if partition_by:
        writer = writer.option(
            "partitionOverwriteMode", "dynamic" if mode == "append_partitions" else "static"
        ).partitionBy(*partition_by)
    writer.parquet(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, but for hidden ones; none if the folder is missing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if not n.startswith(("_", "."))]


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(folder_names(spark, path))


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published table with its schema, so partition columns keep their
    types (a partition directory such as ``2024-01`` or ``202401`` would
    otherwise be inferred as a date or a number). A missing table reads as
    empty."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)
