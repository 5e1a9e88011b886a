"""Incremental loads: closed-week history, rebuilt current table and
day-marked and time-marked appends, with the upkeep that each load does.

A load writes one batch, a folder ``load_batch=...`` of its table, clustered
by product. A history batch is named after the weeks it holds, so a load finds
where the last one ended without reading data, and a run that stops before a
write commits leaves the old mark. Small batches are merged now and then: the
merged batch has a higher version, and readers leave out those it covers.

Every load stores statistics of all columns of what it wrote. They are
gathered while the rows are written and can be merged, so the statistics of a
table never need another scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assortment.operators.model_ranges import ModelRanges
from assortment.plans.statistics import gathered, local_rows, merged_wide, observed_write, per_column
from assortment.scope import Scope, week_monday
from assortment.sources.storage import folder_names, publish, read_published, table_exists

BATCH_COLUMN = "load_batch"
#: Rows of a weekly table per file (about): what one task writes.
ROWS_PER_FILE = 100_000
#: So many batches of weekly runs are merged into one.
MERGED_BATCHES = 8


@dataclass(frozen=True)
class WeeklyTable:
    """A history table of closed weeks and a current table of open weeks."""

    root: str
    name: str

    @property
    def history(self) -> str:
        return f"{self.root}/{self.name}_history"

    @property
    def current(self) -> str:
        return f"{self.root}/{self.name}_current"

    @property
    def statistics(self) -> str:
        return f"{self.root}/{self.name}_statistics"


class Batch(NamedTuple):
    """Closed weeks stored together: those after ``after`` up to ``upto``."""

    after: str
    upto: str
    version: int = 0

    @property
    def name(self) -> str:
        return f"{self.after}_{self.upto}_{self.version}"

    def covers(self, other: "Batch") -> bool:
        return self.version > other.version and self.after <= other.after and other.upto <= self.upto


#: Mark of a table that holds no week yet.
NO_WEEK = "000000"


def all_batches(spark: SparkSession, path: str) -> list[Batch]:
    parts = [n.removeprefix(f"{BATCH_COLUMN}=").split("_") for n in folder_names(spark, path) if n.startswith(f"{BATCH_COLUMN}=")]
    return sorted(Batch(after, upto, int(version)) for after, upto, version in parts)


def stored_batches(spark: SparkSession, path: str) -> list[Batch]:
    """The batches that make up a history table, oldest first."""
    found = all_batches(spark, path)
    return [b for b in found if not any(other.covers(b) for other in found)]


def replaced_batches(spark: SparkSession, table: WeeklyTable) -> list[str]:
    """Folders of a history that merged batches have replaced. No load removes
    them, since a reader may still use them; they can be deleted at any quiet time."""
    found = all_batches(spark, table.history)
    return [f"{table.history}/{BATCH_COLUMN}={b.name}" for b in found if any(other.covers(b) for other in found)]


def read_history(spark: SparkSession, table: WeeklyTable, schema: StructType, after_week: str = NO_WEEK) -> DataFrame:
    """Closed weeks later than ``after_week``. Batches of older weeks are not opened.
    Columns that a batch lacks are NULL."""
    paths = [f"{table.history}/{BATCH_COLUMN}={b.name}" for b in stored_batches(spark, table.history) if b.upto > after_week]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    return rows if after_week == NO_WEEK else rows.where(F.col("week_id") > after_week)


def last_week(spark: SparkSession, table: WeeklyTable) -> str | None:
    """Last week of the stored history, from the names of its batches."""
    return max((b.upto for b in stored_batches(spark, table.history)), default=None)


def read_weekly(spark: SparkSession, table: WeeklyTable, schema: StructType, after_week: str | None = None) -> DataFrame:
    """History plus current, as one table (no deduplication), or its weeks after
    ``after_week``. A load that stopped between its two writes leaves weeks in
    both tables; those of the history count."""
    history = read_history(spark, table, schema, after_week or NO_WEEK)
    since = max(last_week(spark, table) or NO_WEEK, after_week or NO_WEEK)
    return history.unionByName(read_published(spark, table.current, schema).where(F.col("week_id") > since))


def _log(wide: DataFrame, root: str, whole: bool) -> None:
    """Store the statistics of batches, each in the place of its batch."""
    publish(wide.coalesce(1), root, "overwrite" if whole else "append_partitions", partition_by=(BATCH_COLUMN,))


def _clustered(rows: DataFrame, keys: tuple[str, ...], count: int, ranges: int = 1) -> DataFrame:
    """Rows dealt out in files that each hold a range of ``keys``. Rows that lie in about as
    many ``ranges`` already stay where they are."""
    files = max(1, -(-count // ROWS_PER_FILE))
    if 1 < ranges <= 4 * files:
        return rows
    return rows.repartitionByRange(files, *keys) if keys else rows.repartition(files)


def load_weekly(
    spark: SparkSession,
    table: WeeklyTable,
    build: Callable[[str | None], DataFrame],
    scope: Scope,
    full_refresh: bool = False,
    cluster_by: tuple[str, ...] = (),
    ranges: Callable[[str | None], ModelRanges] = lambda mark: ModelRanges(),
) -> DataFrame:
    """Append closed weeks to history and rebuild the current table.

    ``build(mark)`` returns the table's rows for the weeks after ``mark``
    (all weeks when ``mark`` is None); builders turn the mark into date and
    partition filters on their sources. Weeks before the cutoff week (the ISO
    week of ``as_of`` minus the lag) go to history and are never restated;
    later weeks replace the current table. ``full_refresh`` ignores the mark
    and replaces both tables. Returns history plus current.

    Both are clustered by ``cluster_by``, so a filter on it skips files; ``ranges(mark)``
    are those that the built rows lie in. If the
    columns of ``build`` have changed since the last load, the stored weeks
    follow: added columns are NULL there, removed ones no longer show, and
    columns of another type are rewritten (:func:`sync_history_schema`).
    """
    mark = None if full_refresh else last_week(spark, table)
    rows = build(mark)
    if mark is not None:
        rows = rows.where(F.col("week_id") > mark)
        sync_history_schema(spark, table, rows.schema, cluster_by)
    schema, order = rows.schema, (*cluster_by, "week_id")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        closed = F.col("week_id") < scope.cutoff_week
        wide = rows.groupBy(closed.alias("_closed")).agg(*gathered(schema))  # two rows at most; it also fills the cache
        found = {r["_closed"]: r for r in wide.collect()}
        old, new = (found.get(k) for k in (True, False))
        upto = old["week_id__max"] if old else None
        batch = Batch(mark or NO_WEEK, upto or NO_WEEK).name
        if upto is not None or full_refresh:
            history = _clustered(rows.where(closed), cluster_by, old["_rows"] if old else 0, ranges(mark).count).withColumn(BATCH_COLUMN, F.lit(batch))
            publish(history, table.history, "overwrite" if full_refresh else "append_partitions", (BATCH_COLUMN,), order)
        publish(_clustered(rows.where(~closed), cluster_by, new["_rows"] if new else 0), table.current, "overwrite", sort_by=order)
        logged = local_rows(spark, [r.asDict() for r in found.values()], wide.schema).withColumn(BATCH_COLUMN, F.when(F.col("_closed"), batch).otherwise("current"))
        _log(logged.drop("_closed"), table.statistics, full_refresh)
    finally:
        rows.unpersist()
    small = [b for b in stored_batches(spark, table.history) if b.after != NO_WEEK and not b.version]
    if len(small) >= MERGED_BATCHES:
        merge_batches(spark, table, small, schema, cluster_by)
    return read_weekly(spark, table, schema)


def merge_batches(
    spark: SparkSession, table: WeeklyTable, batches: list[Batch], schema: StructType, cluster_by: tuple[str, ...] = (), retyped: bool = False
) -> None:
    """Store batches that follow each other as one, clustered anew; other batches stay as they are.
    Their statistics are merged, unless a column was ``retyped``."""
    parts = [sync_columns(spark.read.parquet(f"{table.history}/{BATCH_COLUMN}={b.name}"), schema) for b in batches]
    rows = reduce(DataFrame.unionByName, parts)
    wide = rows.agg(*gathered(schema)) if retyped else merged_wide(spark, _logs(table, [b.name for b in batches]))
    found = wide.collect()
    whole = Batch(batches[0].after, batches[-1].upto, 1 + max(b.version for b in all_batches(spark, table.history)))
    stored = _clustered(rows, cluster_by, found[0]["_rows"]).withColumn(BATCH_COLUMN, F.lit(whole.name))
    _log(local_rows(spark, [found[0].asDict()], wide.schema).withColumn(BATCH_COLUMN, F.lit(whole.name)), table.statistics, False)
    publish(stored, table.history, "append_partitions", (BATCH_COLUMN,), (*cluster_by, "week_id"))


def _logs(table: WeeklyTable, names: list[str]) -> list[str]:
    return [f"{table.statistics}/{BATCH_COLUMN}={n}" for n in names]


def weekly_statistics(spark: SparkSession, table: WeeklyTable) -> DataFrame:
    """Statistics of every column of history plus current, merged from those that the loads stored."""
    names = [b.name for b in stored_batches(spark, table.history)] + ["current"]
    return per_column(merged_wide(spark, [p for p in _logs(table, names) if table_exists(spark, p)]))


def since_date(mark_week: str | None) -> dt.date | None:
    """First day after a stored week mark: the Monday of the next ISO week."""
    if mark_week is None:
        return None
    return week_monday(mark_week) + dt.timedelta(days=7)


def rebuild_table(df: DataFrame, path: str, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a table that is rebuilt on every run, and read it back."""
    publish(df, path, mode="overwrite", sort_by=sort_by)
    return read_published(df.sparkSession, path, df.schema)


def _append(rows: DataFrame, path: str, mark: str, scope: Scope, full_refresh: bool, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write one load of an appended table, stamped with the run time.

    It is named after the mark that it started from, so a retried load takes its own
    place. The stamp is a partition, so that later steps open new loads alone.
    """
    stamped = rows.withColumn("_processing_time", F.lit(scope.run_ts).cast("timestamp"))
    whole, parts = full_refresh or mark == "none", ("_processing_time",)
    if whole:  # takes the place of all other loads
        batch = stamped.withColumn(BATCH_COLUMN, F.lit(mark)).sortWithinPartitions(BATCH_COLUMN, *parts, *sort_by)
        found = observed_write(batch, path, (BATCH_COLUMN, *parts)).drop(*[f"{BATCH_COLUMN}__{x}" for x in ("n", "min", "max", "d")])
    else:
        found = observed_write(stamped.sortWithinPartitions(*parts, *sort_by), f"{path}/{BATCH_COLUMN}={mark}", parts)
    _log(found.withColumn(BATCH_COLUMN, F.lit(mark)), f"{path}_statistics", whole)
    return read_published(rows.sparkSession, path, stamped.schema)


def last_value(spark: SparkSession, path: str, column: str):
    """Largest value of ``column`` in an appended table (its mark), from the statistics of its loads; or None."""
    logged = f"{path}_statistics"
    return spark.read.parquet(logged).agg(F.max(f"{column}__max")).first()[0] if table_exists(spark, logged) else None


def append_new_days(
    spark: SparkSession,
    path: str,
    build: Callable[[dt.date | None], DataFrame],
    scope: Scope,
    full_refresh: bool = False,
    mark_column: str = "ddate",
) -> DataFrame:
    """Append the rows that landed after the target's last ``ddate`` (all rows on
    a first run or a full refresh), stamped with the run time."""
    mark = None if full_refresh else last_value(spark, path, mark_column)
    return _append(build(mark), path, f"{mark:%Y%m%d}" if mark else "none", scope, full_refresh)


def append_new_batches(
    spark: SparkSession,
    path: str,
    build: Callable[[dt.datetime | None], DataFrame],
    scope: Scope,
    full_refresh: bool = False,
    sort_by: tuple[str, ...] = (),
) -> DataFrame:
    """Append rows built from source rows stamped after the target's last
    ``_processing_time``, restamped with this run's time."""
    mark = None if full_refresh else last_value(spark, path, "_processing_time")
    return _append(build(mark), path, f"{mark:%Y%m%dT%H%M%S%f}" if mark else "none", scope, full_refresh, sort_by)


def sync_columns(existing: DataFrame, incoming_schema: StructType) -> DataFrame:
    """Align stored rows with a changed schema: new columns are NULL for old
    rows, removed columns are dropped, kept columns take the new type."""
    have = set(existing.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in incoming_schema.fields
    ]
    return existing.select(*cols)


def z_order_key(*cols: str, bits: int = 20) -> F.Column:
    """Interleave the low ``bits`` bits of several non-negative integer columns
    (a Morton or Z-order key), so that sorting on it keeps each column's
    values narrow per file."""
    key = F.lit(0).cast("bigint")
    n = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(F.col(c).cast("bigint"), b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * n + i))
    return key


def cluster_table(
    df: DataFrame, keys: tuple[str, ...], partitions: int | None = None, bits: int = 20, bounds: dict[str, tuple] | None = None
) -> DataFrame:
    """Co-locate rows by ``keys`` for data skipping: range-partition on the key
    (one key) or on the Z-order interleaving of the keys scaled to ``bits``
    bits each (several keys), then sort each partition. Rows are unchanged.

    Scaling needs each key's minimum and maximum: ``bounds``, or else one
    aggregation over ``df``. Values outside the bounds count as the nearest one.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if len(keys) == 1:
        return df.repartitionByRange(n, keys[0]).sortWithinPartitions(keys[0])
    if bounds is None:
        found = df.agg(*[F.struct(F.min(k), F.max(k)) for k in keys]).first()
        bounds = dict(zip(keys, found, strict=True))
    scaled = {}
    for i, k in enumerate(keys):
        lo, hi = bounds[k]
        if lo is None:
            scaled[f"_z{i}"] = F.lit(0)
            continue
        span = float(hi - lo) + 1.0
        scaled[f"_z{i}"] = F.coalesce(
            F.floor((F.greatest(F.least(F.col(k), F.lit(hi)), F.lit(lo)).cast("double") - F.lit(float(lo))) / F.lit(span) * F.lit(float(1 << bits))), F.lit(0)
        ).cast("bigint")
    z = df.withColumns(scaled).withColumn("_z", z_order_key(*scaled, bits=bits))
    return z.repartitionByRange(n, "_z").sortWithinPartitions("_z").drop("_z", *scaled)


def sync_history_schema(spark: SparkSession, table: WeeklyTable, incoming: StructType, cluster_by: tuple[str, ...] = ()) -> bool:
    """Bring a stored history to a changed schema, in place; says whether it was rewritten.

    Parquet files without an added column read as NULL there, and a removed column is not read. Only a column of
    another type needs new files: the history is then stored anew as one batch, which takes the place of all others.
    """
    batches = stored_batches(spark, table.history)
    if not batches:
        return False
    types = {f.name: f.dataType for f in incoming.fields}
    stored = spark.read.parquet(f"{table.history}/{BATCH_COLUMN}={batches[-1].name}").schema
    if all(types.get(f.name, f.dataType) == f.dataType for f in stored.fields):
        return False
    merge_batches(spark, table, batches, incoming, cluster_by, retyped=True)
    return True
