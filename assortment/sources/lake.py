"""Access to the raw lake tables.

Each source is one Parquet dataset named ``<root>/<name>.parquet``. Columns are
selected by the operators that use them, so Catalyst prunes the scan to those
columns and pushes their filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "countries",
    "fx_rates",
    "store_units",
    "sku_master",
    "till_lines",
    "delivery_lines",
    "store_listings",
    "material_status",
    "product_impact",
    "reviews",
    "web_sessions",
    "web_events",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Lake:
    """The source tables of one lake root, read lazily by name."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def sales_lines(self) -> int:
        """Number of sales lines, as the files' footers say."""
        return self.till_lines.count() + self.delivery_lines.count()

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)
