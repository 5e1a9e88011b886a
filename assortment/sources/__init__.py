"""Reading the lake tables and publishing results."""

from assortment.sources.lake import Lake, read_table
from assortment.sources.storage import publish, read_published, storage_root

__all__ = ["Lake", "publish", "read_published", "read_table", "storage_root"]
