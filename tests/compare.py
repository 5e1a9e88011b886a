"""Comparing a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCES = (
    "countries", "fx_rates", "store_units", "sku_master", "till_lines", "delivery_lines", "store_listings",
    "material_status", "product_impact", "reviews", "web_sessions", "web_events",
)


def duckdb_rows(root: str, sql: str, columns: list[str], time_zone: str = "UTC") -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9, limit: int = 5) -> str:
    """Empty when both bags hold the same rows (floats within tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return f"spark rows {len(a)}, duckdb rows {len(b)}; spark head {a[:limit]}; duckdb head {b[:limit]}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))]
    return "" if not bad else f"{len(bad)} rows differ, e.g. {bad[:limit]}"
