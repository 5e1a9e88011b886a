"""Loads that don't need each other, run at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def side_by_side(*loads: Callable[[], DataFrame]) -> list[DataFrame]:
    """What each load returns. Small loads spend their time on planning and on commits more
    than in tasks, so together they take little longer than the longest one. All of them end
    before an error of one is raised."""
    with ThreadPoolExecutor(len(loads)) as pool:
        running = [pool.submit(inheritable_thread_target(SparkSession.active())(load)) for load in loads]
    return [r.result() for r in running]
