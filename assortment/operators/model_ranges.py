"""Where rows of a model are worked on: tables of many models are cut into ranges of model numbers.

Tables that are placed by the same ranges meet without moving again, whatever else they are
joined or grouped by, as long as :data:`RANGE` and the model are among the keys. What comes
out is in ranges of models already, as stored tables want it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE = "_range"
MODEL = "mdl_num_model_r3"
#: Sales lines per range (about).
LINES_PER_RANGE = 200_000
#: With fewer ranges than this, tables are small enough to be dealt out by Spark.
FEWEST_RANGES = 6


@dataclass(frozen=True)
class ModelRanges:
    """Ranges that each begin at one of ``bounds``, after a first one below them all."""

    bounds: tuple[int, ...] = ()

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def place(self, rows: DataFrame, model: str = MODEL) -> DataFrame:
        """``rows`` with the number of their range, one partition for each. With a single range, Spark deals them out."""
        if not self.bounds:
            return rows.withColumn(RANGE, F.lit(0))
        # Two short searches instead of a long one: among every step-th bound, then among those that follow it.
        step = max(1, round(self.count**0.5))
        parts = [self.bounds[i : i + step] for i in range(0, len(self.bounds), step)]
        firsts = F.lit([p[0] for p in parts])
        rest = F.array(F.lit([parts[0][0]]), *[F.lit(list(p)) for p in parts])
        key = F.col(model).cast("bigint")
        part = F.size(F.filter(firsts, lambda b: b <= key))
        within = F.size(F.filter(F.get(rest, part), lambda b: b <= key))
        number = F.when(part > 0, (part - 1) * step + within).otherwise(0).cast("int")
        return rows.withColumn(RANGE, F.coalesce(number, F.lit(0))).repartitionById(self.count, RANGE)


def line_parts(lines: int) -> int:
    """Partitions for work on single sales lines: a task holds some :data:`LINES_PER_RANGE`, however many lines there are."""
    return max(FEWEST_RANGES, -(-lines // LINES_PER_RANGE))


def model_ranges(sku: DataFrame, lines: int, lines_per_range: int = LINES_PER_RANGE) -> ModelRanges:
    """Ranges with about as many SKUs each, so many that each has some ``lines_per_range`` of all sales lines."""
    count = -(-lines // lines_per_range)
    if count < FEWEST_RANGES:
        return ModelRanges()
    shares = [i / count for i in range(1, count)]
    found = sku.agg(F.percentile_approx(F.col(MODEL).cast("bigint"), shares, 100 * count)).first()[0]
    return ModelRanges(tuple(sorted(set(found or ()))))
