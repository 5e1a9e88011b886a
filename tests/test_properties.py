"""Property checks of the column expressions against plain Python."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from assortment.functions import digits_to_bigint, iso_week_id, week_monday
from assortment.operators.currency import to_euro


def test_iso_weeks_and_mondays_match_python(spark):
    rng = random.Random(1)
    days = [dt.date(2019, 12, 20) + dt.timedelta(days=rng.randint(0, 4000)) for _ in range(500)]
    days += [dt.date(y, 12, d) for y in range(2019, 2032) for d in (28, 29, 30, 31)]
    days += [dt.date(y, 1, d) for y in range(2019, 2032) for d in (1, 2, 3, 4)]
    rows = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", iso_week_id("d").alias("w"), week_monday("d").alias("m")
    ).collect()
    for r in rows:
        y, w, wd = r.d.isocalendar()
        assert r.w == f"{y:04d}{w:02d}"
        assert r.m == r.d - dt.timedelta(days=wd - 1)


def test_euro_conversion_rounds_once_half_up(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        amount = Decimal(rng.randint(-10**9, 10**9)) / 100
        rate = Decimal(rng.randint(1, 10**8)) / 10**6
        base = Decimal(rng.choice([1, 100, 1000, 3, 7]))
        rows.append((amount, rate, base))
    # Exact half cases: the eighth decimal of amount x rate is a 5.
    rows += [(Decimal("0.01"), Decimal("0.000050"), Decimal("1")), (Decimal("-0.01"), Decimal("0.000050"), Decimal("1")),
             (Decimal("1.00"), Decimal("0.000050"), Decimal("100"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), r decimal(18,6), b decimal(18,6)")
    got = [r.e for r in df.select(to_euro(F.col("a"), F.col("r"), F.col("b")).alias("e")).collect()]
    for (a, r, b), e in zip(rows, got):
        want = (a * r / b).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) if b else None
        assert e == want, (a, r, b, e, want)


def test_strict_numbers(spark):
    texts = ["0", "007", "+5", "-5", " 5", "5 ", "5-XL", "", "(not set)", "9223372036854775807",
             "9223372036854775808", "1e3", "1.0", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", digits_to_bigint(F.col("t")).alias("s"), digits_to_bigint(F.col("t"), signed=False).alias("u")
    ).collect()
    got = {r.t: (r.s, r.u) for r in rows}
    assert got["0"] == (0, 0) and got["007"] == (7, 7)
    assert got["+5"] == (5, None) and got["-5"] == (-5, None)
    for bad in (" 5", "5 ", "5-XL", "", "(not set)", "9223372036854775808", "1e3", "1.0", None):
        assert got[bad] == (None, None), bad
    assert got["9223372036854775807"] == (9223372036854775807,) * 2
