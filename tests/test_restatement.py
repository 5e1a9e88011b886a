"""Euro turnover of closed weeks, stored and refreshed, against amounts worked out by hand."""

import datetime as dt
from decimal import Decimal

from assortment.operators.currency import restated_turnover
from assortment.scope import Scope


def test_weeks_move_with_the_rate_of_the_run(spark):
    monday, day = dt.date(2024, 1, 1), dt.date
    rates = spark.createDataFrame(
        [
            ("CLO", "PLN", "EUR", day(2024, 2, 1), day(2024, 2, 29), Decimal("25"), Decimal("100")),
            ("CLO", "PLN", "EUR", day(2024, 2, 5), day(2024, 2, 29), Decimal("20"), Decimal("100")),  # starts later
            ("CLO", "PLN", "EUR", day(2024, 6, 1), day(2024, 6, 30), Decimal("30"), Decimal("100")),
            ("AVG", "PLN", "EUR", day(2024, 6, 2), day(2024, 6, 30), Decimal("90"), Decimal("100")),
            ("CLO", "HUF", "EUR", day(2024, 1, 1), day(2024, 6, 30), Decimal("100.249998"), Decimal("100")),
            ("CLO", "CZK", "EUR", day(2024, 6, 1), day(2024, 6, 30), Decimal("4"), Decimal("0")),
        ],
        "rate_type string, from_currency string, to_currency string, start_date date, end_date date, rate decimal(18,6), base decimal(18,6)",
    )
    local = spark.createDataFrame(
        [
            ("offline", monday, "PLN", Decimal("10.05")),
            ("offline", monday, "EUR", Decimal("7.00")),
            ("online", monday, "CZK", Decimal("5.00")),
            ("online", monday, "HUF", Decimal("-2.00")),
            ("online", day(2024, 6, 24), "EUR", Decimal("1.00")),  # still open
        ],
        "history string, week_start date, cur_code_currency string, turnover_local decimal(38,2)",
    )
    got = {r.cur_code_currency: tuple(r)[4:] for r in restated_turnover(local, rates, Scope().with_as_of(day(2024, 6, 30))).collect()}
    assert got == {
        "PLN": (0.2, 0.3, Decimal("2.01"), Decimal("3.02"), Decimal("1.01")),  # stored on 11 February
        "EUR": (1.0, 1.0, Decimal("7.00"), Decimal("7.00"), Decimal("0.00")),
        "HUF": (1.00249998, 1.00249998, Decimal("-2.00"), Decimal("-2.00"), Decimal("0.00")),  # 2.00499996 is below the half
        "CZK": (None, None, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
    }
