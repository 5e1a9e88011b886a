"""Run scope: which countries, which dates and which run time a job covers."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Scope:
    """Parameters shared by every job of one run.

    ``countries`` are two-letter codes; sales organisations in scope are the
    ones the ``countries`` table gives for those codes. ``start`` is the first
    sale date loaded and ``as_of`` the run date (the day exchange rates and
    reviews are taken at). Weeks before the ISO week of ``as_of`` minus
    ``lag_days`` are closed and go to history tables; later weeks are rebuilt
    on every run. ``run_ts`` stamps what a run loads and marks how far the web
    consolidation has read, so it must grow from one run to the next. By
    default a scope is for a run today, now; :meth:`with_as_of` dates it.
    """

    countries: tuple[str, ...] = (
        "DE", "SE", "ES", "CZ", "IT", "FR", "HU", "BE", "PL", "PT", "RO", "NL", "CH", "GB",
    )
    start: dt.date = dt.date(2022, 1, 1)
    as_of: dt.date = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).date())
    lag_days: int = 31
    run_ts: dt.datetime = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc)
    )
    # Open-ended ERP intervals end on 2999-12-31; they are capped to this day.
    open_end: dt.date = dt.date(2030, 12, 31)
    # Days covered by the business calendar: dates outside it have no ISO week
    # in the web tables. Open-ended unless a caller's calendar stops.
    calendar_first: dt.date = dt.date(2022, 1, 3)
    calendar_last: dt.date = dt.date(9999, 12, 31)
    # Timestamp that dates a sales line: the sale, or ``tdt_date_to_ordered``.
    line_date: str = "the_date_transaction"
    # Life-stage intervals ending before this ISO week are ignored.
    first_lifestage_week: str = "202100"

    @property
    def start_year(self) -> int:
        return self.start.year

    @property
    def cutoff_date(self) -> dt.date:
        """Day whose ISO week is the first open (not yet closed) week."""
        return self.as_of - dt.timedelta(days=self.lag_days)

    @property
    def cutoff_week(self) -> str:
        return iso_week_text(self.cutoff_date)

    def with_as_of(self, as_of: dt.date, run_ts: dt.datetime | None = None) -> "Scope":
        ts = run_ts or dt.datetime.combine(as_of, dt.time(6, 0), tzinfo=dt.timezone.utc)
        return replace(self, as_of=as_of, run_ts=ts)


#: Environment variable with a date (YYYY-MM-DD) that jobs are run for instead of today, to look back or repeat a run.
RUN_DATE = "ASSORTMENT_RUN_DATE"


def current_scope() -> Scope:
    """The scope of a run today, or on the day that ``ASSORTMENT_RUN_DATE`` names, with a calendar up to it."""
    named = os.environ.get(RUN_DATE)
    if not named:
        return Scope()
    day = dt.date.fromisoformat(named)
    return Scope(calendar_last=day).with_as_of(day)


def iso_week_text(day: dt.date) -> str:
    """ISO week of a Python date as zero-padded ``YYYYWW``."""
    year, week, _ = day.isocalendar()
    return f"{year:04d}{week:02d}"


def week_monday(week_id: str) -> dt.date:
    """Monday of an ISO ``YYYYWW`` week."""
    return dt.date.fromisocalendar(int(week_id[:4]), int(week_id[4:]), 1)
