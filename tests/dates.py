"""The run that tests are for: the last day of the test data."""

import datetime as dt

from assortment.scope import Scope

RUN_DAY = dt.date(2024, 6, 30)
PUBLISHED = Scope(calendar_last=RUN_DAY).with_as_of(RUN_DAY)
