"""Reporting dates and time windows.

Every time-relative job takes an explicit as-of date instead of reading the
clock, so reruns give the same answer. The default is the data set's as-of date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 6, 30)


@dataclass(frozen=True)
class TrendWindows:
    """Two equal windows ending at the as-of date: ages 0..days-1 and days..2*days-1."""

    as_of: dt.date = AS_OF
    days: int = 90

    @property
    def recent_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days - 1)

    @property
    def prior_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=2 * self.days - 1)

    @property
    def prior_end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days)

    def in_recent(self, date_col: Column) -> Column:
        return date_col.between(F.lit(self.recent_start), F.lit(self.as_of))

    def in_prior(self, date_col: Column) -> Column:
        return date_col.between(F.lit(self.prior_start), F.lit(self.prior_end))

    def in_either(self, date_col: Column) -> Column:
        return date_col.between(F.lit(self.prior_start), F.lit(self.as_of))


def end_of_day_utc(day: dt.date) -> dt.datetime:
    """The first instant after ``day`` ends in UTC."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")
