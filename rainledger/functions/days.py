"""Sets of local days, and the scan filters that select them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date

from rainledger.functions.localtime import SECONDS_PER_DAY, instant_at, local_day

_EPOCH = date(1970, 1, 1)


def day_number(date_str: str) -> int:
    """Convert a year-month-day string with any year to days since the epoch."""
    return np.datetime64(date_str, "D").astype(int).item()


@dataclass(frozen=True)
class Days:
    """The local days that a job processes. Its size scales with the date range, not the row count.

    Days are stored as epoch days, because a feed can send a timestamp whose local date is
    outside the range that ``datetime.date`` supports.
    """

    numbers: frozenset[int]

    @classmethod
    def between(cls, start: date, end: date) -> Days:
        """Return the days from ``start`` to ``end`` inclusive; empty if the range is reversed."""
        return cls(frozenset(range((start - _EPOCH).days, (end - _EPOCH).days + 1)))

    @classmethod
    def month_of(cls, day: date) -> Days:
        """Return every day of the calendar month containing ``day``."""
        return cls.between(day, day).whole_months()

    @classmethod
    def touched_by(cls, df: DataFrame, ts_col: str) -> Days:
        """Collect the distinct local days of the timestamps in ``ts_col``."""
        days = df.select(unix_date(local_day(ts_col))).distinct()
        return cls(frozenset(epoch_day for (epoch_day,) in days.collect()))

    def __len__(self) -> int:
        return len(self.numbers)

    def __sub__(self, other: Days) -> Days:
        return Days(self.numbers - other.numbers)

    def whole_months(self) -> Days:
        """Return this set expanded to full calendar months."""
        months = np.unique(
            np.array(list(self.numbers), "datetime64[D]").astype("datetime64[M]")
        )
        spans = (np.arange(month, month + 1, dtype="datetime64[D]") for month in months)
        return Days(
            frozenset(day for span in spans for day in span.astype(int).tolist())
        )

    def hold_instant(self, ts_col: str) -> Column:
        """Build a filter for timestamps on these days. Its range bounds allow predicate pushdown."""
        if not self.numbers:
            return lit(False)
        first, last = min(self.numbers), max(self.numbers)
        start, end = (
            instant_at(lit(day * SECONDS_PER_DAY)) for day in (first, last + 1)
        )
        in_bounds = (col(ts_col) >= start) & (col(ts_col) < end)
        if len(self) == last - first + 1:
            return in_bounds
        return in_bounds & unix_date(local_day(ts_col)).isin(sorted(self.numbers))
