"""Date range utilities for months, years and consecutive dates."""

from __future__ import annotations

import calendar
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def format_month(day: date) -> str:
    """Format `day` as a `yyyy-MM` string."""
    return f"{day.year:04d}-{day.month:02d}"


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def of_month(cls, month: str) -> Period:
        """Create a period covering a month given as `yyyy-MM`."""
        if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"expected a month as yyyy-MM, got {month!r}")
        first = date.fromisoformat(f"{month}-01")
        return cls(
            first, first.replace(day=calendar.monthrange(first.year, first.month)[1])
        )

    @classmethod
    def of_year(cls, year: int) -> Period:
        """Create a period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def end(self) -> date:
        """The exclusive end date, one day after `last`."""
        return self.last + ONE_DAY

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.first).days

    def dates(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [self.first + offset * ONE_DAY for offset in range(self.days)]

    def weekday_counts(self) -> dict[int, int]:
        """Count the occurrences of each day of the week (1 = Sunday, 7 = Saturday)."""
        return dict(Counter(day.isoweekday() % 7 + 1 for day in self.dates()))


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping or adjacent periods and return them sorted by start date."""
    merged: list[Period] = []
    for period in sorted(periods):
        if merged and period.first <= merged[-1].end:
            merged[-1] = Period(merged[-1].first, max(merged[-1].last, period.last))
        else:
            merged.append(period)
    return merged
