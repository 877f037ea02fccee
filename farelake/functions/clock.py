"""Wall-clock arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestampdiff` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion, so their results
are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.logic import any_of
from farelake.period import Period, merge_periods

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def in_periods(time_col: str, periods: Iterable[Period]) -> Column:
    """Check if `time_col` is in any of `periods` using range predicates, not date arithmetic."""
    return any_of(
        (F.col(time_col) >= midnight(period.first))
        & (F.col(time_col) < midnight(period.end))
        for period in merge_periods(periods)
    )


def on_dates(time_col: str, dates: Iterable[date]) -> Column:
    """Check if `time_col` falls on any of `dates`."""
    return in_periods(time_col, (Period(day, day) for day in dates))


def month_label(time_col: Column | str) -> Column:
    """Format a timestamp or date as `yyyy-MM`."""
    return F.date_format(F.to_date(time_col), "yyyy-MM")


def to_epoch_second(time_col: Column | str) -> Column:
    """Return wall-clock seconds since the Unix epoch, truncating fractional seconds."""
    return F.unix_timestamp(time_col)


def from_epoch_second(epoch_second: Column) -> Column:
    """Convert a `to_epoch_second` value back to a wall-clock timestamp."""
    return midnight(_EPOCH) + F.make_dt_interval(secs=epoch_second)


def to_epoch_hour(time_col: Column | str) -> Column:
    """Return whole wall-clock hours since the Unix epoch, a cheap hourly grouping key."""
    return F.floor(to_epoch_second(time_col) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Convert a `to_epoch_hour` value to the wall-clock timestamp at the start of that hour."""
    return from_epoch_second(epoch_hour.cast("long") * SECONDS_PER_HOUR)


def epoch_hour_range(period: Period) -> range:
    """Return the `to_epoch_hour` value of every hour in `period`."""
    first_hour = (period.first - _EPOCH).days * HOURS_PER_DAY
    return range(first_hour, first_hour + period.days * HOURS_PER_DAY)
