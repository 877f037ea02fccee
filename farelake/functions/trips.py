"""Column expressions for trip duration, speed and tip rate."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.clock import to_epoch_second
from farelake.functions.exact import round2
from farelake.schema import DISTANCE, DROPOFF, FARE, PICKUP, TIP

# Added to the denominators of speed and tip rate. It is part of the metric definitions: 100 miles
# in exactly one hour is 99.99 mph.
DIVISOR_OFFSET = 0.0001


@cache
def duration_seconds() -> Column:
    """Return the seconds from pickup to dropoff, after truncating both to whole seconds."""
    return to_epoch_second(DROPOFF) - to_epoch_second(PICKUP)


@cache
def duration_minutes() -> Column:
    """Return the trip duration in minutes, rounded to two decimal places."""
    # A second is 5/3 hundredths of a minute, so there are no ties and `rint` is exact.
    return F.rint(duration_seconds() * (100 / 60)) / 100


@cache
def unrounded_speed() -> Column:
    """Return the unrounded speed in mph, computed from the rounded duration."""
    return F.try_divide(F.col(DISTANCE), duration_minutes() / 60 + DIVISOR_OFFSET)


@cache
def speed_mph() -> Column:
    """Return the speed in mph, rounded to two decimal places."""
    return round2(unrounded_speed())


@cache
def tip_percent() -> Column:
    """Return the tip as a percentage of the fare, to two decimal places, or null for a null tip."""
    return round2(F.try_divide(F.col(TIP), F.col(FARE) + DIVISOR_OFFSET) * 100)
