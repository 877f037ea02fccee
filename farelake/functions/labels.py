"""Labels for times of day, days of the week and payment codes."""

from pyspark.sql import Column

from farelake.functions.logic import first_match, map_lookup

# Time-of-day buckets as inclusive hour ranges. All other hours are `LATE_NIGHT`.
DAY_BANDS = {
    "Morning": (6, 11),
    "Afternoon": (12, 16),
    "Evening": (17, 20),
    "Night": (21, 23),
}
LATE_NIGHT = "Late Night"

# Day names in Spark's `dayofweek` order, 1 to 7.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SUNDAY, SATURDAY = 1, 7

# Payment type codes reported by the taxi meters.
CARD = 1
PAYMENT_LABELS = {CARD: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN = "Unknown"


def time_of_day(hour: Column) -> Column:
    """Return the time-of-day bucket for `hour`."""
    return first_match(
        ((hour.between(*bounds), label) for label, bounds in DAY_BANDS.items()),
        LATE_NIGHT,
    )


def is_weekend(weekday: Column) -> Column:
    """Check if a `dayofweek` value is Saturday or Sunday."""
    return weekday.isin(SUNDAY, SATURDAY)


def day_name(weekday: Column) -> Column:
    """Map a `dayofweek` value to its full English name, defaulting to Saturday outside 1 to 6."""
    return map_lookup(
        weekday, dict(enumerate(DAY_NAMES[:-1], start=SUNDAY)), DAY_NAMES[-1]
    )


def payment_label(code: Column) -> Column:
    """Map a payment code to its label, or to `UNKNOWN` if it is null or unmapped."""
    return map_lookup(code, PAYMENT_LABELS, UNKNOWN)
