"""The eight validation rules for trip records.

The rules are defined once, in `checks`. The silver filter, the quarantine and the quality reports
all derive from that definition, so they stay consistent.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import in_periods
from farelake.functions.exact import percent, rounds_below
from farelake.functions.logic import all_of, is_false_or_null, first_match
from farelake.functions.trips import duration_minutes, unrounded_speed
from farelake.operators.enrichment import enrich
from farelake.period import Period
from farelake.schema import DISTANCE, DROPOFF, FARE, MONTH, PASSENGERS, PICKUP, ROUTE

REJECT_RULE = "reject_rule"

# Rules on raw field values, as opposed to the month filter and the rules on derived values.
_RECORD_RULES = ("required", "distance", "fare", "passengers", "year")


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for the cleaning rules. Bounds are exclusive, except the passenger maximum."""

    months: tuple[str, ...] = ("2024-01", "2024-02")
    distance_miles: tuple[float, float] = (0, 200)
    fare_dollars: tuple[float, float] = (0, 1000)
    passengers: tuple[int, int] = (0, 6)
    years: tuple[int, ...] = (2024,)
    duration_minutes: tuple[float, float] = (1, 300)
    max_speed_mph: float = 100

    def __post_init__(self) -> None:
        # Convert lists loaded from a settings file to tuples so that the rules stay hashable.
        for name, value in vars(self).items():
            if isinstance(value, list):
                object.__setattr__(self, name, tuple(value))
        if not self.month_periods:
            raise ValueError("at least one month must be accepted")
        if any(month.first.year not in self.years for month in self.month_periods):
            raise ValueError(
                f"the months {self.months} must lie in the years {self.years}"
            )

    def accepting(self, month: str) -> CleaningRules:
        """Return a copy of the rules that also accepts `month` and its year."""
        years = {*self.years, Period.of_month(month).first.year}
        return replace(self, months=sorted({*self.months, month}), years=sorted(years))

    @property
    def month_periods(self) -> list[Period]:
        """The accepted months as periods."""
        return [Period.of_month(month) for month in self.months]

    @property
    def period(self) -> Period:
        """The date range from the start of the first accepted month to the end of the last."""
        return Period(min(self.month_periods).first, max(self.month_periods).last)


DEFAULT_RULES = CleaningRules()


def _between_exclusive(value: Column, bounds: tuple[float, float]) -> Column:
    return (value > bounds[0]) & (value < bounds[1])


@cache
def checks(rules: CleaningRules) -> dict[str, Column]:
    """Return each rule's predicate by name, in priority order for assigning a reject reason.

    A null predicate fails. Spark sorts NaN above every number, so NaN fails every upper bound.
    Months and years are checked as ranges on the raw timestamps, at two comparisons per range.
    """
    year_periods = [Period.of_year(year) for year in rules.years]
    min_passengers, max_passengers = rules.passengers
    not_null_checks = [
        F.col(name).isNotNull() for name in (PICKUP, DROPOFF, *ROUTE, DISTANCE, FARE)
    ]
    return {
        "month": in_periods(PICKUP, rules.month_periods),
        "required": all_of([*not_null_checks, ~F.isnan(DISTANCE), ~F.isnan(FARE)]),
        "distance": _between_exclusive(F.col(DISTANCE), rules.distance_miles),
        "fare": _between_exclusive(F.col(FARE), rules.fare_dollars),
        "passengers": (F.col(PASSENGERS) > min_passengers)
        & (F.col(PASSENGERS) <= max_passengers),
        "year": in_periods(PICKUP, year_periods) & in_periods(DROPOFF, year_periods),
        "duration": _between_exclusive(duration_minutes(), rules.duration_minutes),
        "speed": rounds_below(unrounded_speed(), rules.max_speed_mph),
    }


@cache
def is_valid(rules: CleaningRules) -> Column:
    """Return whether a record passes every rule; a null result counts as invalid."""
    return all_of(checks(rules).values())


@cache
def first_failed_rule(rules: CleaningRules) -> Column:
    """Return the name of the first rule that a record fails, or null if it is valid."""
    return first_match(
        (is_false_or_null(check), name) for name, check in checks(rules).items()
    )


@cache
def _accepted_month(rules: CleaningRules) -> Column:
    """Derive a valid trip's month with range checks, which are far cheaper than date formatting."""
    *earlier_months, last_month = sorted(rules.months)
    return first_match(
        ((in_periods(PICKUP, [Period.of_month(m)]), m) for m in earlier_months),
        last_month,
    )


def clean(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Convert raw or bronze rows to silver by keeping and enriching the valid ones. No shuffle."""
    valid_trips = trips.where(is_valid(rules))
    if MONTH not in trips.columns:
        valid_trips = valid_trips.withColumn(MONTH, _accepted_month(rules))
    return enrich(valid_trips)


def rejects(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that `clean` drops, each with its first failed rule in `reject_rule`."""
    return trips.where(is_false_or_null(is_valid(rules))).withColumn(
        REJECT_RULE, first_failed_rule(rules)
    )


@cache
def funnel_counts(rules: CleaningRules) -> tuple[Column, ...]:
    """Build aggregates that count the rows remaining after each cleaning stage.

    `raw_count` rows are in the accepted months, `clean_count` of those have valid raw field
    values, and `final_count` also have a valid duration and speed. `dropped` is `raw_count` minus
    `clean_count`.
    """
    predicates = checks(rules)
    raw_count = F.count_if(predicates["month"])
    clean_count = F.count_if(
        all_of(predicates[name] for name in ("month", *_RECORD_RULES))
    )
    return (
        raw_count.alias("raw_count"),
        clean_count.alias("clean_count"),
        (raw_count - clean_count).alias("dropped"),
        percent(raw_count - clean_count, raw_count, places=1).alias("dropped_pct"),
        F.count_if(is_valid(rules)).alias("final_count"),
    )


def funnel(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the total record count and the `funnel_counts`, in a single scan."""
    return trips.agg(F.count("*").alias("bronze_count"), *funnel_counts(rules))
