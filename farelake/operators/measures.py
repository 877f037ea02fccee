"""Measure definitions and mergeable aggregations for the metric tables.

`aggregate_totals` reduces trips to partial totals, `merge_totals` rolls them up to a coarser key or
across batches, and `finalize_measures` converts them to rounded measures. Rounding happens last, so
the results do not depend on how the input is partitioned or batched.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import ExactAggregate
from farelake.schema import (
    DISTANCE,
    DURATION,
    FARE,
    PASSENGERS,
    REVENUE,
    SPEED,
    TIP,
    TIP_PCT,
    TRIPS,
)

FARES = ExactAggregate(FARE)
DISTANCES = ExactAggregate(DISTANCE)
DURATIONS = ExactAggregate(DURATION)
TIP_RATES = ExactAggregate(TIP_PCT)

# Revenue is the fare alone, without tips or charges.
SUMS = {REVENUE: FARES, "total_tips": ExactAggregate(TIP)}
MEANS = {
    "avg_fare": FARES,
    "avg_distance": DISTANCES,
    "avg_duration_min": DURATIONS,
    "avg_tip_pct": TIP_RATES,
    "avg_passengers": ExactAggregate(PASSENGERS),
}

# Overall means reported in the silver layer summary.
SUMMARY_MEANS = {
    "avg_distance_miles": DISTANCES,
    "avg_fare_usd": FARES,
    "avg_duration_min": DURATIONS,
    "avg_speed_mph": ExactAggregate(SPEED),
    "avg_tip_pct": TIP_RATES,
}


def trip_count_agg() -> Column:
    """Build a row count aggregate aliased as `total_trips`."""
    return F.count("*").alias(TRIPS)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null, such as the result of a sum over no rows, with zero."""
    return F.coalesce(value, F.lit(0))


def required_tallies(measures: Sequence[str]) -> list[ExactAggregate]:
    """Return the distinct exact aggregates needed to compute `measures`."""
    aggs_by_measure = SUMS | MEANS
    return list(dict.fromkeys(aggs_by_measure[name] for name in measures))


@cache
def measure(name: str) -> Column:
    """Compute the named measure from its exact aggregate, rounded to two decimal places."""
    return (
        SUMS[name].rounded_total if name in SUMS else MEANS[name].rounded_mean
    ).alias(name)


def total_aggs(measures: Sequence[str]) -> list[Column]:
    """Build the trip count and the exact aggregates over trip rows needed for `measures`."""
    return [trip_count_agg(), *(agg.of_rows for agg in required_tallies(measures))]


def merge_total_aggs(measures: Sequence[str]) -> list[Column]:
    """Build aggregates that merge partial totals from `total_aggs`, keeping the same columns."""
    return [
        F.sum(TRIPS).alias(TRIPS),
        *(agg.merged for agg in required_tallies(measures)),
    ]


def aggregate_totals(
    trips: DataFrame, keys: Sequence[Column | str], measures: Sequence[str] = (REVENUE,)
) -> DataFrame:
    """Compute the trip count and the exact aggregates needed for `measures`, per key.

    Each task pre-aggregates to one row per key before the shuffle, so hot keys cause no skew.
    """
    return trips.groupBy(*keys).agg(*total_aggs(measures))


def merge_totals(
    totals: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str] = (REVENUE,),
) -> DataFrame:
    """Merge partial totals by key."""
    return totals.groupBy(*keys).agg(*merge_total_aggs(measures))


def finalize_measures(
    totals: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str] = (REVENUE,),
) -> DataFrame:
    """Select the keys, the trip count and the rounded `measures` from `totals`."""
    return totals.select(*keys, TRIPS, *map(measure, measures))


def summarize(
    trips: DataFrame, keys: Sequence[str], measures: Sequence[str] = (REVENUE,)
) -> DataFrame:
    """Compute the trip count and `measures` per key in one step."""
    return finalize_measures(aggregate_totals(trips, keys, measures), keys, measures)


@cache
def overall_means() -> tuple[Column, ...]:
    """Build aggregates for the overall mean distance, fare, duration, speed and tip percentage."""
    return tuple(
        agg.rounded_mean_of_rows.alias(name) for name, agg in SUMMARY_MEANS.items()
    )
