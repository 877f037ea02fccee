"""Outlier detection using bounds derived from the data rather than fixed thresholds."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import is_finite, to_cents
from farelake.operators import ranks
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules, checks
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranks import COUNT
from farelake.schema import DISTANCE, FARE, PICKUP, ROUTE, RATE_CODE
from farelake.sources.scratch import checkpoint_with_metrics, checkpoint_for_iteration

# Clipping bounds are inclusive, so they are widened to allow for floating-point error: two ULPs of
# the mean, plus the error accumulated in the sums used for the standard deviation.
_MEAN_ERROR, _SPREAD_ERROR = 2**-51, 2**-45

# Sums of squares may overflow for values at or above this threshold, so those are scaled down.
_SQUARABLE, _HUGE_UNIT = 1e140, 1e170

_MIN_VARIANCE_RATIO = 1e-3
_PASSES_PER_CHECKPOINT = 4


def find_fare_outliers(
    silver: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose fare is more than `iqr_multiplier` IQRs outside their route's quartiles.

    Routes with fewer than `min_trips` trips are excluded. Quartiles are exact, in whole cents.
    They are computed from a histogram and joined back, so the trips themselves are not shuffled
    unless there are too many routes to broadcast.
    """
    trips = silver.withColumn("cents", to_cents(F.col(FARE)).cast("long"))
    fare_hist = ranks.with_cumulative_counts_unbucketed(
        ranks.histogram(trips, ROUTE, "cents"), ROUTE, "cents"
    )
    quartiles = fare_hist.groupBy(*ROUTE).agg(
        ranks.group_size().alias("route_trips"),
        ranks.quantile("cents", 25).alias("q1"),
        ranks.quantile("cents", 75).alias("q3"),
    )
    quartiles, metrics = checkpoint_with_metrics(
        quartiles.where(F.col("route_trips") >= min_trips), F.count("*").alias("routes")
    )

    q1, q3 = F.col("q1"), F.col("q3")
    is_within_bounds = F.col("cents").between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    return (
        trips.join(broadcast_if_small(quartiles, metrics["routes"]), list(ROUTE))
        .where(~is_within_bounds)
        .withColumns({"q1_fare": q1 / 100, "q3_fare": q3 / 100})
        .select(*ROUTE, PICKUP, DISTANCE, FARE, "route_trips", "q1_fare", "q3_fare")
    )


def sigma_clipped_bounds(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, sigmas: float = 4
) -> DataFrame:
    """Compute distance and fare bounds per rate code using iterative sigma clipping.

    Starting from the positive values in the accepted months, each pass removes values more than
    `sigmas` standard deviations from the mean of those remaining, until convergence. `rounds`
    counts the passes that removed values. The trips are scanned once. Passes operate on a
    histogram, and each group carries only its lower and upper bounds into the next pass.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every value"
        )
    values = (
        raw.where(checks(rules)["month"])
        .unpivot(RATE_CODE, [DISTANCE, FARE], "measure", "value")
        .where((F.col("value") > 0) & is_finite(F.col("value")))
    )
    histogram = ranks.histogram(values, [RATE_CODE, "measure"], "value")
    # A struct join key is never null, so rows with a null rate code are not dropped by the joins.
    group_key = F.struct(RATE_CODE, "measure").alias("group")
    histogram, _ = checkpoint_for_iteration(histogram.select(group_key, "value", COUNT))

    bounds = histogram.groupBy("group").agg(
        F.sum(COUNT).alias("n_values"),
        F.lit(0).alias("rounds"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bounds, n_groups = checkpoint_for_iteration(bounds)
    has_unconverged_groups = True
    while has_unconverged_groups:
        for _ in range(_PASSES_PER_CHECKPOINT):
            bounds = (
                histogram.join(broadcast_if_small(bounds, n_groups), "group")
                .where("value >= low AND value <= high")
                .groupBy("group")
                .agg(*_summary_aggs(sigmas))
                .withColumns(_next_bounds())
            )
        bounds, metrics = checkpoint_with_metrics(
            bounds, F.bool_or("unsettled").alias("any")
        )
        has_unconverged_groups = metrics["any"]
    return bounds.select(
        "group.*", "n_values", "n_kept", "min_kept", "max_kept", "mean_kept", "rounds"
    )


@cache
def _summary_aggs(sigmas: float) -> tuple[Column, ...]:
    """Return aggregates for the count, range and spread of the values within a group's bounds."""
    value = F.col("value")
    low = F.col("low")
    weight = F.col(COUNT)
    min_value, max_value = F.min(value), F.max(value)

    def compute_spread(scale: float) -> Column:
        offset = (value - low) / scale
        moment1, moment2 = (
            F.sum(x * weight) / F.sum(weight) for x in (offset, offset * offset)
        )
        mean = F.min(low) + moment1 * scale
        variance = F.greatest(moment2 - moment1 * moment1, F.lit(0.0))
        # If the lower bound is far below the values, rounding error dominates the variance. The
        # margin is then null, and the pass only tightens the bounds so the next one is accurate.
        is_stable = (F.min(low) == min_value) | (
            variance > moment2 * _MIN_VARIANCE_RATIO
        )
        stddev = F.sqrt(variance) * scale * (1 + _SPREAD_ERROR)
        margin = F.when(is_stable, sigmas * stddev + mean * _MEAN_ERROR)
        return F.struct(mean.alias("mean"), margin.alias("reach"))

    aggs = {
        "n_values": F.max("n_values"),
        "rounds": F.max("rounds"),
        "n_kept": F.sum(weight),
        "min_kept": min_value,
        "max_kept": max_value,
        "spread": F.when(max_value < _SQUARABLE, compute_spread(1.0)).otherwise(
            compute_spread(_HUGE_UNIT)
        ),
    }
    return tuple(column.alias(name) for name, column in aggs.items())


@cache
def _next_bounds() -> dict[str, Column]:
    """Return columns that derive a group's next bounds and convergence status from its summary."""
    mean = F.col("spread.mean")
    margin = F.col("spread.reach")
    has_outliers = (F.col("min_kept") < mean - margin) | (
        F.col("max_kept") > mean + margin
    )
    return {
        "low": F.greatest("min_kept", mean - margin),
        "high": F.least("max_kept", mean + margin),
        "mean_kept": mean,
        "unsettled": F.coalesce(has_outliers, F.lit(True)),
        "rounds": F.col("rounds") + F.when(has_outliers, 1).otherwise(0),
    }
