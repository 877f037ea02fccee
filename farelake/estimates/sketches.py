"""Approximate percentiles, distinct route counts and frequent routes using mergeable sketches.

Sketches are built per pickup date and then merged. This allows rollups to longer periods without a
second scan, and avoids merging the partial sketches of every scan task in a single task.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.exact import finite
from farelake.operators.enrichment import with_pickup_date
from farelake.operators.measures import trip_count_agg
from farelake.schema import (
    DATE,
    DESTINATION,
    MONTH,
    ORIGIN,
    ROUTE,
    TRIP_MEASURES,
    TRIPS,
)
from farelake.sources.monthly import MonthlyTable

WHOLE_PERIOD = "All"
PERCENTILES = (50, 90, 99)

# A KLL sketch of this size (about 25 KB) has a maximum rank error of 0.003 at 99% confidence.
_QUANTILE_SKETCH_SIZE = 1024

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14

# The count error of a frequent-items sketch is at most this factor * rows / tracked items.
_ERROR_FACTOR = 3.5


def _explode_periods(*rollup_periods: Column | str) -> Column:
    """Explode a daily row into rows for its date, each rollup period and the whole period."""
    periods = F.array(F.col(DATE).cast("string"), *rollup_periods, F.lit(WHOLE_PERIOD))
    return F.explode(periods).alias("pickup_period")


def estimate_percentiles(silver_df: DataFrame) -> DataFrame:
    """Count each measure's finite values and estimate their percentiles, per date and overall."""

    def summary_agg(measure: str) -> Column:
        value = finite(F.col(measure))
        sketch = F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)
        return F.struct(F.count(value).alias("n"), sketch.alias("sketch")).alias(
            measure
        )

    daily_df = (
        with_pickup_date(silver_df).groupBy(DATE).agg(*map(summary_agg, TRIP_MEASURES))
    )
    merged_df = (
        daily_df.unpivot(DATE, list(TRIP_MEASURES), "measure", "summary")
        .where(F.col("summary.n") > 0)
        .select(_explode_periods(), "measure", "summary.*")
        .groupBy("pickup_period", "measure")
        .agg(
            F.sum("n").alias("n_values"),
            F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{percentile}": F.kll_sketch_get_quantile_double(
            "sketch", F.lit(percentile / 100)
        )
        for percentile in PERCENTILES
    }
    return merged_df.withColumns(estimates).drop("sketch")


def store_route_sketches(silver_df: DataFrame, path: str) -> None:
    """Overwrite the table at `path` with a trip count and an HLL sketch of routes per date."""
    route_sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE), _REGISTER_BITS).alias("routes")
    daily_df = (
        with_pickup_date(silver_df)
        .groupBy(MONTH, DATE)
        .agg(trip_count_agg(), route_sketch)
    )
    MonthlyTable(silver_df.sparkSession, path).replace(daily_df)


def estimate_distinct_routes(spark: SparkSession, path: str) -> DataFrame:
    """Count trips and estimate distinct routes per date, month and overall from stored sketches."""
    periods_df = (
        MonthlyTable(spark, path)
        .read()
        .select(_explode_periods(MONTH), TRIPS, "routes")
    )
    return periods_df.groupBy("pickup_period").agg(
        F.sum(TRIPS).alias(TRIPS),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
    )


def estimate_frequent_routes(
    silver_df: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Return the routes with at least `min_share` of all trips, with estimated trip counts.

    Counts are never underestimated, and are overestimated by at most `max_error` of all trips, so
    there are no false negatives and no route below `min_share - max_error` is returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    max_tracked = F.lit(
        math.ceil(_ERROR_FACTOR / min(max_error, min_share - max_error))
    )
    max_candidates = F.lit(math.ceil(1 / (min_share - max_error)))

    sketch = F.call_function(
        "approx_top_k_accumulate", F.concat_ws(">", *ROUTE), max_tracked
    )
    daily_df = (
        with_pickup_date(silver_df)
        .groupBy(DATE)
        .agg(trip_count_agg(), sketch.alias("sketch"))
    )
    # Group by a constant so that empty input produces no rows rather than an empty sketch.
    overall_df = daily_df.groupBy(F.lit(WHOLE_PERIOD)).agg(
        F.sum(TRIPS).alias(TRIPS),
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    candidates = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", max_candidates)
    )
    location_ids = F.split("item", ">").cast("array<bigint>")
    return (
        overall_df.select(TRIPS, candidates)
        .where(F.col("count") / F.col(TRIPS) >= min_share)
        .select(location_ids[0], location_ids[1], "count")
        .toDF(ORIGIN, DESTINATION, "approx_trips")
    )
