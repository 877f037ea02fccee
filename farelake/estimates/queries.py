"""Predefined approximate queries on the cleaned trips from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import silver_trips
from farelake.estimates import sampling, sketches
from farelake.sources.scratch import scratch_path


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall percentiles of distance, fare, duration, speed and tip rate."""
    return sketches.estimate_percentiles(silver_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall."""
    path = scratch_path(spark, "route-sketches")
    sketches.store_route_sketches(silver_trips(spark, data_dir), path)
    return sketches.estimate_distinct_routes(spark, path)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for a significant share of all trips (heavy hitters)."""
    return sketches.estimate_frequent_routes(silver_trips(spark, data_dir))


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly trips, revenue and mean fare from a stored 10% sample."""
    path = scratch_path(spark, "sample")
    sampling.store_sample(silver_trips(spark, data_dir), path)
    return sampling.estimate_monthly_kpis(spark, path)
