"""Predefined data quality queries over the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import REISSUED_PERIOD, raw_trips, silver_trips, zones
from farelake.operators.cleaning import DEFAULT_RULES, clean
from farelake.quality import (
    billing,
    coverage,
    duplicates,
    outliers,
    profile,
    rejections,
    shift,
)
from farelake.sources.raw import InputPaths, read_trips
from farelake.sources.splits import read_in_small_splits


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the raw input's schema and size, whether or not it matches the trip schema."""
    return profile.describe_input(spark.read.parquet(InputPaths(data_dir).raw))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct count and range of every raw column."""
    return profile.profile_columns(spark.read.parquet(InputPaths(data_dir).raw))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each cleaning rule, and those that fail only that rule."""
    return rejections.count_failures_per_rule(raw_trips(spark, data_dir))


def vendor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate per meter vendor and day."""
    return rejections.rejects_per_vendor_day(raw_trips(spark, data_dir))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with exact duplicates removed."""
    # Use small splits: nearly all records are distinct, so a task holds as many rows as it reads.
    records = read_in_small_splits(spark, lambda session: raw_trips(session, data_dir))
    return duplicates.collapse_repeats(records)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added, removed or changed in the reissued table."""
    reissued = read_trips(spark, InputPaths(data_dir).reissued)
    return duplicates.diff_snapshots(
        raw_trips(spark, data_dir), reissued, REISSUED_PERIOD
    )


def reversed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue before and after excluding reversed trips."""
    return billing.reversed_revenue(raw_trips(spark, data_dir))


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overbilling and underbilling per vendor and month."""
    return billing.audit_totals(silver_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips whose fare is an outlier for their route."""
    return outliers.find_fare_outliers(silver_trips(spark, data_dir))


def clipped_rule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive distance and fare bounds per rate code using sigma clipping."""
    return outliers.sigma_clipped_bounds(raw_trips(spark, data_dir))


def month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip measure's distribution drift from the first accepted month to the second."""
    return shift.compute_distribution_drift(
        silver_trips(spark, data_dir), *DEFAULT_RULES.months
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each day's valid feed trips that arrived within each delivery lag."""
    return coverage.compute_completeness(
        clean(read_trips(spark, InputPaths(data_dir).feed))
    )


def zone_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones in cleaned trips with missing or incomplete lookup entries, and unused entries."""
    return coverage.find_lookup_gaps(
        silver_trips(spark, data_dir), zones(spark, data_dir)
    )
