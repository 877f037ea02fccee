"""Predefined queries for individual pipeline steps, to inspect one rule or column at a time.

Each runs over all raw rows in `data_dir`, including invalid ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.datasets import raw_trips, silver_trips
from farelake.functions import labels
from farelake.operators import cleaning, measures
from farelake.operators.cleaning import DEFAULT_RULES
from farelake.operators.enrichment import enrich, with_lineage, with_pickup_date
from farelake.schema import (
    DATE,
    DISTANCE,
    DROPOFF,
    DURATION,
    FARE,
    HOUR,
    INGESTED_AT,
    IS_WEEKEND,
    MONTH,
    PAYMENT,
    PICKUP,
    SOURCE_FILE,
    SPEED,
    TIME_OF_DAY,
    TIP,
    TIP_PCT,
    WEEKDAY,
)


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw files into one DataFrame."""
    return raw_trips(spark, data_dir)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows."""
    return raw_trips(spark, data_dir).agg(F.count("*").alias("n_rows"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each cleaning stage and the percentage dropped."""
    return cleaning.funnel(raw_trips(spark, data_dir))


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance, fare, duration, speed and tip percentage of the cleaned trips."""
    return silver_trips(spark, data_dir).agg(*measures.overall_means())


def _count_rows_by(
    spark: SparkSession, data_dir: str, lineage_column: str
) -> DataFrame:
    bronze = with_lineage(raw_trips(spark, data_dir))
    return bronze.groupBy(lineage_column).agg(F.count("*").alias("n_rows"))


def ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ingestion time. A load has a single timestamp, so this returns one row."""
    return _count_rows_by(spark, data_dir, INGESTED_AT)


def source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per input file."""
    return _count_rows_by(spark, data_dir, SOURCE_FILE)


def pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup time with its partition month."""
    return with_lineage(raw_trips(spark, data_dir)).select(PICKUP, MONTH)


def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup time with its date."""
    return with_pickup_date(raw_trips(spark, data_dir)).select(PICKUP, DATE)


def trip_duration_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's pickup time, dropoff time and duration in minutes."""
    return enrich(raw_trips(spark, data_dir)).select(PICKUP, DROPOFF, DURATION)


def speed_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's distance, duration and speed."""
    return enrich(raw_trips(spark, data_dir)).select(DISTANCE, DURATION, SPEED)


def tip_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tip, fare and tip percentage."""
    return enrich(raw_trips(spark, data_dir)).select(TIP, FARE, TIP_PCT)


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup time with its hour."""
    return enrich(raw_trips(spark, data_dir)).select(PICKUP, HOUR)


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup time with its time-of-day label."""
    return enrich(raw_trips(spark, data_dir)).select(PICKUP, TIME_OF_DAY)


def pickup_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup time with its day of week, 1 for Sunday to 7 for Saturday."""
    return enrich(raw_trips(spark, data_dir)).select(PICKUP, WEEKDAY)


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup time with its weekend flag."""
    return enrich(raw_trips(spark, data_dir)).select(PICKUP, IS_WEEKEND)


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup time with its day-of-week number and name."""
    return pickup_dayofweek(spark, data_dir).withColumn(
        "day_name", labels.day_name(F.col(WEEKDAY))
    )


def payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's payment code with its label."""
    label = labels.payment_label(F.col(PAYMENT))
    return raw_trips(spark, data_dir).select(PAYMENT, label.alias("payment_label"))


def _filter_by_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return raw_trips(spark, data_dir).where(cleaning.checks(DEFAULT_RULES)[rule])


def filter_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a pickup time in an accepted month."""
    return _filter_by_rule(spark, data_dir, "month")


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records that have both timestamps, both zones, a distance and a fare."""
    return _filter_by_rule(spark, data_dir, "required")


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a distance in the valid range."""
    return _filter_by_rule(spark, data_dir, "distance")


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a fare in the valid range."""
    return _filter_by_rule(spark, data_dir, "fare")


def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a passenger count in the valid range."""
    return _filter_by_rule(spark, data_dir, "passengers")


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with pickup and dropoff times in an accepted year."""
    return _filter_by_rule(spark, data_dir, "year")


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a duration in the valid range."""
    return _filter_by_rule(spark, data_dir, "duration")


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records with a speed below the maximum."""
    return _filter_by_rule(spark, data_dir, "speed")
