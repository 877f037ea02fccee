"""Histograms, medians and percentiles that complement the means in the gold tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import labels
from farelake.functions.exact import is_finite, percent
from farelake.functions.logic import is_false_or_null, first_match
from farelake.operators import ranks
from farelake.operators.joins import with_boroughs
from farelake.operators.measures import DISTANCES, DURATIONS, trip_count_agg
from farelake.schema import (
    FARE,
    HOUR,
    IS_WEEKEND,
    MONTH,
    ORIGIN,
    PAYMENT,
    SPEED,
    TIP_PCT,
    TRIPS,
)

TIP_BAND_WIDTH = 5
TOP_TIP_BAND = 50
FARE_PERCENTILES = (50, 90, 99)


def _tip_band(rate: Column) -> Column:
    special_cases = [
        (is_false_or_null(is_finite(rate)), "missing"),
        (rate < 0, "negative"),
        (rate == 0, "zero"),
    ]
    range_cases = [
        (rate < low + TIP_BAND_WIDTH, f"{low}-{low + TIP_BAND_WIDTH}")
        for low in range(0, TOP_TIP_BAND, TIP_BAND_WIDTH)
    ]
    return first_match(special_cases + range_cases, f"{TOP_TIP_BAND}+")


def tip_histogram(silver: DataFrame) -> DataFrame:
    """Count trips by payment type and tip rate band, with each band's share of its payment type."""
    band_counts = silver.groupBy(
        labels.payment_label(F.col(PAYMENT)).alias("payment_label"),
        _tip_band(F.col(TIP_PCT)).alias("tip_band"),
    ).agg(trip_count_agg())
    payment_type_trips = F.sum(TRIPS).over(Window.partitionBy("payment_label"))
    return band_counts.withColumn(
        "share_pct", percent(F.col(TRIPS), payment_type_trips)
    )


def borough_speeds(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute median and overall speed by pickup borough, weekend flag and hour.

    Overall speed is total miles divided by total hours. Speeds have two decimal places and an
    upper bound, so each group's histogram stays small regardless of trip volume.
    """
    keys = ["borough", IS_WEEKEND, HOUR]
    speed_histogram = (
        with_boroughs(silver, zones, borough=ORIGIN)
        .groupBy(*keys, SPEED)
        .agg(F.count("*").alias(ranks.COUNT), DISTANCES.of_rows, DURATIONS.of_rows)
    )
    return (
        ranks.with_cumulative_counts_unbucketed(speed_histogram, keys, SPEED)
        .groupBy(*keys)
        .agg(
            ranks.group_size().alias(TRIPS),
            ranks.median(SPEED).alias("median_speed_mph"),
            F.try_divide(60 * F.sum(DISTANCES.cents), F.sum(DURATIONS.cents)).alias(
                "overall_speed_mph"
            ),
        )
    )


def fare_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact fare percentiles per pickup zone and month, without interpolation."""
    keys = [ORIGIN, MONTH]
    fare_histogram = ranks.with_cumulative_counts(
        ranks.histogram(silver, keys, FARE), keys, FARE
    )
    return fare_histogram.groupBy(*keys).agg(
        ranks.group_size().alias(TRIPS),
        *(ranks.quantile(FARE, pct).alias(f"p{pct}_fare") for pct in FARE_PERCENTILES),
    )
