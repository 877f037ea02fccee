"""Lineage and derived columns added to trip records in the bronze and silver layers."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import labels, trips
from farelake.functions.clock import month_label
from farelake.schema import (
    DATE,
    DURATION,
    HOUR,
    INGESTED_AT,
    IS_WEEKEND,
    MONTH,
    PICKUP,
    SOURCE_FILE,
    SPEED,
    TIME_OF_DAY,
    TIP_PCT,
    WEEKDAY,
)


def with_lineage(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Convert raw rows to bronze by adding the ingestion time, source file and pickup month.

    Apply it before any join or shuffle, while Spark still knows which file a row came from.
    """
    return raw.withColumns(
        {
            INGESTED_AT: (
                F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
            ),
            SOURCE_FILE: F.input_file_name(),
            MONTH: month_label(PICKUP),
        }
    )


@cache
def silver_columns() -> dict[str, Column]:
    """Return the seven derived silver columns, each depending only on raw columns."""
    hour = F.hour(PICKUP)
    weekday = F.dayofweek(PICKUP)
    return {
        DURATION: trips.duration_minutes(),
        SPEED: trips.speed_mph(),
        HOUR: hour,
        WEEKDAY: weekday,
        TIME_OF_DAY: labels.time_of_day(hour),
        IS_WEEKEND: labels.is_weekend(weekday),
        TIP_PCT: trips.tip_percent(),
    }


def enrich(df: DataFrame) -> DataFrame:
    """Add duration, speed, hour, weekday, time-of-day label, weekend flag and tip percentage."""
    return df.withColumns(silver_columns())


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add the wall-clock date of the pickup."""
    return df.withColumn(DATE, F.to_date(PICKUP))
