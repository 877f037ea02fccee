"""Time series of trips."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import to_epoch_hour, in_periods
from farelake.operators.measures import trip_count_agg
from farelake.period import Period
from farelake.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP


def filter_by_pickup_period(trips: DataFrame, period: Period) -> DataFrame:
    """Keep trips with a pickup time in `period`."""
    return trips.where(in_periods(PICKUP, [period]))


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone and `hour` (see `clock.to_epoch_hour`), omitting empty hours."""
    return trips.groupBy(ORIGIN, to_epoch_hour(PICKUP).alias("hour")).agg(
        trip_count_agg()
    )


def count_events(silver: DataFrame, *keys: Column | str) -> DataFrame:
    """Count pickups and dropoffs by `keys`, which may reference an event's `zone_id` and `time`."""
    endpoints = F.stack(
        F.lit(2), ORIGIN, PICKUP, F.lit(True), DESTINATION, DROPOFF, F.lit(False)
    )
    events = silver.select(endpoints.alias("zone_id", "time", "is_pickup"))
    is_pickup = F.col("is_pickup")
    return events.groupBy(*keys).agg(
        F.count_if(is_pickup).alias("pickups"), F.count_if(~is_pickup).alias("dropoffs")
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    start: int | date,
    end: int | date,
) -> DataFrame:
    """Densify `df` so every key has a row for each time step from `start` through `end`.

    `df` must have at most one row per key and time step, all within that range; `time_column` holds
    integers or dates. The other columns are null in the added rows. Each row is exploded to fill
    the gap before it, so the input is computed once and no join is needed.
    """
    window = Window.partitionBy(*keys).orderBy(time_column)
    span_start = F.coalesce(F.lag(time_column).over(window) + 1, F.lit(start))
    span_end = F.when(F.lead(time_column).over(window).isNull(), F.lit(end)).otherwise(
        F.col(time_column)
    )
    exploded_df = df.withColumn("span", F.sequence(span_start, span_end)).withColumn(
        "at", F.explode("span")
    )
    value_columns = [name for name in df.columns if name not in (*keys, time_column)]
    is_original_row = F.col("at") == F.col(time_column)
    return exploded_df.select(
        *keys,
        F.col("at").alias(time_column),
        *(F.when(is_original_row, F.col(name)).alias(name) for name in value_columns),
    )
