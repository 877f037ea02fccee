"""Fleet metrics derived from trips: concurrent trips, net flow per zone and idle time.

Each trip is split into a pickup event and a dropoff event. Where ordering is needed, events are
sorted in parallel within short time slices, and only per-slice aggregates are passed downstream.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.functions.clock import HOURS_PER_DAY, SECONDS_PER_HOUR
from farelake.operators.measures import coalesce_zero
from farelake.operators.series import count_events
from farelake.period import Period
from farelake.schema import DESTINATION

# Timestamps have microsecond precision, so a slice holds at most ten million distinct values.
_SLICE_SECONDS = 10

_CUMULATIVE_FRAME = Window.unboundedPreceding, Window.currentRow


def net_flow(silver: DataFrame) -> DataFrame:
    """Compute hourly dropoffs minus pickups per zone, with a running total since midnight."""
    hourly_counts = count_events(
        silver, "zone_id", clock.to_epoch_hour("time").alias("hour")
    )
    net_inflow = F.col("dropoffs") - F.col("pickups")
    day_window = Window.partitionBy("zone_id", F.floor(F.col("hour") / HOURS_PER_DAY))
    return hourly_counts.select(
        "zone_id",
        clock.hour_start(F.col("hour")).alias("hour_start"),
        "pickups",
        "dropoffs",
        net_inflow.alias("net_flow"),
        F.sum(net_inflow).over(day_window.orderBy("hour")).alias("day_balance"),
    )


def concurrent_trips(silver: DataFrame, period: Period) -> DataFrame:
    """Return the starting and peak number of concurrent trips for every hour of `period`.

    A trip is active over the half-open interval [pickup, dropoff). Each time interval is
    summarized by its net `change` and by `rise`, its peak count relative to its starting count.
    Timestamps are rolled up into slices and slices into hours, so the only global running sum
    processes one row per hour.
    """
    net_change = F.col("pickups") - F.col("dropoffs")
    hour = clock.to_epoch_hour("time")
    deltas = count_events(silver, "time").select(
        "time",
        hour.alias("hour"),
        F.floor(clock.to_epoch_second("time") / _SLICE_SECONDS).alias("slice"),
        # Events exactly on the hour are included in that hour's starting count.
        F.when(F.col("time") == clock.hour_start(hour), net_change)
        .otherwise(0)
        .alias("opening"),
        F.when(F.col("time") != clock.hour_start(hour), net_change)
        .otherwise(0)
        .alias("change"),
    )
    slice_stats = _merge_intervals(
        deltas.withColumn("rise", F.col("change")), ["hour", "slice"], "time"
    )
    hourly_stats = _merge_intervals(slice_stats, ["hour"], "slice")

    hour_range = clock.epoch_hour_range(period)
    calendar = silver.sparkSession.range(
        hour_range.start, hour_range.stop, numPartitions=1
    ).toDF("hour")
    all_hours = hourly_stats.join(calendar, "hour", "full").fillna(0)
    trips_at_end = F.sum(F.col("opening") + F.col("change")).over(
        Window.orderBy("hour")
    )
    return (
        all_hours.withColumn("trips_at_start", trips_at_end - F.col("change"))
        .where(F.col("hour").between(hour_range[0], hour_range[-1]))
        .select(
            clock.hour_start(F.col("hour")).alias("hour_start"),
            "trips_at_start",
            (F.col("trips_at_start") + F.greatest("rise", F.lit(0))).alias(
                "peak_trips"
            ),
        )
    )


def _merge_intervals(intervals: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge consecutive time intervals with the same `keys` into one summary row."""
    running_change = F.sum("change").over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(*_CUMULATIVE_FRAME)
    )
    peaks = intervals.withColumn(
        "level", running_change - F.col("change") + F.col("rise")
    )
    return peaks.groupBy(*keys).agg(
        F.sum("opening").alias("opening"),
        F.sum("change").alias("change"),
        F.max("level").alias("rise"),
    )


def wait_for_next_pickup(silver: DataFrame) -> DataFrame:
    """Summarize seconds from a dropoff to the zone's next pickup, by zone and hour of day.

    Implements an as-of join with window functions. Most dropoffs match a pickup in the same clock
    hour. An hour's pending dropoffs all match the same pickup, the first in a later hour, so their
    count, sum of times and earliest time are enough to compute their wait statistics.
    """
    hour_desc_window = Window.partitionBy("zone_id").orderBy(F.desc("hour"))
    later_hours_window = hour_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    pickup_offset = (
        F.min("first_pickup").over(later_hours_window)
        - F.col("hour") * SECONDS_PER_HOUR
    )
    hourly_waits = _waits_within_hours(silver).withColumn("next_pickup", pickup_offset)

    next_pickup = F.col("next_pickup")
    n_pending = F.col("n_left")
    total_wait = F.col("waited") + coalesce_zero(
        next_pickup * n_pending - F.col("left_seconds")
    )
    max_wait = F.greatest("longest", next_pickup - F.col("first_left"))
    n_unmatched = F.sum(F.when(next_pickup.isNull(), n_pending).otherwise(0))
    hour_of_day = F.pmod("hour", F.lit(HOURS_PER_DAY)).cast("int")
    return (
        hourly_waits.where(F.col("dropoffs") > 0)
        .groupBy(F.col("zone_id").alias(DESTINATION), hour_of_day.alias("dropoff_hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            n_unmatched.alias("unmatched"),
            F.try_divide(F.sum(total_wait), F.sum("dropoffs") - n_unmatched).alias(
                "avg_wait_seconds"
            ),
            F.max(max_wait).alias("max_wait_seconds"),
        )
    )


def _waits_within_hours(silver: DataFrame) -> DataFrame:
    """Aggregate the first pickup, completed waits and pending dropoffs per zone and clock hour.

    Events are pre-aggregated by second, so a window partition has at most 3,600 rows in any zone.
    """
    hour = F.floor(F.col("at") / SECONDS_PER_HOUR)
    event_counts = count_events(
        silver, "zone_id", clock.to_epoch_second("time").alias("at")
    )
    event_counts = event_counts.withColumns(
        {"hour": hour, "second": F.col("at") - hour * SECONDS_PER_HOUR}
    )

    second = F.col("second")
    dropoffs = F.col("dropoffs")
    wait = F.col("wait")
    has_pickup = F.col("pickups") > 0
    second_desc_window = Window.partitionBy("zone_id", "hour").orderBy(second.desc())
    next_pickup = F.min(F.when(has_pickup, second)).over(
        second_desc_window.rowsBetween(*_CUMULATIVE_FRAME)
    )
    is_pending = wait.isNull() & (dropoffs > 0)
    return (
        event_counts.withColumn("wait", next_pickup - second)
        .groupBy("zone_id", "hour")
        .agg(
            F.min(F.when(has_pickup, F.col("at"))).alias("first_pickup"),
            F.sum(dropoffs).alias("dropoffs"),
            coalesce_zero(F.sum(wait * dropoffs)).alias("waited"),
            F.max(F.when(dropoffs > 0, wait)).alias("longest"),
            coalesce_zero(F.sum(F.when(is_pending, dropoffs))).alias("n_left"),
            F.sum(F.when(is_pending, second * dropoffs)).alias("left_seconds"),
            F.min(F.when(is_pending, second)).alias("first_left"),
        )
    )
