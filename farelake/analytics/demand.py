"""Weekly demand patterns and demand spike detection per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from farelake.functions.logic import map_lookup
from farelake.operators import measures
from farelake.operators.measures import FARES, coalesce_zero
from farelake.operators.series import fill_gaps, hourly_pickups, filter_by_pickup_period
from farelake.period import Period
from farelake.schema import HOUR, ORIGIN, REVENUE, TRIPS, WEEKDAY


def weekly_demand_grid(silver: DataFrame, period: Period) -> DataFrame:
    """Return trips, revenue and trips per day by pickup zone for all 168 hours of the week."""
    hour_of_week = (F.col(WEEKDAY) - 1) * HOURS_PER_DAY + F.col(HOUR)
    totals = measures.aggregate_totals(
        filter_by_pickup_period(silver, period), [ORIGIN, hour_of_week.alias("cell")]
    )
    grid = fill_gaps(totals, [ORIGIN], "cell", 0, HOURS_PER_WEEK - 1).select(
        ORIGIN,
        (F.floor(F.col("cell") / HOURS_PER_DAY) + 1).cast("int").alias(WEEKDAY),
        (F.col("cell") % HOURS_PER_DAY).alias(HOUR),
        coalesce_zero(TRIPS).alias(TRIPS),
        coalesce_zero(FARES.rounded_total).alias(REVENUE),
    )
    weekday_count = map_lookup(F.col(WEEKDAY), period.weekday_counts())
    return grid.withColumn("trips_per_day", F.col(TRIPS) / weekday_count)


def detect_demand_spikes(
    silver: DataFrame, period: Period, min_score: float = 3
) -> DataFrame:
    """Return hours when a zone's pickups far exceed its mean for the same hour in other weeks.

    The score is the excess over that baseline in Poisson standard deviations. Adding one to the
    baseline in the denominator prevents a single trip in a low-volume zone from being flagged.
    """
    hourly_counts = hourly_pickups(filter_by_pickup_period(silver, period)).select(
        ORIGIN, clock.hour_start(F.col("hour")).alias("hour_start"), TRIPS
    )
    weekday = F.dayofweek("hour_start")
    all_weeks_total = F.sum(TRIPS).over(
        Window.partitionBy(ORIGIN, weekday, F.hour("hour_start"))
    )
    n_other_weeks = map_lookup(weekday, period.weekday_counts()) - 1
    baseline = F.col("usual_trips")
    return (
        hourly_counts.withColumn(
            "usual_trips", F.try_divide(all_weeks_total - F.col(TRIPS), n_other_weeks)
        )
        .withColumn("spike_score", (F.col(TRIPS) - baseline) / F.sqrt(baseline + 1))
        .where(F.col("spike_score") >= min_score)
    )
