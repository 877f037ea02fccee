"""Week-ahead forecast of hourly pickups per zone, based on weekly seasonality."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import clock, labels
from farelake.functions.clock import HOURS_PER_WEEK
from farelake.functions.logic import map_lookup
from farelake.operators.measures import coalesce_zero
from farelake.operators.series import fill_gaps, filter_by_pickup_period
from farelake.period import Period
from farelake.schema import ORIGIN, PICKUP

log = logging.getLogger(__name__)

BASELINE_COL = "last_week_trips"

# Prior strength: at this many expected trips, an hour-of-week mean and the pooled mean have equal
# weight. Above it, the hour's own history dominates.
_SHRINKAGE_PRIOR_TRIPS = 50


@dataclass(frozen=True)
class ForecastErrors:
    """Sums of squared errors for the forecast and the previous-week baseline, plus trip totals."""

    forecast: float | None
    baseline: float | None
    forecast_total: float | None
    actual_total: int | None


def forecast_week(silver: DataFrame, history: Period) -> DataFrame:
    """Return forecast and actual trips for the next 168 hours, per zone with trips in `history`.

    Hour-of-week means over a few weeks are noisy in low-volume zones, so each is shrunk towards
    the zone's pooled weekday or weekend mean for that hour. Fewer trips mean stronger shrinkage
    (a gamma-Poisson estimate). Past hours without trips count as zero.
    `last_week_trips` is the seasonal naive baseline: the count 168 hours earlier.
    """
    horizon = Period(history.end, history.end + timedelta(days=6))
    first_hour = clock.epoch_hour_range(horizon).start
    hour_offset = clock.to_epoch_hour(PICKUP) - first_hour
    slot_counts = (
        filter_by_pickup_period(silver, Period(history.first, horizon.last))
        .groupBy(ORIGIN, F.pmod(hour_offset, F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.count_if(hour_offset < 0).alias("past_trips"),
            F.count_if(hour_offset.between(-HOURS_PER_WEEK, -1)).alias(BASELINE_COL),
            F.count_if(hour_offset >= 0).alias("actual_trips"),
        )
    )
    weekday = F.dayofweek("hour_start")
    grid = (
        fill_gaps(slot_counts, [ORIGIN], "slot", 0, HOURS_PER_WEEK - 1)
        .fillna(0)
        .withColumn("hour_start", clock.hour_start(F.col("slot") + first_hour))
        .withColumn("past_hours", map_lookup(weekday, history.weekday_counts(), 0))
    )

    window = Window.partitionBy(
        ORIGIN, labels.is_weekend(weekday), F.hour("hour_start")
    )
    pooled_mean = coalesce_zero(
        F.try_divide(F.sum("past_trips").over(window), F.sum("past_hours").over(window))
    )
    expected = pooled_mean * F.col("past_hours")
    forecast = (
        pooled_mean
        * (F.col("past_trips") + _SHRINKAGE_PRIOR_TRIPS)
        / (expected + _SHRINKAGE_PRIOR_TRIPS)
    )
    has_history = F.max("past_trips").over(Window.partitionBy(ORIGIN)) > 0
    return (
        grid.withColumns({"forecast_trips": forecast, "has_history": has_history})
        .where("has_history")
        .select(ORIGIN, "hour_start", "actual_trips", "forecast_trips", BASELINE_COL)
    )


def evaluate(forecast: DataFrame) -> ForecastErrors:
    """Compute and log error metrics for the output of `forecast_week`."""
    actual = F.col("actual_trips")
    sse_aggs = (
        F.sum((F.col(name) - actual) ** 2) for name in ("forecast_trips", BASELINE_COL)
    )
    metrics = ForecastErrors(
        *forecast.agg(*sse_aggs, F.sum("forecast_trips"), F.sum(actual)).first()
    )
    log.info("demand forecast: %s", metrics)
    return metrics
