"""Predefined analytics queries on the cleaned trips from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import demand, distributions, fleet, revenue, routes
from farelake.datasets import silver_trips, zones
from farelake.operators.cleaning import DEFAULT_RULES


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by month, time of day, zone and payment code, with all subtotals."""
    return revenue.cube(silver_trips(spark, data_dir))


def zone_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup zones by revenue, with individual and cumulative revenue shares."""
    return revenue.rank_zones(silver_trips(spark, data_dir), zones(spark, data_dir))


def daily_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top pickup zones by revenue, with their previous-day rank."""
    return revenue.rank_daily_top_zones(silver_trips(spark, data_dir))


def zone_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup zone's trips and revenue between the two accepted months."""
    return revenue.month_over_month_change(
        silver_trips(spark, data_dir), *DEFAULT_RULES.months
    )


def zone_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per zone, with rolling seven-day and month-to-date totals."""
    return revenue.rolling_revenue(silver_trips(spark, data_dir), DEFAULT_RULES.period)


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics per origin-destination pair."""
    return routes.route_metrics(silver_trips(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue between boroughs by time of day."""
    return routes.borough_flows(silver_trips(spark, data_dir), zones(spark, data_dir))


def airport_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue and tip metrics for trips to and from each airport."""
    return routes.airport_metrics(silver_trips(spark, data_dir), zones(spark, data_dir))


def zone_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full weekly demand grid for every pickup zone."""
    return demand.weekly_demand_grid(
        silver_trips(spark, data_dir), DEFAULT_RULES.period
    )


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours when a zone's pickups far exceed its baseline."""
    return demand.detect_demand_spikes(
        silver_trips(spark, data_dir), DEFAULT_RULES.period
    )


def tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of tip rates per payment type."""
    return distributions.tip_histogram(silver_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic speed by pickup borough, weekend flag and hour."""
    return distributions.borough_speeds(
        silver_trips(spark, data_dir), zones(spark, data_dir)
    )


def zone_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p99 fares per pickup zone and month."""
    return distributions.fare_percentiles(silver_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net flow (dropoffs minus pickups) per zone."""
    return fleet.net_flow(silver_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per hour, a lower bound on fleet size."""
    return fleet.concurrent_trips(silver_trips(spark, data_dir), DEFAULT_RULES.period)


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wait times from a dropoff to the next pickup in the same zone."""
    return fleet.wait_for_next_pickup(silver_trips(spark, data_dir))
