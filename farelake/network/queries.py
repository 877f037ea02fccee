"""Predefined graph queries over the cleaned trips in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import silver_trips, zones
from farelake.network.communities import detect_communities
from farelake.network.flow_rank import flow_rank
from farelake.network.travel_times import find_shortest_paths, median_leg_times


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip-weighted PageRank of each zone."""
    return flow_rank(silver_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths by median travel time, including zone pairs with no direct trips."""
    return find_shortest_paths(
        median_leg_times(silver_trips(spark, data_dir), zones(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using community detection."""
    return detect_communities(silver_trips(spark, data_dir))
