"""K-means clustering of pickup zones by hourly demand profile.

MLlib's k-means initializes randomly, may stop before converging and may return empty clusters.
This implementation initializes deterministically, so cluster IDs are reproducible, and iterates
until assignments stop changing. Only the centroids are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import HOURS_PER_DAY
from farelake.functions.logic import double_array, map_lookup
from farelake.operators.measures import coalesce_zero, trip_count_agg
from farelake.schema import HOUR, ORIGIN, TRIPS
from farelake.sources.named import NamedTables
from farelake.sources.scratch import checkpoint_for_iteration

CENTROIDS = "centres"

Centroid = Sequence[float]


def hourly_shares(silver: DataFrame, min_trips: int = 50) -> DataFrame:
    """Return the trip count, peak hour and 24 hourly `shares` of zones meeting `min_trips`."""
    hourly_counts = silver.groupBy(ORIGIN, HOUR).agg(trip_count_agg())
    zones = hourly_counts.groupBy(ORIGIN).agg(
        F.sum(TRIPS).alias(TRIPS),
        F.min_by(HOUR, F.struct(-F.col(TRIPS), HOUR)).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct(HOUR, TRIPS))).alias("by_hour"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: coalesce_zero(F.try_element_at("by_hour", hour)) / F.col(TRIPS),
    )
    return (
        zones.where(F.col(TRIPS) >= min_trips)
        .withColumn("shares", shares)
        .drop("by_hour")
    )


def cluster_zones(profiles: DataFrame, model_path: str, k: int = 4) -> DataFrame:
    """Group the output of `hourly_shares` into `k` clusters, identified by their minimum zone ID.

    Returns fewer than `k` clusters only if there are fewer distinct profiles. Centroids are saved
    to the `centres` table at `model_path`.
    """
    profiles, _ = checkpoint_for_iteration(profiles)
    centroids = _add_centroids(profiles, [], k)
    k, clusters, seen_assignments = len(centroids), [], set()
    while centroids:
        clusters = _summarize_clusters(
            profiles.withColumn("cluster", _nearest_centroid(centroids))
        ).collect()
        clusters.sort()
        membership_hashes = frozenset(cluster.members for cluster in clusters)
        if membership_hashes in seen_assignments:
            break
        seen_assignments.add(membership_hashes)
        centroids = _add_centroids(
            profiles, [cluster.centre for cluster in clusters], k
        )

    assigned = profiles.withColumn("cluster", _nearest_centroid(centroids))
    summary = _summarize_clusters(assigned).select("cluster_id", "zones", "centre")
    NamedTables(profiles.sparkSession, model_path).replace(CENTROIDS, summary)
    cluster_id = map_lookup(
        F.col("cluster"), {row.cluster: row.cluster_id for row in clusters}
    )
    return assigned.select(
        ORIGIN, TRIPS, "peak_hour", cluster_id.cast("long").alias("cluster_id")
    )


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    """Return an array of the row's squared Euclidean distances to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("shares", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        double_array(centroids).cast("array<array<double>>"), squared_distance
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances))


def _add_centroids(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Extend `centroids` up to `k` by farthest-first selection, starting with the busiest zone.

    Distances are weighted by trip volume. Otherwise the farthest profiles would come from
    low-volume zones and be mostly noise.
    """
    while len(centroids) < k:
        distance = (
            F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        )
        candidates = profiles.where(distance > 0)
        farthest = candidates.orderBy(F.desc(distance * F.sqrt(TRIPS)), ORIGIN).first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.shares]
    return centroids


def _summarize_clusters(assigned: DataFrame) -> DataFrame:
    """Return the ID, size, centroid and membership hash of each non-empty cluster."""
    means = ", ".join(f"avg(shares[{hour}])" for hour in range(HOURS_PER_DAY))
    return assigned.groupBy("cluster").agg(
        F.min(ORIGIN).alias("cluster_id"),
        F.count("*").alias("zones"),
        F.expr(f"array({means})").alias("centre"),
        F.bit_xor(F.xxhash64(ORIGIN)).alias("members"),
    )
