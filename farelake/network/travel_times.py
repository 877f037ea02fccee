"""All-pairs shortest paths between zones, weighted by the median travel time of observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import duration_seconds
from farelake.operators import ranks
from farelake.operators.joins import broadcast_if_small
from farelake.schema import DESTINATION, ORIGIN, ROUTE, ZONE_KEY
from farelake.sources.scratch import checkpoint_with_metrics

_ZONE_PAIR_KEY = ["from_zone", "to_zone"]

# Path cost is packed into one integer: seconds in the high bits, leg count in these low bits.
# Costs stay additive, and the minimum is the fastest path, with ties broken by fewest legs.
_LEG_BITS = 24


def median_leg_times(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the lower median trip duration in seconds for each route between distinct zones.

    Placeholder zones (null borough) are excluded, as they would act as shortcuts across the city.
    """
    interzone_trips = silver.where(F.col(ORIGIN) != F.col(DESTINATION))
    duration_counts = ranks.histogram(
        interzone_trips, ROUTE, duration_seconds().alias("seconds")
    )
    legs = (
        ranks.with_cumulative_counts_unbucketed(duration_counts, ROUTE, "seconds")
        .groupBy(*ROUTE)
        .agg(ranks.quantile("seconds", 50))
        .toDF(*_ZONE_PAIR_KEY, "direct_seconds")
    )
    valid_zones = zones.where(F.col("borough").isNotNull())
    for join_key in _ZONE_PAIR_KEY:
        legs = legs.join(valid_zones.select(F.col(ZONE_KEY).alias(join_key)), join_key)
    return legs.select(*_ZONE_PAIR_KEY, "direct_seconds")


def find_shortest_paths(legs: DataFrame) -> DataFrame:
    """Return the shortest travel time and its leg count for each zone pair connected by `legs`.

    Runs Bellman-Ford from all zones at once until convergence. Each iteration extends only the
    paths that improved in the previous one. Paths are partitioned by source zone, so candidates
    are reduced to the cheapest within the task that produced them.
    """
    cost = (F.shiftleft("direct_seconds", _LEG_BITS) + 1).alias("cost")
    legs, leg_metrics = checkpoint_with_metrics(
        legs.select("*", cost), F.count("*").alias("legs")
    )
    next_legs = legs.select(*_ZONE_PAIR_KEY, "cost").toDF(
        "to_zone", "next_zone", "leg_cost"
    )
    next_legs = broadcast_if_small(next_legs, leg_metrics["legs"])

    best_paths = legs.select(*_ZONE_PAIR_KEY, "cost", F.lit(True).alias("improved"))
    n_improved = leg_metrics["legs"]
    while n_improved:
        candidate_paths = (
            best_paths.where("improved")
            .repartition("from_zone")
            .join(next_legs, "to_zone")
            .where(F.col("next_zone") != F.col("from_zone"))
            .select(
                "from_zone", "next_zone", F.col("cost") + F.col("leg_cost"), F.lit(None)
            )
        )
        known_paths = best_paths.select(
            *_ZONE_PAIR_KEY, "cost", F.col("cost").alias("known_cost")
        )
        is_improved = ~F.min("cost").eqNullSafe(F.min("known_cost"))
        best_paths, iteration_metrics = checkpoint_with_metrics(
            known_paths.union(candidate_paths)
            .groupBy(*_ZONE_PAIR_KEY)
            .agg(F.min("cost").alias("cost"), is_improved.alias("improved")),
            F.count_if("improved").alias("improved"),
        )
        n_improved = iteration_metrics["improved"]

    return best_paths.join(legs.drop("cost"), _ZONE_PAIR_KEY, "left").select(
        *_ZONE_PAIR_KEY,
        F.shiftright("cost", _LEG_BITS).alias("best_seconds"),
        (F.col("cost") % 2**_LEG_BITS).cast("int").alias("legs"),
        "direct_seconds",
    )
