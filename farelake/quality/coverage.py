"""Input coverage checks: late-arriving trips and zones missing from the lookup table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import percent
from farelake.operators.enrichment import with_pickup_date
from farelake.operators.measures import trip_count_agg
from farelake.operators.series import count_events
from farelake.schema import DATE, DELIVERED_AT, PICKUP, ZONE_KEY

DELIVERY_LAG_DAYS = (1, 2, 3, 7, 14, 28)


def compute_completeness(
    delivered: DataFrame, lag_days: Sequence[int] = DELIVERY_LAG_DAYS
) -> DataFrame:
    """Compute, per pickup date, the percentage of delivered trips that arrived within each lag.

    Lags are days since pickup. This shows when daily metrics stabilize, to set a lateness threshold.
    """

    def percent_delivered_within(days: int) -> Column:
        is_within_lag = F.col(DELIVERED_AT) <= F.col(PICKUP) + F.lit(
            timedelta(days=days)
        )
        return percent(F.count_if(is_within_lag), F.count("*"), places=2).alias(
            f"within_{days}d_pct"
        )

    last_delivery = F.max(DELIVERED_AT).alias("last_delivery")
    by_date = with_pickup_date(delivered).groupBy(DATE)
    return by_date.agg(
        trip_count_agg(), *map(percent_delivered_within, lag_days), last_delivery
    )


def find_lookup_gaps(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Find mismatches between trip zones and the zone lookup, with pickup and dropoff counts.

    Cleaning only requires that a trip has zone IDs. A zone that is `unlisted` or has `no borough`
    appears as unknown in every borough-level report. An `unused` zone may have been renumbered.
    """
    zone_lookup = zones.select(F.col(ZONE_KEY).alias("zone_id"), ZONE_KEY, "borough")
    gap_type = (
        F.when(F.col(ZONE_KEY).isNull(), "unlisted")
        .when(F.col("pickups").isNull(), "unused")
        .when(F.col("borough").isNull(), "no borough")
    )
    return (
        count_events(silver, "zone_id")
        .join(zone_lookup, "zone_id", "full")
        .select("zone_id", gap_type.alias("gap"), "pickups", "dropoffs")
        .dropna(subset="gap")
        .fillna(0)
    )
