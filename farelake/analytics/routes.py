"""Origin-destination analytics for zones, boroughs and airports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.exact import percent
from farelake.functions.labels import UNKNOWN
from farelake.operators import measures
from farelake.operators.joins import with_boroughs
from farelake.operators.measures import FARES
from farelake.schema import (
    DESTINATION,
    FARE,
    MONTH,
    ORIGIN,
    REVENUE,
    ROUTE,
    TIME_OF_DAY,
    TIP_PCT,
    TRIPS,
    ZONE_KEY,
)

AIRPORT = "Airport"


def route_metrics(silver: DataFrame) -> DataFrame:
    """Compute monthly trips, revenue and means per route, with its share of the origin's trips."""
    measure_names = (REVENUE, "avg_fare", "avg_distance", "avg_duration_min")
    origin_trips = F.sum(TRIPS).over(Window.partitionBy(ORIGIN, MONTH))
    route_stats = measures.summarize(silver, [*ROUTE, MONTH], measure_names)
    return route_stats.withColumn(
        "origin_share_pct", percent(F.col(TRIPS), origin_trips)
    )


def borough_flows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum trips and revenue by borough pair and time of day. Missing boroughs become `Unknown`."""
    borough_join_keys = {"pickup_borough": ORIGIN, "dropoff_borough": DESTINATION}
    route_totals = measures.aggregate_totals(silver, [*ROUTE, TIME_OF_DAY])
    enriched = with_boroughs(route_totals, zones, **borough_join_keys).fillna(
        UNKNOWN, list(borough_join_keys)
    )
    keys = [*borough_join_keys, TIME_OF_DAY]
    return measures.finalize_measures(measures.merge_totals(enriched, keys), keys)


def airport_metrics(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize monthly trips to and from each airport, with their share of total monthly revenue.

    All zones are aggregated before filtering to airports. Each direction's totals then sum to the
    monthly total, which avoids a second scan of the trips.
    """
    measure_names = (REVENUE, "avg_fare", "avg_tip_pct")
    unpivoted = silver.withColumnsRenamed({ORIGIN: "from", DESTINATION: "to"}).unpivot(
        [MONTH, FARE, TIP_PCT], ["from", "to"], "direction", ZONE_KEY
    )
    totals = measures.aggregate_totals(
        unpivoted, [ZONE_KEY, "direction", MONTH], measure_names
    )
    total_cents = F.sum(FARES.cents).over(Window.partitionBy("direction", MONTH))
    totals = totals.withColumn("revenue_share_pct", percent(FARES.cents, total_cents))

    airports = zones.where(F.col("service_zone") == AIRPORT).select(
        ZONE_KEY, "zone_name"
    )
    return totals.join(airports, ZONE_KEY).select(
        *airports.columns,
        "direction",
        MONTH,
        TRIPS,
        *map(measures.measure, measure_names),
        "revenue_share_pct",
    )
