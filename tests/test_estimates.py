"""Estimates checked against exact values, within their stated error bounds."""

import math

import numpy as np
import pytest

from farelake.estimates import sampling, sketches
from farelake.sources.monthly import MonthlyTable
from tests.records import trip


def check_frequent_routes(rows, route_counts):
    exact = {
        (origin, destination): count for origin, destination, count in route_counts
    }
    total = sum(exact.values())
    estimates = {row[:2]: row.approx_trips for row in rows}
    assert {
        route for route, count in exact.items() if count * 500 >= total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert (
            exact[route] >= 0.0015 * total
            and abs(estimate - exact[route]) <= 0.0005 * total
        )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    # Fifty routes are exactly at the frequency threshold; every other route occurs only once.
    trips_df = spark.range(400_000, numPartitions=4).selectExpr(
        "if(id % 10 = 0, id % 500, -id) AS PULocationID",
        "7L AS DOLocationID",
        "make_timestamp_ntz(2024, 1, 1 + id % 3, 0, 0, 0) AS tpep_pickup_datetime",
    )
    route_counts = (
        trips_df.groupBy("PULocationID", "DOLocationID")
        .count()
        .toPandas()
        .to_numpy()
        .tolist()
    )
    check_frequent_routes(
        sketches.estimate_frequent_routes(trips_df).collect(), route_counts
    )


def test_monthly_kpis_include_month_with_empty_sample(spark, silver, tmp_path):
    path = str(tmp_path / "sample")
    sampling.store_sample(silver([trip()]), path, one_in=10**9)
    assert MonthlyTable(spark, path).read().isEmpty()
    assert sampling.estimate_monthly_kpis(spark, path).collect() == [
        ("2024-01", 0, 0, 0.0, None)
    ]
