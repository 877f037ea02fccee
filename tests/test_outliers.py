"""Tests for outlier thresholds at boundary values and against an exact-arithmetic reference."""

import pytest

from farelake.quality.outliers import sigma_clipped_bounds, find_fare_outliers
from tests import brute_force
from tests.records import trip


def test_sigma_clipping_handles_boundaries_equal_values_and_many_iterations(raw):
    fares_by_rate_code = {
        # With 16 identical values, the remaining one is exactly 4 standard deviations from the mean.
        1: [0.1] * 16 + [0.7],
        2: [0.1] * 17 + [0.7],
        3: [58.1] * 160 + [58.11] * 10 + [0.01, 1e15],
        4: [3.3],
        5: [7.0, 9.0] * 20 + [1e300],
        6: [1e9 + 0.25, 1e9 + 0.5, 1e9 + 1] * 20 + [0.01, 1e9 + 4],
        None: [1.0, 1.5] * 20 + [10.0**power for power in range(2, 24, 2)],
    }
    trips = raw(
        trip(fare=fare, tariff=rate_code, miles=None)
        for rate_code, fares in fares_by_rate_code.items()
        for fare in fares
    )
    result = {row[0]: row[2:] for row in sigma_clipped_bounds(trips).collect()}
    for rate_code, fares in fares_by_rate_code.items():
        assert result[rate_code] == pytest.approx(
            brute_force.compute_sigma_clipped_stats(fares), rel=1e-12
        )
    assert [result[rate_code][-1] for rate_code in (1, 2, None)] == [0, 1, 11]


def test_flags_only_fares_outside_iqr_fences_on_routes_with_enough_trips(silver):
    inliers = [10.0] * 5 + [10.1] * 5
    route_fares = {
        1: inliers + [10.4, 9.7],
        2: inliers + [10.41, 9.694],
        3: [10.0] * 8 + [500.0],
    }
    trips = silver(
        trip(origin=zone, fare=f) for zone, fares in route_fares.items() for f in fares
    )
    outliers = find_fare_outliers(trips).select(
        "PULocationID", "fare_amount", "q1_fare", "q3_fare"
    )
    assert sorted(outliers.collect()) == [
        (2, 9.694, 10.0, 10.1),
        (2, 10.41, 10.0, 10.1),
    ]
