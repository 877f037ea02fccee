"""Tests comparing the graph algorithms with single-machine reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelake.concurrency import run_in_parallel
from farelake.network.communities import detect_communities
from farelake.network.flow_rank import flow_rank
from farelake.network.greedy import detect_greedy_communities
from farelake.network.travel_times import find_shortest_paths
from farelake.operators import joins
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.records import trip

SMALL_GRAPHS = {
    "one zone": [(1, 1)],
    "one trip": [(1, 2)],
    "cycle with a feeder": [(1, 2), (2, 3), (3, 1), (4, 1)],
    "star and island": [(1, 2), (1, 3), (1, 4), (1, 4), (1, 1), (8, 9), (9, 8)],
    "long chain": [(zone, zone + 1) for zone in range(20)],
    "two cliques": [*combinations(range(4), 2), *combinations(range(4, 9), 2), (0, 4)],
}


@pytest.fixture(params=SMALL_GRAPHS)
def small_graph(request, silver):
    """Return the trips for a small graph and the trip count per route."""
    edges = SMALL_GRAPHS[request.param]
    trips = silver(
        trip(origin=origin, destination=destination) for origin, destination in edges
    )
    return trips, [(*route, count) for route, count in Counter(edges).items()]


def check_ranks(rows, routes):
    zones, adjacency = brute_force.build_trip_matrix(routes)
    rows = sorted(rows)
    assert [row[:3] for row in rows] == list(
        zip(zones, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    errors = [row.flow_rank for row in rows] - brute_force.solve_pagerank(adjacency)
    assert np.abs(errors).sum() <= 1e-10


def check_communities(rows, routes):
    zones, adjacency = brute_force.build_trip_matrix(
        [route for route in routes if route[0] != route[1]]
    )
    rows = sorted(rows)
    assert [row[:2] for row in rows] == list(
        zip(zones, (adjacency + adjacency.T).sum(axis=1))
    )
    communities = brute_force.group_values_by_key(
        (row.community_id, row.zone_id) for row in rows
    )
    assert all(
        community_id == min(members) for (community_id,), members in communities.items()
    )

    labels = np.array([row.community_id for row in rows])
    modularity = brute_force.build_modularity_matrix(adjacency)[
        labels[:, None] == labels
    ].sum()
    assert modularity >= 0.9 * brute_force.compute_greedy_modularity(adjacency) - 1e-12


def test_flow_rank_on_small_graphs(small_graph):
    trips, routes = small_graph
    check_ranks(flow_rank(trips).collect(), routes)


def test_community_detection_on_small_graphs(small_graph):
    trips, routes = small_graph
    check_communities(detect_communities(trips).collect(), routes)


def generate_random_routes(seed, n_zones):
    rng = random.Random(seed)
    pairs = rng.sample(list(combinations(range(n_zones), 2)), 3 * n_zones // 2)
    return [(*pair, rng.randint(1, 3)) for pair in pairs]


def test_communities_meet_modularity_bound_despite_local_optima(spark, silver):
    local_optimum_graphs = [
        [(1, 2, 1), (1, 3, 2), (1, 5, 1), (3, 4, 1), (3, 5, 2), (4, 5, 1)],
        [(1, 6, 1), (2, 4, 2), (2, 6, 2), (3, 5, 1), (3, 6, 2), (4, 5, 1), (4, 6, 2)],
    ]

    def check_graph(routes):
        trips = silver(
            trip(origin=a, destination=b) for a, b, n in routes for _ in range(n)
        )
        check_communities(detect_communities(trips).collect(), routes)

    run_in_parallel(
        spark,
        check_graph,
        local_optimum_graphs + [generate_random_routes(seed, 6) for seed in range(6)],
    )


def test_greedy_modularity_matches_reference_on_random_graphs(spark):
    def check_graph(routes):
        symmetric_edges = routes + [(b, a, n) for a, b, n in routes]
        edges_df = spark.createDataFrame(
            pa.table(list(zip(*symmetric_edges)), ["node", "other", "weight"])
        )
        labels = np.array(
            [
                label
                for _, label in sorted(detect_greedy_communities(edges_df).collect())
            ]
        )
        _, adjacency = brute_force.build_trip_matrix(routes)
        modularity = brute_force.build_modularity_matrix(adjacency)[
            labels[:, None] == labels
        ].sum()
        assert modularity == pytest.approx(
            brute_force.compute_greedy_modularity(adjacency), abs=1e-12
        )

    run_in_parallel(
        spark,
        check_graph,
        [generate_random_routes(seed, 5 + seed) for seed in range(24)],
    )


def make_legs_df(spark, legs):
    values = ", ".join(f"({src}L, {dst}L, {seconds}L)" for src, dst, seconds in legs)
    return spark.sql(f"VALUES {values} AS legs(from_zone, to_zone, direct_seconds)")


def test_shortest_paths_allow_many_hops_and_break_ties_by_fewest_hops(spark):
    legs = [(zone, zone + 1, 100) for zone in range(12)] + [(0, 2, 200), (0, 12, 1201)]
    paths = {
        row[:2]: row[2:]
        for row in find_shortest_paths(make_legs_df(spark, legs)).collect()
    }
    assert (paths[0, 2], paths[0, 12], paths[1, 12]) == (
        (200, 1, 200),
        (1200, 11, 1201),
        (1100, 11, None),
    )
    assert (12, 0) not in paths


def test_graph_algorithms_match_reference_above_broadcast_threshold(
    spark, silver, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(3)
    edges = [
        (offset + rng.randrange(5), offset + rng.randrange(6))
        for offset in (0, 5, 10) * 30
    ]
    routes = [(*route, count) for route, count in Counter(edges).items()]
    trips = silver(
        trip(origin=origin, destination=destination) for origin, destination in edges
    )
    check_ranks(flow_rank(trips).collect(), routes)
    check_communities(detect_communities(trips).collect(), routes)
    legs = [route for route in routes if route[0] != route[1]]
    assert_same_rows(
        find_shortest_paths(make_legs_df(spark, legs)),
        brute_force.compute_shortest_paths(legs),
    )
