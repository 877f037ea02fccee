"""SimHash groups, the pigeonring filter and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import simhash
from farelake.llm.components import find_component_roots
from farelake.llm.tables import workspace
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import read_rows


@pytest.mark.parametrize("query", ["simhash_groups"])
def test_simhash_groups_match_brute_force(answer, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    ids = [row[0] for row in rows]
    fingerprints = [brute_force.simhash(row[1]) for row in rows]
    components = brute_force.component_ids(
        ids, brute_force.build_hamming_adjacency(fingerprints, 3)
    )
    assert_same_rows(
        answer.rows, zip(ids, (f"{value:016x}" for value in fingerprints), components)
    )


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=7), st.integers(0, 2))
def test_pair_within_distance_shares_bucket_and_passes_chain_filter(bits, slack):
    distance = len(bits) + slack
    difference = np.array([sum(1 << bit for bit in bits)], np.uint64).view(np.int64)
    starts = [
        start
        for start, free_mask in simhash.ring_layouts(-1, distance)
        if not int(difference[0]) & ~free_mask
    ]
    assert len(
        simhash.viable_chains(
            difference.repeat(len(starts)), np.array(starts), distance
        )
    )


def test_chain_filter_prunes_candidates_despite_matching_segment():
    two_in_second = 0b11 << 16
    one_in_each = 1 << 16 | 1 << 32 | 1 << 48
    viable = simhash.viable_chains(
        np.array([two_in_second, one_in_each]), np.zeros(2, int), 3
    )
    assert viable.tolist() == [1]


@pytest.mark.parametrize("distance, bucket_size", [(3, 12), (1, 2), (5, 2048)])
def test_bucket_splitting_preserves_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(7)))
        for _ in range(500)
    )
    fingerprints = sorted({-0x1234_5678_9ABC_DEF0 ^ mask for mask in masks})
    with workspace(spark) as materialize:
        nodes = spark.createDataFrame(pa.table({"node": fingerprints}))
        edges = simhash.hamming_links(
            nodes, distance, bucket_size, materialize
        ).collect()
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[tuple(np.searchsorted(fingerprints, edges).T)] = True
    expected = brute_force.component_ids(
        fingerprints, brute_force.build_hamming_adjacency(fingerprints, distance)
    )
    assert brute_force.component_ids(fingerprints, adjacency | adjacency.T) == expected


def test_finds_component_roots_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    with workspace(spark) as materialize:
        edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["left", "right"]))
        roots = dict(find_component_roots(edges_df, materialize).collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
