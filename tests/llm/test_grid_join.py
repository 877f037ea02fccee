"""Tests for the epsilon grid order join against a brute-force comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import grid_join
from farelake.llm.tables import workspace
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import generate_clustered_vectors, read_rows


@pytest.mark.parametrize("query", ["embedding_groups"])
def test_groups_match_brute_force(answer, corpus_dir):
    expected_groups = brute_force.group_by_cosine_similarity(
        read_rows(corpus_dir, "embeddings", "vec_id", "embedding"), 0.95
    )
    assert_same_rows(answer.rows, [(*row, row[0] == row[2]) for row in expected_groups])


@pytest.mark.parametrize("n_dims, n_axes, block_size", [(12, 4, 90), (64, 16, 1_200)])
def test_finds_all_matches_across_blocks(table, n_dims, n_axes, block_size):
    vectors = generate_clustered_vectors(1, 1_500, n_dims, 0.22)
    rows = list(enumerate(vectors + 700 * vectors[:1]))
    groups_df = grid_join.find_near_duplicate_groups(
        table("embeddings", rows), 0.95, n_axes, block_size
    )
    assert_same_rows(groups_df, brute_force.group_by_cosine_similarity(rows, 0.95))


def test_cosine_threshold_is_inclusive(table):
    rows = [(1, [3.0, 4.0]), (2, [4.0, 3.0]), (3, [4.001, 3.0]), (4, [-3.0, -4.0])]
    groups_df = grid_join.find_near_duplicate_groups(table("embeddings", rows), 0.96)
    assert_same_rows(groups_df, [(1, 1, 1), (2, 2, 1), (3, 1, 1), (4, 0, 4)])


def test_prunes_distant_blocks_and_intervals(spark):
    angle = F.col("id") * (2 * np.pi / 2_000)
    circle_df = spark.range(2_000).select(
        F.col("id").alias("node"),
        F.col("id").alias("n_copies"),
        F.array(F.cos(angle), F.sin(angle)).alias("vector"),
    )
    with workspace(spark) as materialize:
        blocks_df = grid_join.build_grid_blocks(
            circle_df, grid_join.principal_axes(circle_df, 2), 0.05, 50, materialize
        )
        assert blocks_df.select("block").distinct().count() == 40
        assert (
            40 < grid_join.find_candidate_block_pairs(blocks_df, 2, 0.05).count() < 160
        )
    line_points = np.linspace(0, 1, 8_192)[:, None]
    full_slice = slice(0, 8_192)
    assert (
        len(
            list(
                grid_join.find_candidate_intervals(
                    line_points, full_slice, full_slice, 0.01
                )
            )
        )
        == 16 + 15
    )
