"""Connected components: local union-find to prune a task's edges, and a distributed algorithm."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import Materializer, task_count

_LINKS_PER_TASK = 4_000_000


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to the union-find forest `roots` (initially `arange(n)`); return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _orient_links(
    edges_df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    oriented_df = edges_df.where(src != dst).select(*endpoints, moved.alias("moved"))
    return oriented_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def find_component_roots(links_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `links_df` has the columns `left` and `right`. A node's parent is its smallest neighbour. Each
    iteration redirects parent edges to the grandparent, and all other edges to the parents of their
    endpoints. This preserves the components and never adds an edge. It converges to star graphs in
    a number of iterations that is logarithmic in the length of the longest path.
    """
    n_tasks = task_count(links_df.sparkSession, links_df.count(), _LINKS_PER_TASK)
    edges_df = materialize(
        _orient_links(links_df, F.col("left"), F.col("right"), F.lit(True)).coalesce(
            n_tasks
        )
    )
    while not edges_df.where("moved").isEmpty():
        # Both join sides are materialized, so Spark can split a high-degree node's skewed partition.
        parents_df = materialize(
            edges_df.groupBy("high").agg(F.min("low")).coalesce(n_tasks)
        )
        joined_df = edges_df.join(parents_df.toDF("high", "parent"), "high").join(
            parents_df.toDF("low", "above_low"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        moved = ~is_parent_edge | F.col("above_low").isNotNull()
        edges_df = materialize(
            _orient_links(
                joined_df, src, F.coalesce("above_low", "low"), moved
            ).coalesce(n_tasks)
        )
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def label_components(
    nodes_df: DataFrame, links_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add each node's `root` and `component_id`, the smallest `first_id` in its component."""
    n_tasks = task_count(nodes_df.sparkSession, nodes_df.count(), _LINKS_PER_TASK)
    node_roots_df = nodes_df.join(
        find_component_roots(links_df, materialize), "node", "left"
    )
    node_roots_df = materialize(
        node_roots_df.withColumn("root", F.coalesce("root", "node")).coalesce(n_tasks)
    )
    component_ids_df = node_roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return node_roots_df.join(materialize(component_ids_df.coalesce(n_tasks)), "root")
