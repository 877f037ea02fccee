"""Community detection: groups of zones that exchange more trips than their volume would predict.

Implements the Louvain method with synchronous updates. Each node moves to the neighbouring
community with the highest modularity gain. When no move improves modularity, each community is
contracted into a single node and the process repeats on the smaller graph.

Louvain can converge to a poor local optimum, especially on tiny graphs, so its result is compared
with greedy merging and the assignment with the higher modularity is returned.
"""

from dataclasses import dataclass
from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.network.greedy import detect_greedy_communities
from farelake.operators.joins import broadcast_if_small
from farelake.schema import DESTINATION, ORIGIN
from farelake.sources.scratch import checkpoint, checkpoint_with_metrics

# Gains below this fraction of a node's degree are treated as floating-point error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class _Graph:
    """An undirected graph. `links` holds `(node, other, weight, degree)` edges in both directions.

    Edge weights sum to `total`. Every node has a self-loop holding its internal weight (possibly
    zero), which ensures its own community is always among its adjacent communities.
    """

    links: DataFrame
    n_links: int
    total: int


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's community and best move. Modularity and gains are scaled by the total weight."""

    nodes: DataFrame
    modularity: float
    possible_gain: float
    best_mover: int


def detect_communities(silver: DataFrame) -> DataFrame:
    """Return each zone's inter-zone trip count and community, identified by its minimum zone ID."""
    inter_zone_trips = silver.where(F.col(ORIGIN) != F.col(DESTINATION))
    edges = inter_zone_trips.groupBy(
        F.least(ORIGIN, DESTINATION).alias("low"),
        F.greatest(ORIGIN, DESTINATION).alias("high"),
    ).agg(F.count("*").alias("weight"))
    both_directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "node", "other"
    )
    graph = zone_graph = _build_graph(edges.select(both_directions, "weight"))
    zones = graph.links.groupBy("node").agg(F.max("degree").alias("linked_trips"))
    zones = zones.withColumn("zone_id", F.col("node"))

    while graph.n_links and (nodes := _move_nodes(graph)) is not None:
        membership = broadcast_if_small(
            nodes.select("node", "community"), graph.n_links
        )
        zones = _relabel_nodes(zones, "node", membership)
        graph = _build_graph(
            _relabel_nodes(
                _relabel_nodes(graph.links, "node", membership), "other", membership
            )
        )

    zones = checkpoint(
        zones.join(detect_greedy_communities(zone_graph.links), "zone_id")
    )
    min_zone_id = F.min("zone_id").over(
        Window.partitionBy(_select_best_assignment(zone_graph, zones))
    )
    return zones.select("zone_id", "linked_trips", min_zone_id.alias("community_id"))


def _select_best_assignment(graph: _Graph, zones: DataFrame) -> str:
    """Return the name of the community column, `node` or `greedy`, with the higher modularity."""
    assignments = zones.unpivot("zone_id", ["node", "greedy"], "split", "community")
    assignments = broadcast_if_small(assignments, 2 * graph.n_links)
    edges = graph.links.join(assignments.toDF("node", "split", "own"), "node").join(
        assignments.toDF("other", "split", "far"), ["other", "split"]
    )
    share = F.col("weight") / F.lit(graph.total)
    internal_share = F.sum(F.when(F.col("own") == F.col("far"), share))
    terms = edges.groupBy("split", "own").agg(
        (internal_share - F.sum(share) ** 2).alias("term")
    )
    modularity = dict(terms.groupBy("split").sum("term").collect())
    return max(sorted(modularity), key=modularity.get, default="node")


def _build_graph(edges: DataFrame) -> _Graph:
    """Sum parallel `(node, other, weight)` edges and add a self-loop to every node."""
    with_self_loop = F.stack(F.lit(2), "other", "weight", "node", F.lit(0).cast("long"))
    edges, metrics = checkpoint_with_metrics(
        edges.select("node", with_self_loop.alias("other", "weight"))
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("degree", F.sum("weight").over(Window.partitionBy("node"))),
        F.count("*").alias("n_links"),
        F.sum("weight").alias("total"),
    )
    return _Graph(edges, **metrics)


def _relabel_nodes(df: DataFrame, column: str, membership: DataFrame) -> DataFrame:
    joined = df.join(membership.toDF(column, "community"), column)
    return joined.drop(column).withColumnRenamed("community", column)


def _move_nodes(graph: _Graph) -> DataFrame | None:
    """Run the Louvain local moving phase. Return `None` if no move improves on singletons.

    Individually beneficial moves can lower modularity when applied together. An iteration that
    does not improve it is discarded and retried with half as many nodes. The best single move is
    always included, which guarantees termination.
    """
    singletons = graph.links.select(
        "node", "degree", F.col("node").alias("community")
    ).distinct()
    current = _evaluate_assignment(graph, singletons)
    if not current.possible_gain:
        return None

    sampling_modulus = 1
    for attempt in count():
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(sampling_modulus)) == 0
        )
        should_move = (F.col("may_move") & is_sampled) | (
            F.col("node") == current.best_mover
        )
        community = F.when(should_move, F.col("target")).otherwise(F.col("community"))
        candidate = _evaluate_assignment(
            graph, current.nodes.select("node", "degree", community.alias("community"))
        )
        if candidate.modularity > current.modularity:
            current = candidate
            if not current.possible_gain:
                return current.nodes
        elif sampling_modulus > graph.n_links**2:
            # Even the best single move's gain is lost to floating-point rounding in the sum.
            return candidate.nodes
        else:
            sampling_modulus *= 2


def _evaluate_assignment(graph: _Graph, nodes: DataFrame) -> _CommunityAssignment:
    """Compute the modularity of `(node, degree, community)` rows and each node's best move."""
    neighbours = nodes.select(*_neighbour_columns())
    best_moves, metrics = checkpoint_with_metrics(
        graph.links.join(broadcast_if_small(neighbours, graph.n_links), "other")
        .groupBy("node", "degree", "community", "volume", "alone")
        .agg(*_community_weight_aggs())
        .groupBy("node", "degree")
        .agg(*_best_move_aggs(graph.total)),
        F.sum("modularity").alias("modularity"),
        F.sum("gain").alias("possible_gain"),
        F.max(F.struct("gain", "may_move", "node"))["node"].alias("best_mover"),
    )
    return _CommunityAssignment(best_moves, **metrics)


@cache
def _neighbour_columns() -> tuple[Column, ...]:
    """Return the neighbour lookup columns: node, community, its volume and a singleton flag."""
    community_window = Window.partitionBy("community")
    return (
        F.col("node").alias("other"),
        F.col("community"),
        F.sum("degree").over(community_window).alias("volume"),
        (F.count("*").over(community_window) == 1).alias("alone"),
    )


@cache
def _community_weight_aggs() -> tuple[Column, ...]:
    """Return node-to-community weight aggregates. `inside` is null outside the node's community."""
    is_self_loop = F.col("node") == F.col("other")
    return (
        F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))).alias("tied"),
        F.sum(F.when(is_self_loop, F.col("weight"))).alias("inside"),
    )


@cache
def _best_move_aggs(total: int) -> tuple[Column, ...]:
    """Return aggregates that select a node's best move among its adjacent communities.

    A community's score is the node's edge weight to it minus the weight expected by chance.
    """
    is_current = F.col("inside").isNotNull()
    degree = F.col("degree")
    share = degree / total
    score = F.col("tied") - share * (
        F.col("volume") - F.when(is_current, degree).otherwise(0)
    )
    candidate = F.struct(
        score.alias("fit"), F.struct("volume", "community").alias("place"), "alone"
    )
    current = F.max(F.when(is_current, candidate))
    best = F.max(candidate)

    gain = F.when(
        best.fit - current.fit > _EPSILON * degree, 2 * (best.fit - current.fit)
    ).otherwise(0.0)
    # Two singletons that pick each other would just swap, so only the one with the lower
    # (volume, community) moves.
    is_deferred = current.alone & best.alone & (current.place > best.place)
    return (
        current.place.community.alias("community"),
        best.place.community.alias("target"),
        gain.alias("gain"),
        ((gain > 0) & ~is_deferred).alias("may_move"),
        (current.fit + F.max("inside") - share * degree).alias("modularity"),
    )
