"""Weighted PageRank of the zones."""

from functools import cache
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.measures import trip_count_agg
from farelake.schema import DESTINATION, ORIGIN, ROUTE, TRIPS
from farelake.sources.scratch import checkpoint, checkpoint_with_metrics

# One score delta column for each power iteration between checkpoints.
_DELTA_COLUMNS = [f"change_{step}" for step in range(6)]
_DELTA_PAIRS = list(combinations_with_replacement(range(len(_DELTA_COLUMNS)), 2))
_MIN_TOLERANCE = 1e-12


def flow_rank(
    silver: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its trip-weighted PageRank.

    With probability `damping` the random walk follows an outgoing trip. Otherwise, and always from
    a dangling node, it teleports to a random zone. The total (L1) error of the ranks is below
    `tolerance`.

    Teleportation is uniform in both cases, so the ranks are proportional to the solution of
    `score = 1 + damping * inflow(score)`. Plain power iteration needs well over a hundred steps
    when the graph has a closed component, such as an island. Applying reduced rank extrapolation
    after each batch of iterations brings that down to a few dozen.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"doubles cannot confirm a tolerance below {_MIN_TOLERANCE}")
    transitions = checkpoint(_build_transitions(silver, damping))
    zones = transitions.where("own").select("zone_id", "trips_out", "trips_in")

    latest_score = F.col("score") + sum(map(F.col, _DELTA_COLUMNS))
    metric_aggs = [
        F.sum(latest_score).alias("mass"),
        F.sum(F.abs(_DELTA_COLUMNS[-1])).alias("last_change"),
        *(
            F.expr(f"sum({_DELTA_COLUMNS[i]} * {_DELTA_COLUMNS[j]}) AS `{i},{j}`")
            for i, j in _DELTA_PAIRS
        ),
    ]
    scores = zones.select("zone_id", F.lit(1 / (1 - damping)).alias("score"))
    previous_error = float("inf")
    use_extrapolation = True
    while True:
        state, metrics = checkpoint_with_metrics(
            _run_power_iterations(transitions, scores), *metric_aggs
        )
        error = 2 * (metrics["last_change"] or 0) * damping / (1 - damping)
        if error <= tolerance * (metrics["mass"] or 0):
            ranks = state.select(
                "zone_id", (latest_score / metrics["mass"]).alias("flow_rank")
            )
            return zones.join(ranks, "zone_id")
        # Power iteration guarantees this convergence rate; fall back to it for good if we miss it.
        use_extrapolation &= error <= previous_error * damping ** len(_DELTA_COLUMNS)
        previous_error = error
        score = _extrapolate_score(metrics) if use_extrapolation else latest_score
        scores = state.select("zone_id", score.alias("score"))


def _build_transitions(silver: DataFrame, damping: float) -> DataFrame:
    """Build route transition probabilities, plus an `own` self-loop to carry each zone's state."""
    zero = F.lit(0).cast("long")
    true = F.lit(True)
    false = F.lit(False)
    edges = F.stack(
        F.lit(3),
        *(ORIGIN, DESTINATION, false, TRIPS, zero),
        *(ORIGIN, ORIGIN, true, zero, zero),
        *(DESTINATION, DESTINATION, true, zero, TRIPS),
    )
    route_counts = silver.groupBy(*ROUTE).agg(trip_count_agg())
    return (
        route_counts.select(edges.alias("zone_id", "target", "own", "out", "in"))
        .repartition("zone_id")
        .groupBy("zone_id", "target", "own")
        .agg(F.sum("out").alias("out"), F.sum("in").alias("trips_in"))
        .withColumn("trips_out", F.sum("out").over(Window.partitionBy("zone_id")))
        .withColumn(
            "chance", damping * F.col("out") / F.greatest("trips_out", F.lit(1))
        )
    )


def _run_power_iterations(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Run a batch of iterations and return each zone's initial score and per-iteration deltas.

    Transitions are partitioned by zone once for all iterations. The state stays co-partitioned
    with them, so each iteration costs one shuffle of partial sums and no broadcast.
    """
    state = scores
    for step in range(len(_DELTA_COLUMNS)):
        state = (
            transitions.join(state.hint("shuffle_hash"), "zone_id")
            .groupBy(F.col("target").alias("zone_id"))
            .agg(*_iteration_aggs(step))
        )
    return state


@cache
def _iteration_aggs(step: int) -> tuple[Column, ...]:
    """Build aggregates over a zone's incoming edges: its existing state and this step's delta."""
    state_columns = ["score", *_DELTA_COLUMNS[:step]]
    state_aggs = {
        name: F.max(F.when(F.col("own"), F.col(name))) for name in state_columns
    }
    inflow = F.sum(F.col("chance") * F.col(state_columns[-1]))
    delta = inflow if step else 1 + inflow - state_aggs["score"]
    return *(agg.alias(name) for name, agg in state_aggs.items()), delta.alias(
        _DELTA_COLUMNS[step]
    )


def _extrapolate_score(metrics: dict[str, float]) -> Column:
    """Return the weighted mean of the score iterates that minimizes the estimated residual."""
    gram_matrix = np.zeros((len(_DELTA_COLUMNS), len(_DELTA_COLUMNS)))
    for i, j in _DELTA_PAIRS:
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[f"{i},{j}"]
    norms = np.sqrt(gram_matrix.diagonal())
    # Successive deltas are nearly collinear; a small ridge term keeps the system nonsingular.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    # Each delta contributes to the score of its own iteration and of every later one.
    delta_weights = np.cumsum(weights[::-1])[::-1].tolist()
    return F.col("score") + sum(
        F.col(name) * weight for name, weight in zip(_DELTA_COLUMNS, delta_weights)
    )
