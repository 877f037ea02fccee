"""Brute-force, single-machine reference implementations and metrics for the iterative jobs."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def build_trip_matrix(routes):
    """Return the sorted zones and the origin-destination matrix of trip counts."""
    zones = sorted(
        {zone for origin, destination, _ in routes for zone in (origin, destination)}
    )
    zone_index = {zone: position for position, zone in enumerate(zones)}
    trips = np.zeros((len(zones), len(zones)))
    for origin, destination, count in routes:
        trips[zone_index[origin], zone_index[destination]] += count
    return zones, trips


def solve_pagerank(trips, damping=0.85):
    """Compute PageRank by solving the linear system directly."""
    n = len(trips)
    out_weights = trips.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, trips / np.maximum(out_weights, 1), 1 / max(n, 1)
    )
    return np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / max(n, 1))
    )


def compute_shortest_paths(edges):
    """Run Floyd-Warshall on travel time, breaking ties by hop count.

    Return rows of (origin, destination, seconds, hops, direct seconds or None).
    """
    zones, direct_seconds = build_trip_matrix(edges)
    seconds = np.where(direct_seconds > 0, direct_seconds, np.inf)
    hops = np.ones_like(seconds)
    for via in range(len(zones)):
        via_seconds, via_hops = (
            matrix[:, [via]] + matrix[[via], :] for matrix in (seconds, hops)
        )
        is_shorter = (via_seconds < seconds) | (
            (via_seconds == seconds) & (via_hops < hops)
        )
        seconds, hops = np.where(is_shorter, via_seconds, seconds), np.where(
            is_shorter, via_hops, hops
        )
    return [
        (
            zones[i],
            zones[j],
            int(seconds[i, j]),
            int(hops[i, j]),
            int(direct_seconds[i, j]) or None,
        )
        for i, j in np.argwhere(np.isfinite(seconds))
        if i != j
    ]


def build_modularity_matrix(trips):
    """Return each zone pair's contribution to modularity if the zones share a community."""
    weights = (trips + trips.T) / max(2 * trips.sum(), 1)
    return weights - np.outer(weights.sum(axis=1), weights.sum(axis=1))


def compute_greedy_modularity(trips):
    """Return the modularity reached by greedily merging the community pair with the largest gain."""
    # Scale to integers so that floating-point error cannot break ties.
    scale = max(2 * trips.sum(), 1) ** 2
    terms = np.rint(build_modularity_matrix(trips) * scale)
    while len(terms) > 1:
        gains = np.triu(terms, 1)
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            break
        terms[target] += terms[source]
        terms[:, target] += terms[:, source]
        terms = np.delete(np.delete(terms, source, axis=0), source, axis=1)
    return np.trace(terms) / scale


def compute_sigma_clipped_stats(values, sigmas=4):
    """Apply iterative sigma clipping using exact fractions.

    Return the input count, the inliers' count, min, max and mean, and the number of passes.
    """
    inliers = Counter(map(Fraction, values))
    n_passes = 0
    while True:
        mean = sum(value * n for value, n in inliers.items()) / inliers.total()
        variance = (
            sum((value - mean) ** 2 * n for value, n in inliers.items())
            / inliers.total()
        )
        outliers = [
            value for value in inliers if (value - mean) ** 2 > sigmas**2 * variance
        ]
        if not outliers:
            return (
                len(values),
                inliers.total(),
                *map(float, (min(inliers), max(inliers), mean)),
                n_passes,
            )
        for value in outliers:
            del inliers[value]
        n_passes += 1


def group_values_by_key(rows):
    """Group the last value of each row, using the preceding values as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def compute_roc_auc(labels, scores):
    """Return the probability that a positive scores above a negative, counting ties as half."""
    labels, scores = np.asarray(labels, bool), np.asarray(scores, float)
    negative_scores = np.sort(scores[~labels])
    n_below, n_at_or_below = (
        negative_scores.searchsorted(scores[labels], side) for side in ("left", "right")
    )
    return (n_below + n_at_or_below).mean() / 2 / len(negative_scores)
