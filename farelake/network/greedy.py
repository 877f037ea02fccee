"""Greedy modularity maximization (Clauset, Newman and Moore, 2004), a baseline for other methods."""

import heapq
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame


def detect_greedy_communities(edges: DataFrame) -> DataFrame:
    """Assign each `zone_id` a `greedy` community from symmetric `(node, other, weight)` edges.

    Starting from singletons, merge the two communities with the largest modularity gain until no
    gain is positive, breaking ties by smallest id. Merges are sequential, so they run in a single
    task. Its input is one row per pair of connected zones, regardless of the number of trips.
    """

    def merge_communities(edge_table: pa.Table) -> pa.Table:
        adjacency = defaultdict(Counter)
        degrees = Counter()
        for node, neighbor, weight in zip(
            *(column.to_pylist() for column in edge_table.columns)
        ):
            degrees[node] += weight
            if node != neighbor:
                adjacency[node][neighbor] = weight
        members = {node: [node] for node in degrees}
        total_degree = degrees.total()

        def score_merge(left: int, right: int) -> tuple[int, int, int]:
            loss = (
                degrees[left] * degrees[right] - total_degree * adjacency[left][right]
            )
            return loss, min(left, right), max(left, right)

        merge_heap = sorted(
            {
                score_merge(node, neighbor)
                for node in adjacency
                for neighbor in adjacency[node]
            }
        )
        while merge_heap and merge_heap[0][0] < 0:
            _, target, source = best = heapq.heappop(merge_heap)
            if (
                target not in members
                or source not in members
                or best != score_merge(target, source)
            ):
                continue
            members[target] += members.pop(source)
            degrees[target] += degrees.pop(source)
            for neighbor, weight in adjacency.pop(source).items():
                del adjacency[neighbor][source]
                if neighbor != target:
                    adjacency[target][neighbor] = adjacency[neighbor][target] = (
                        adjacency[target][neighbor] + weight
                    )
            for neighbor in adjacency[target]:
                heapq.heappush(merge_heap, score_merge(target, neighbor))
        assignments = {
            zone: community for community, zones in members.items() for zone in zones
        }
        return pa.table(
            {"zone_id": list(assignments), "greedy": list(assignments.values())}
        )

    single_group = edges.select("node", "other", "weight").groupBy()
    return single_group.applyInArrow(merge_communities, "zone_id long, greedy long")
