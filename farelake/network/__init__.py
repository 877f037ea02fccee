"""Graph algorithms with zones as nodes and trips as weighted edges.

Trips are scanned once to build the edges. The algorithms then iterate with joins and aggregations,
checkpointing as they go, so losing an executor recomputes one iteration but never the scan.
"""
