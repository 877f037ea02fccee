"""Exact analytics on silver trips.

Each analysis starts with an aggregation that combines rows map-side, before the shuffle. Joins and
windows run on the aggregated rows, whose count scales with zones and time range, not trip volume.
"""
