"""Models trained on silver trips.

Training scans the trips once and aggregates them into weighted bins, whose number does not grow
with the trip count. Iterative algorithms run on these bins.
"""
