"""Approximate analytics with known error, computed from compact sketches and samples of trips."""
