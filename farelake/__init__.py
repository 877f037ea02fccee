"""Spark data lake for taxi trips: bronze, silver and gold layers, plus downstream analytics."""

__version__ = "0.1.0"
