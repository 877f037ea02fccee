"""Dashboard metrics and key findings derived from the gold tables."""
