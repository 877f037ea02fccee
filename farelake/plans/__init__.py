"""Batch jobs that build and maintain the lake layers. Each job logs and returns a report."""
