"""Spark session tuned for these jobs. Every job also works with a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Each task sees only a few pickup months, so it can keep one writer open per month
    # instead of sorting all its rows by month before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Sketches are built per date. Avoid the sort-based fallback for up to this many keys per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Iterative jobs checkpoint on every iteration and need only the latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Write the ingestion timestamp as Parquet's standard type instead of the deprecated INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "farelake", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to `spark-submit`."""
    conf = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
