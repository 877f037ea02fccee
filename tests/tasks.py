"""Helpers for testing scan partitioning with tiny files."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources import splits


def make_single_task_session(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """Create a session that reads a few tiny files in one task, or one per task with small splits."""
    monkeypatch.setattr(splits, "SMALL_SPLIT_BYTES", 2**20)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def count_nonempty_partitions(df: DataFrame) -> int:
    """Return the number of partitions of `df` that contain at least one row."""
    return df.select(F.spark_partition_id()).distinct().count()
