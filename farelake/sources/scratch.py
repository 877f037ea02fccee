"""Scratch and checkpoint storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="farelake-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return f"file:{Path(_get_local_temp_dir().name).as_posix()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` in the checkpoint directory and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute the named aggregates in `metrics` in the same pass."""
    observation = Observation()
    return checkpoint(df.observe(observation, *metrics)), observation.get


def checkpoint_for_iteration(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame that will be read repeatedly, and return it with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, F.count("*").alias("n_rows"))
    return checkpointed_df, metrics["n_rows"]
