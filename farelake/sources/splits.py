"""File scans with small input splits, for stages that hold all of a task's rows in memory."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Trips take ten to twenty times their Parquet size in a hash table or a sort.
SMALL_SPLIT_BYTES = 32 * 1024 * 1024

SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


def small_split_bytes(spark: SparkSession) -> int:
    """Return the session's split size, capped at `SMALL_SPLIT_BYTES`."""
    return min(_parse_bytes(spark.conf.get(SPLIT_SIZE_CONF)), SMALL_SPLIT_BYTES)


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of `spark` that limits input splits to `SMALL_SPLIT_BYTES` or one row group.

    Splits are planned at execution time from the config of the session that created the scan. A
    separate session lets the result stay lazy without affecting the caller's other scans.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Keys without the `spark.` prefix are file system options.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.conf.set(SPLIT_SIZE_CONF, small_split_bytes(spark))
    return scan_session


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `read` with a `with_small_splits` session and bind the table or stream to `spark`."""
    df = read(with_small_splits(spark))
    if df.isStreaming:
        return _rebind_to_session(df, spark)
    # A union inherits the session of its left operand.
    return spark.read.schema(df.schema).parquet().limit(0).union(df)


def _rebind_to_session(stream: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind `stream` through a global temp view so its query is managed by `spark.streams`."""
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
