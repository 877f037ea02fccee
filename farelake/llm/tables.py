"""Intermediate tables in shared storage, and keys for joining results back to their input rows."""

import math
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from farelake.sources.location import Location
from farelake.sources.scratch import scratch_path, get_checkpoint_dir

Materializer = Callable[[DataFrame], DataFrame]

KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id long, key_hash long"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PREVIOUS_CONF_VALUES: dict[SparkSession, list[str]] = defaultdict(list)
_LOCK = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(id_column: str = "doc_id", content_column: str = "text") -> list[Column]:
    """Build the non-null `KEY_COLUMNS`. A content hash distinguishes null or duplicate ids."""
    row_id = F.col(id_column).cast("long")
    return [
        F.coalesce(row_id, F.lit(-1)).alias("key_id"),
        F.xxhash64(row_id, F.col(content_column).cast("string")).alias("key_hash"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `KEY_COLUMNS`, `doc_id` and `text`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        *row_key(), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `KEY_COLUMNS` and nest all input columns in a `row` struct to avoid name clashes."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count needed to respect `max_per_task`, at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def hash_bucket(n_buckets: int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic bucket id in [0, `n_buckets`)."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def group_round_robin(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group `df` by an id below `n_groups`, partitioning groups round-robin instead of by hash."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with_group_id = df.withColumn(column, F.col(column).cast("int"))
    return with_group_id.repartitionById(n_partitions, column).groupBy(column)


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `columns`, independently of partitioning."""
    # Pre-filter to keep the final top-k small, regardless of the number of partitions.
    candidates = df.where(uniform(*columns) * df.count() < 2 * max_rows + 100)
    return candidates.orderBy(uniform(*columns)).limit(max_rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable post-query shuffle file cleanup. The last thread to exit restores the setting."""
    with _LOCK:
        _PREVIOUS_CONF_VALUES[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _PREVIOUS_CONF_VALUES[spark].pop())


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # The upstream shuffle files are no longer needed once the table is written.
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` to shared storage so that it survives executor loss."""
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `store` whose tables are deleted when the context exits."""
    work_dir = Location.of(spark, get_checkpoint_dir(spark)).new_folder(
        f"work-{uuid.uuid4().hex}"
    )
    try:
        yield lambda df: _write_and_reload(df, str(work_dir / uuid.uuid4().hex))
    finally:
        work_dir.delete()
