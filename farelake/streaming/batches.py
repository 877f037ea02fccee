"""Streaming reads from a landing directory, with exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.schema import TRIP_SCHEMA
from farelake.sources.location import Location
from farelake.sources.splits import read_in_small_splits
from farelake.sources.store import TransactionalStore

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 1024**3

_STREAM_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark may replay the last one with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def spark(self) -> SparkSession:
        """The session in which the batch runs."""
        return self.rows.sparkSession

    @property
    def receipt(self) -> dict[str, int]:
        """Metadata to commit with the batch's output so that replays can be detected."""
        return {f"stream {self.stream_id}": self.number}

    def is_new_to(self, store: TransactionalStore) -> bool:
        """Recover any interrupted commit, then return whether `store` still needs this batch."""
        store.recover()
        return store.notes().get(f"stream {self.stream_id}", -1) < self.number


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = TRIP_SCHEMA,
    max_files: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `path`, oldest first.

    A batch is split into tasks before it reaches the sink, so the split size is limited here.
    The stream has no `_metadata` column; use `input_file_name` to get a row's source file.
    """
    landing = Location.of(spark, path)
    if landing.exists() and not landing.is_folder():
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent_dir, file_name = str(landing).rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    if max_files:
        rate_limit = {"maxFilesPerTrigger": max_files}
    else:
        rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    return read_in_small_splits(
        spark,
        lambda session: session.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(path),
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` per micro-batch, resuming from `checkpoint` if it exists.

    If `every` is a trigger interval such as `"5 minutes"`, the query runs until stopped. Otherwise
    it processes all available files and terminates, which suits scheduled jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _STREAM_ID_PROPERTY
        )
        handler(MicroBatch(batch_df, stream_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()
