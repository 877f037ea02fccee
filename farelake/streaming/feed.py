"""Streaming jobs for the nightly feed: deduplication and handling of late-arriving trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.operators import measures
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from farelake.operators.measures import coalesce_zero
from farelake.schema import DATE, DELIVERED_AT, MONTH, PICKUP, REVENUE, TRIPS, quoted
from farelake.sources.drift import conform_to_schema
from farelake.sources.monthly import MonthlyTable
from farelake.sources.partitioned import (
    PARTITION_DATE,
    STORED_FILE,
    DailyTable,
    date_partition_value,
)
from farelake.sources.raw import fingerprint, read_trips
from farelake.sources.scratch import checkpoint_with_metrics
from farelake.sources.splits import with_small_splits
from farelake.streaming.batches import MicroBatch, for_each_batch
from farelake.streaming.totals import add_to_totals

ALLOWED_DELAY = timedelta(hours=72)


def stream_deduplicated_records(
    feed_df: DataFrame,
    published_path: str,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write deduplicated feed records, excluding those already in the published trips.

    Records are duplicates if all columns except `delivered_at` match. The output table serves as
    the deduplication state, so duplicates are detected after any delay. The earliest delivery is
    kept even if its file is read later, so file order and batch boundaries do not matter.

    The published trips are copied to a date-partitioned table under the checkpoint, which is
    rebuilt at startup if they have changed. A batch then reads only its own dates from both tables.
    """
    record_schema = feed_df.drop(DELIVERED_AT).schema
    snapshot_path = f"{checkpoint}/published"
    ensure_partitioned_by_date(
        published_path, record_schema, DailyTable(feed_df.sparkSession, snapshot_path)
    )

    def upsert_batch(batch: MicroBatch) -> None:
        table = DailyTable(batch.spark, table_path)
        if not batch.is_new_to(table):
            return
        # Use small splits because deduplication sorts all the records a task reads.
        scan_session = with_small_splits(batch.spark)
        published = DailyTable(scan_session, snapshot_path)
        existing = DailyTable(scan_session, table_path)
        updates_df = first_deliveries(batch.rows, published, existing)
        updates_df, metrics = checkpoint_with_metrics(
            updates_df, F.collect_set(STORED_FILE).alias("files")
        )
        output_df = updates_df.drop(STORED_FILE)
        stale_files = list(metrics["files"])
        if stale_files:
            combined_df = output_df.unionByName(table.read_files(stale_files))
            grouped = combined_df.groupBy(
                *map(quoted, record_schema.names), PARTITION_DATE
            )
            output_df = grouped.agg(F.min(DELIVERED_AT).alias(DELIVERED_AT))
        table.replace_files(output_df, stale_files, batch.receipt)

    return for_each_batch(feed_df, upsert_batch, checkpoint, every)


def read_deduplicated_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by `stream_deduplicated_records`."""
    return DailyTable(spark, table_path).read().drop(PARTITION_DATE)


def ensure_partitioned_by_date(
    trips_path: str, schema: StructType, table: DailyTable
) -> None:
    """Rebuild `table` from the trips at `trips_path`, conformed to `schema`, if missing or stale."""
    source_signature = {
        "files": fingerprint(table.spark, [trips_path]),
        "columns": schema.simpleString(),
    }
    table.recover()
    if table.notes().get("source") != source_signature:
        trips_df = conform_to_schema(read_trips(table.spark, trips_path), schema)
        table.replace(
            trips_df.select("*", date_partition_value(PICKUP)),
            {"source": source_signature},
        )


def first_deliveries(
    delivered: DataFrame, published: DailyTable, passed: DailyTable
) -> DataFrame:
    """Return the distinct unpublished records in `delivered` to upsert into the table `passed`.

    A record qualifies if it is missing from `passed` or stored there with a later delivery time.
    Each has its earliest delivery time and the `stored_file` of the row it supersedes, if any. One
    aggregation over all inputs compares whole records, regardless of the number of duplicates.
    """
    dedup_keys = list(map(quoted, delivered.drop(DELIVERED_AT).columns))
    batch_dates = [
        day
        for (day,) in delivered.select(date_partition_value(PICKUP))
        .distinct()
        .collect()
    ]
    null_columns = {"passed_at": F.lit(None), STORED_FILE: F.lit(None).cast("string")}
    published_df = published.read(batch_dates).withColumn("published", F.lit(True))
    combined_df = delivered.withColumns(null_columns).unionByName(
        published_df, allowMissingColumns=True
    )
    if passed.partitions():
        existing_df = passed.read_with_files(batch_dates).withColumnRenamed(
            DELIVERED_AT, "passed_at"
        )
        combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
    min_aggs = (
        F.min(name).alias(name) for name in (DELIVERED_AT, "published", *null_columns)
    )
    is_earliest = F.coalesce(
        F.col(DELIVERED_AT) < F.col("passed_at"), F.isnull(STORED_FILE)
    )
    earliest_df = (
        combined_df.groupBy(*dedup_keys)
        .agg(*min_aggs)
        .where(F.isnull("published") & is_earliest)
    )
    return earliest_df.select(
        *dedup_keys, DELIVERED_AT, date_partition_value(PICKUP), STORED_FILE
    )


def track_lateness(
    feed_df: DataFrame,
    totals_path: str,
    late_path: str,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamingQuery:
    """Maintain daily totals of on-time and late valid trips, and append late ones to a side table.

    Lateness is determined by comparing each record's delivery time with its pickup time, so the
    result does not depend on when or in which order the files are processed.
    """
    is_late = F.col(DELIVERED_AT) > F.col(PICKUP) + F.lit(allowed_delay)

    def process_batch(batch: MicroBatch) -> None:
        late_table = MonthlyTable(batch.spark, late_path)
        if batch.is_new_to(late_table):
            late_table.append(
                batch.rows.where(is_late).hint("rebalance", MONTH), batch.receipt
            )
        group_keys = [
            date_partition_value(PICKUP),
            F.to_date(PICKUP).alias(DATE),
            is_late.alias("is_late"),
        ]
        add_to_totals(
            batch,
            totals_path,
            measures.aggregate_totals(batch.rows, group_keys),
            [DATE, "is_late"],
        )

    return for_each_batch(clean(feed_df, rules), process_batch, checkpoint, every)


def read_lateness(spark: SparkSession, totals_path: str) -> DataFrame:
    """Read the totals maintained by `track_lateness`, pivoted into on-time and late columns."""

    def build_pivot_aggs(prefix: str, condition: Column) -> list[Column]:
        return [
            coalesce_zero(F.max(F.when(condition, F.col(source_col)))).alias(
                f"{prefix}_{metric}"
            )
            for metric, source_col in (("trips", TRIPS), ("revenue", REVENUE))
        ]

    by_date = DailyTable(spark, totals_path).read().groupBy(DATE)
    return by_date.agg(
        *build_pivot_aggs("on_time", ~F.col("is_late")),
        *build_pivot_aggs("late", F.col("is_late")),
    )
