"""Streaming demand metrics per zone, over one-hour sliding windows and pickup sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.operators import measures
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from farelake.schema import FARE, ORIGIN, PICKUP, REVENUE, TRIPS
from farelake.sources.partitioned import (
    PARTITION_DATE,
    DailyTable,
    date_partition_value,
)
from farelake.sources.scratch import checkpoint_with_metrics
from farelake.streaming.batches import MicroBatch, for_each_batch
from farelake.streaming.totals import add_to_totals

WINDOW_DURATION = "60 minutes"
SLIDE_DURATION = "15 minutes"
MAX_SESSION_GAP = timedelta(minutes=15)

_WINDOW_KEY = (ORIGIN, "window_start", "window_end")


def sliding_window_totals(silver_df: DataFrame) -> DataFrame:
    """Compute totals per zone and sliding window, with the start date as the partition value.

    Trips are pre-aggregated per slide interval, so only those totals expand to overlapping windows.
    """
    slides_df = measures.aggregate_totals(
        silver_df, [ORIGIN, F.window(PICKUP, SLIDE_DURATION).start.alias("step")]
    )
    windows_df = measures.merge_totals(
        slides_df, [ORIGIN, F.window("step", WINDOW_DURATION, SLIDE_DURATION)]
    )
    start = F.col("window.start")
    end = F.col("window.end")
    window_columns = {
        "window_start": start,
        "window_end": end,
        PARTITION_DATE: date_partition_value(start),
    }
    return windows_df.withColumns(window_columns).drop("window")


def track_windows(
    raw: DataFrame,
    table_path: str,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain a table of pickups and revenue per zone and sliding window."""

    def upsert_batch(batch: MicroBatch) -> None:
        add_to_totals(batch, table_path, sliding_window_totals(batch.rows), _WINDOW_KEY)

    return for_each_batch(
        clean(raw, rules).select(ORIGIN, PICKUP, FARE), upsert_batch, checkpoint, every
    )


def read_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the sliding window totals maintained by `track_windows`."""
    return DailyTable(spark, table_path).read().select(*_WINDOW_KEY, TRIPS, REVENUE)


def _session_bounds_aggs(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.min(start_col).alias("first_pickup"), F.max(end_col).alias("last_pickup")


def build_partial_sessions(
    silver_df: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each zone's pickups into tumbling windows of length `max_gap`.

    All pickups in such a window belong to the same session. The number of rows `merge_sessions`
    sorts per zone is then bounded by the time range, regardless of trip volume.
    """
    time_bucket = F.window(
        PICKUP, f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    totals = measures.total_aggs([REVENUE])
    return (
        silver_df.groupBy(ORIGIN, time_bucket)
        .agg(*_session_bounds_aggs(PICKUP, PICKUP), *totals)
        .drop("window")
    )


def merge_sessions(
    sessions_df: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Merge each zone's partial or full sessions that overlap or are at most `max_gap` apart."""
    zone_window = Window.partitionBy(ORIGIN).orderBy("first_pickup")
    max_prev_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_gap", F.col("first_pickup") > max_prev_end + F.lit(max_gap)
        )
        .withColumn("spell", F.count_if("after_gap").over(zone_window))
        .groupBy(ORIGIN, "spell")
        .agg(
            *_session_bounds_aggs("first_pickup", "last_pickup"),
            *measures.merge_total_aggs([REVENUE]),
        )
        .drop("spell")
    )


def _union_with_affected_sessions(
    partial_df: DataFrame, table: DailyTable, max_gap: timedelta
) -> tuple[DataFrame, list[str]]:
    """Return `partial_df` unioned with the sessions in affected partitions, plus their dates."""
    partial_df, metrics = checkpoint_with_metrics(
        partial_df,
        F.collect_set(date_partition_value("last_pickup")).alias("days"),
        F.min(date_partition_value(F.col("first_pickup") - F.lit(max_gap))).alias(
            "earliest"
        ),
    )
    ranges_df = partial_df.groupBy(
        F.col(ORIGIN).alias("zone"), F.to_date("last_pickup")
    ).agg(
        (F.min("first_pickup") - F.lit(max_gap)).alias("since"),
        (F.max("last_pickup") + F.lit(max_gap)).alias("until"),
    )
    overlaps = (F.col("last_pickup") >= F.col("since")) & (
        F.col("first_pickup") <= F.col("until")
    )
    candidates_df = table.read(
        day
        for day in table.partitions()
        if metrics["days"] and day >= metrics["earliest"]
    )
    affected_df = candidates_df.join(
        ranges_df, (F.col(ORIGIN) == F.col("zone")) & overlaps, "left_semi"
    )
    affected_dates = sorted(
        {*metrics["days"], *affected_df.agg(F.collect_set(PARTITION_DATE)).first()[0]}
    )
    return (
        partial_df.union(table.read(affected_dates).select(*partial_df.columns)),
        affected_dates,
    )


def track_spells(
    raw: DataFrame,
    table_path: str,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
    max_gap: timedelta = MAX_SESSION_GAP,
) -> StreamingQuery:
    """Incrementally maintain a table of pickup sessions per zone.

    A late trip may extend an existing session or merge two. Sessions are partitioned by last pickup
    date, and a batch rewrites only its own dates and those of the sessions it affects.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        table = DailyTable(batch.spark, table_path)
        if not batch.is_new_to(table):
            return
        partial_df = build_partial_sessions(batch.rows, max_gap)
        affected_dates = []
        if table.partitions():
            partial_df, affected_dates = _union_with_affected_sessions(
                partial_df, table, max_gap
            )
        sessions_df = merge_sessions(partial_df, max_gap)
        output_df = sessions_df.select(
            "*", measures.measure(REVENUE), date_partition_value("last_pickup")
        )
        table.replace_partitions(output_df, affected_dates, batch.receipt)

    return for_each_batch(
        clean(raw, rules).select(ORIGIN, PICKUP, FARE), upsert_batch, checkpoint, every
    )


def read_spells(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the pickup sessions maintained by `track_spells`."""
    sessions_df = DailyTable(spark, table_path).read()
    return sessions_df.select(ORIGIN, "first_pickup", "last_pickup", TRIPS, REVENUE)
