"""Predefined queries that run the streaming jobs.

Each query streams all available files of a table in `data_dir` into new tables in the session's
shared scratch directory, then returns the job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.metric_tables import union_gold_tables
from farelake.plans.gold import load_gold
from farelake.schema import FEED_SCHEMA
from farelake.sources.monthly import MonthlyTable
from farelake.sources.raw import InputPaths
from farelake.sources.scratch import scratch_path
from farelake.streaming import demand, feed, layers
from farelake.streaming.batches import read_landing_stream


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_stream(spark, InputPaths(data_dir).raw)


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_stream(spark, InputPaths(data_dir).feed, FEED_SCHEMA)


def _create_temp_paths(spark: SparkSession, *names: str) -> list[str]:
    root = scratch_path(spark, "stream")
    return [f"{root}/{name}" for name in names]


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw stream and return the bronze table."""
    bronze_path, checkpoint_path = _create_temp_paths(spark, "bronze", "checkpoint")
    layers.stream_to_bronze(
        _raw_stream(spark, data_dir), bronze_path, checkpoint_path
    ).awaitTermination()
    return MonthlyTable(spark, bronze_path).read()


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw stream, quarantine rejected rows, and return the silver table."""
    silver_path, quarantine_path, checkpoint_path = _create_temp_paths(
        spark, "silver", "quarantine", "checkpoint"
    )
    raw_df = _raw_stream(spark, data_dir)
    layers.stream_to_silver(
        raw_df, silver_path, quarantine_path, checkpoint_path
    ).awaitTermination()
    return MonthlyTable(spark, silver_path).read()


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the five gold tables from the raw stream and return their union."""
    gold_path, checkpoint_path = _create_temp_paths(spark, "gold", "checkpoint")
    layers.stream_to_gold(
        _raw_stream(spark, data_dir), gold_path, checkpoint_path
    ).awaitTermination()
    return union_gold_tables(load_gold(spark, gold_path))


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and revenue per zone in one-hour windows that slide every 15 minutes."""
    windows_path, checkpoint_path = _create_temp_paths(spark, "windows", "checkpoint")
    demand.track_windows(
        _raw_stream(spark, data_dir), windows_path, checkpoint_path
    ).awaitTermination()
    return demand.read_windows(spark, windows_path)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of continuous pickup activity per zone."""
    sessions_path, checkpoint_path = _create_temp_paths(spark, "spells", "checkpoint")
    demand.track_spells(
        _raw_stream(spark, data_dir), sessions_path, checkpoint_path
    ).awaitTermination()
    return demand.read_spells(spark, sessions_path)


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed records, excluding those already published."""
    records_path, checkpoint_path = _create_temp_paths(spark, "records", "checkpoint")
    feed_df = _feed_stream(spark, data_dir)
    feed.stream_deduplicated_records(
        feed_df, InputPaths(data_dir).raw, records_path, checkpoint_path
    ).awaitTermination()
    return feed.read_deduplicated_records(spark, records_path)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of the feed's valid trips, split into on-time and late arrivals."""
    totals_path, late_path, checkpoint_path = _create_temp_paths(
        spark, "totals", "late", "checkpoint"
    )
    feed.track_lateness(
        _feed_stream(spark, data_dir), totals_path, late_path, checkpoint_path
    ).awaitTermination()
    return feed.read_lateness(spark, totals_path)
