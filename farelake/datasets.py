"""Shared datasets for the predefined queries, loaded from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.cleaning import clean
from farelake.period import Period
from farelake.plans.bronze import build_bronze
from farelake.plans.gold import add_trips, build_gold, load_gold
from farelake.plans.lake import Lake
from farelake.plans.silver import build_silver
from farelake.sources.named import NamedTables
from farelake.sources.raw import InputPaths, read_trips
from farelake.sources.scratch import scratch_path

# Pickup date range covered by the reissued table.
REISSUED_PERIOD = Period(date(2024, 2, 12), date(2024, 2, 14))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip records without cleaning them."""
    return read_trips(spark, InputPaths(data_dir).raw)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips equivalent to the silver layer, without materializing it."""
    return clean(raw_trips(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return spark.read.parquet(InputPaths(data_dir).zones)


def build_lake_to_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with bronze and silver layers from the raw trips."""
    lake = Lake.scratch(spark)
    build_bronze(spark, InputPaths(data_dir).raw, lake.bronze)
    build_silver(spark, lake.bronze, lake.silver)
    return lake


def build_lake_to_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with all three layers from the raw trips."""
    lake = build_lake_to_silver(spark, data_dir)
    build_gold(spark, lake.silver, lake.gold)
    return lake


def materialize_gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the five gold tables and return them by name, without writing bronze or silver."""
    store = NamedTables(spark, scratch_path(spark, "gold"))
    add_trips(store, silver_trips(spark, data_dir))
    return load_gold(spark, store.path)
