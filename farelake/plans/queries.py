"""Predefined queries that wrap the batch jobs.

Each query runs a job on the tables in `data_dir`, writes to a new lake in the session's shared
scratch directory, and returns the stored output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.datasets import (
    REISSUED_PERIOD,
    build_lake_to_gold,
    build_lake_to_silver,
    raw_trips,
    silver_trips,
    materialize_gold_tables,
    zones,
)
from farelake.operators import metric_tables
from farelake.operators.cleaning import DEFAULT_RULES, clean
from farelake.operators.enrichment import with_lineage
from farelake.operators.metric_tables import MetricTable
from farelake.period import Period
from farelake.plans import audit, gate, gold, repair, reprocess, star
from farelake.plans.bronze import build_bronze
from farelake.plans.corrections import apply_corrections
from farelake.plans.lake import Lake, run
from farelake.plans.silver import build_quarantine
from farelake.schema import (
    DATE,
    DELIVERED_AT,
    DISTANCE,
    FARE,
    TRIP_KEY,
    INGESTED_AT,
    MONTH,
    PASSENGERS,
    PAYMENT,
    SOURCE_FILE,
    SPEED,
    TIP,
    TIP_PCT,
)
from farelake.sources.monthly import MonthlyTable
from farelake.sources.named import NamedTables
from farelake.sources.raw import InputPaths, read_trips
from farelake.sources.scratch import scratch_path


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return bronze: all raw rows with their load time, source file and pickup month."""
    path = scratch_path(spark, "bronze")
    build_bronze(spark, InputPaths(data_dir).raw, path)
    return MonthlyTable(spark, path).read()


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return bronze from the raw trips and a legacy export with a different schema."""
    inputs = InputPaths(data_dir)
    path = scratch_path(spark, "bronze")
    build_bronze(spark, [inputs.raw, inputs.legacy], path)
    return MonthlyTable(spark, path).read()


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver: the valid bronze trips with their derived columns."""
    return MonthlyTable(spark, build_lake_to_silver(spark, data_dir).silver).read()


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five gold tables from stored silver and return their union."""
    return metric_tables.union_gold_tables(
        gold.load_gold(spark, build_lake_to_gold(spark, data_dir).gold)
    )


def sink_table(
    spark: SparkSession, data_dir: str, table: MetricTable = metric_tables.BY_ZONE
) -> DataFrame:
    """Build a single gold table, write it in sort order and read it back."""
    path = scratch_path(spark, "gold")
    gold.build_table(silver_trips(spark, data_dir), table, path)
    return NamedTables(spark, path).load(table.name)


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and averages by month and hour of day."""
    return sink_table(spark, data_dir, metric_tables.HOURLY)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue, tips and averages by pickup date."""
    return sink_table(spark, data_dir, metric_tables.DAILY)


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and averages by pickup zone and month."""
    return sink_table(spark, data_dir, metric_tables.BY_ZONE)


def payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and tip rate by payment code and month."""
    return sink_table(spark, data_dir, metric_tables.BY_PAYMENT)


def weekday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and averages by day of the week and month."""
    return sink_table(spark, data_dir, metric_tables.BY_WEEKDAY)


def raw_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the row count, trip count and revenue of each dataset."""
    lake = Lake.scratch(spark)
    run(spark, InputPaths(data_dir).raw, lake)
    return audit.dataset_totals(spark, lake)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month partition in bronze and silver to reveal unexpected months."""
    return audit.month_inventory(spark, build_lake_to_silver(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row rejected during cleaning, with the first rule it failed."""
    path = scratch_path(spark, "quarantine")
    build_quarantine(spark, InputPaths(data_dir).raw, path)
    return MonthlyTable(spark, path).read().drop(INGESTED_AT, SOURCE_FILE, MONTH)


def reprocess_dates(
    spark: SparkSession, data_dir: str, period: Period = REISSUED_PERIOD
) -> DataFrame:
    """Reprocess `period` from reissued records and compare silver with unrefreshed gold by date."""
    lake = build_lake_to_gold(spark, data_dir)
    reprocess.replace_dates(
        read_trips(spark, InputPaths(data_dir).reissued), lake, period.dates()
    )
    return audit.compare_dates(spark, lake)


def add_month(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """Ingest the feed's trips for `month` into all layers and return the daily gold table."""
    lake = build_lake_to_gold(spark, data_dir)
    feed_df = read_trips(spark, InputPaths(data_dir).feed).drop(DELIVERED_AT)
    reprocess.ingest_month(feed_df, lake, month)
    return NamedTables(spark, lake.gold).load(metric_tables.DAILY.name)


def _stored_silver(spark: SparkSession, data_dir: str) -> MonthlyTable:
    silver = MonthlyTable(spark, scratch_path(spark, "silver"))
    silver.replace(clean(with_lineage(raw_trips(spark, data_dir))))
    return silver


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reissued records into silver and return all trips with a `reissued` flag."""
    silver = _stored_silver(spark, data_dir)
    report = apply_corrections(
        read_trips(spark, InputPaths(data_dir).reissued), silver.path
    )
    is_reissued = (F.col(INGESTED_AT) == F.lit(report.loaded_at)).alias("reissued")
    return silver.read().select(*TRIP_KEY, PASSENGERS, FARE, TIP, TIP_PCT, is_reissued)


def delivery_quality_gate(
    spark: SparkSession, data_dir: str, month: str = "2024-03"
) -> DataFrame:
    """Run the quality gate on the feed, which extends into `month`, and reconcile each delivery."""
    path = scratch_path(spark, "silver")
    feed_df = read_trips(spark, InputPaths(data_dir).feed)
    gate.gate_deliveries(feed_df, path, rules=DEFAULT_RULES.accepting(month))
    return gate.reconcile_deliveries(spark, path)


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined trips added to silver after imputing passenger count or distance."""
    silver = _stored_silver(spark, data_dir)
    quarantine_path = scratch_path(spark, "quarantine")
    build_quarantine(spark, InputPaths(data_dir).raw, quarantine_path)
    repair.repair_quarantine(spark, silver.path, quarantine_path)
    output_cols = (
        *TRIP_KEY,
        PASSENGERS,
        DISTANCE,
        FARE,
        SPEED,
        *repair.IMPUTED_FLAGS.values(),
    )
    return repair.read_repaired_trips(spark, silver.path).select(*output_cols)


def trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return each trip with its ID and dimension attributes."""
    path = scratch_path(spark, "star")
    star.publish_star(
        _stored_silver(spark, data_dir).read(), zones(spark, data_dir), path
    )
    location_cols = (
        f"{prefix}_{name}"
        for prefix in ("pickup", "dropoff")
        for name in ("zone", "borough")
    )
    output_cols = (
        "trip_id",
        *TRIP_KEY,
        PAYMENT,
        FARE,
        DATE,
        "day_name",
        *location_cols,
        "payment_label",
    )
    return star.read_denormalized_trips(spark, path).select(*output_cols)


def _raw_by_month(spark: SparkSession, data_dir: str) -> MonthlyTable:
    table = MonthlyTable(spark, scratch_path(spark, "monthly"))
    table.replace_with_trips(raw_trips(spark, data_dir))
    return table


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows partitioned by month and read them back."""
    return _raw_by_month(spark, data_dir).read()


def scan_partitioned(
    spark: SparkSession, data_dir: str, months: Sequence[str] = DEFAULT_RULES.months
) -> DataFrame:
    """Return the raw rows for `months`, scanning only those partitions."""
    return _raw_by_month(spark, data_dir).read(months)


def load_gold_table(
    spark: SparkSession, data_dir: str, name: str = "daily_metrics"
) -> DataFrame:
    """Load a stored gold table by name."""
    return materialize_gold_tables(spark, data_dir)[name]


def gold_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored gold table."""
    return audit.count_table_rows(materialize_gold_tables(spark, data_dir))


def sorted_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows, numbered in each table's sort order."""
    return audit.with_row_numbers(materialize_gold_tables(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Return the first rows of each stored gold table, including all measures."""
    tables = materialize_gold_tables(spark, data_dir)
    return metric_tables.union_gold_tables(
        {
            name: metric_tables.GOLD_TABLES[name].head(df, limit)
            for name, df in tables.items()
        }
    )


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored gold table's row count and first three rows."""
    return audit.inspect_tables(materialize_gold_tables(spark, data_dir))
