"""Gold jobs: build the five metric tables and update them incrementally without rereading trips.

Rounded averages are not additive, so the layer also stores the underlying unrounded running
totals. Each job computes new totals and commits them together with the five derived tables in a
single transaction.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from farelake.concurrency import run_in_parallel
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from farelake.operators.metric_tables import (
    GOLD_TABLES,
    MetricTable,
    add_totals,
    running_totals,
)
from farelake.schema import TRIPS
from farelake.sources.location import Location
from farelake.sources.monthly import MonthlyTable, in_months
from farelake.sources.named import NamedTables
from farelake.sources.store import STATE_DIR, Transaction, write_parquet

log = logging.getLogger(__name__)

TOTALS = f"{STATE_DIR}/running_totals"

# Flags totals for trips that were merged directly into gold and may not exist in silver.
_MERGED = "merged"

# Directory with one marker file per merged batch.
_BATCHES = "_batches"


@dataclass(frozen=True)
class TableReport:
    """Row count, trip count and first rows of a written gold table."""

    name: str
    n_rows: int
    trips: int
    first_rows: list[Row]

    def __str__(self) -> str:
        lines = [
            f"{self.name}: {self.n_rows:,} rows",
            *(row.asDict() for row in self.first_rows),
        ]
        return "\n  ".join(map(str, lines))


@dataclass(frozen=True)
class GoldReport:
    """Summary of the tables written by a gold job."""

    tables: list[TableReport]

    @property
    def n_rows(self) -> int:
        """The total row count across all tables."""
        return sum(table.n_rows for table in self.tables)

    @property
    def trips(self) -> int:
        """The number of silver trips aggregated into the tables."""
        return self.tables[0].trips

    def __str__(self) -> str:
        summary = f"gold: {len(self.tables)} tables from {self.trips:,} silver trips"
        return "\n".join([summary, *map(str, self.tables)])


def load_gold(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    """Load the five gold tables, keyed by name."""
    return NamedTables(spark, gold_path).load_all(GOLD_TABLES)


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    notes: Mapping[str, Any] | None = None,
) -> GoldReport:
    """Rebuild all five tables from a single scan of the silver layer.

    This is a full refresh, so it also clears the markers for merged batches.
    """
    totals_df = running_totals(MonthlyTable(spark, silver_path).read())
    with NamedTables(spark, gold_path).change() as txn:
        txn.notes = dict(notes or {})
        txn.replaces.add(_BATCHES)
        return _stage_layer(txn, totals_df.withColumn(_MERGED, F.lit(False)))


def build_table(silver_df: DataFrame, table: MetricTable, folder: str) -> TableReport:
    """Overwrite a single gold table in `folder` without building the other four."""
    with NamedTables(silver_df.sparkSession, folder).change() as txn:
        report = _stage_table(txn, table, table.from_trips(silver_df))
    log.info("%s", report)
    return report


def refresh_months(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    months: Sequence[str],
    drop_merged: bool = False,
    notes: Mapping[str, Any] | None = None,
) -> GoldReport:
    """Recompute `months` in all five tables, reading only those silver partitions.

    Totals for trips merged or streamed directly into gold are preserved. Once those trips are also
    in silver, set `drop_merged` to avoid double counting.
    """
    gold = NamedTables(spark, gold_path)
    recomputed_df = running_totals(MonthlyTable(spark, silver_path).read(months))
    with gold.change() as txn:
        txn.notes.update(notes or {})
        retained_df = gold.load(TOTALS).where(
            ~in_months(months) | F.col(_MERGED) & (not drop_merged)
        )
        return _stage_layer(
            txn,
            retained_df.unionByName(recomputed_df.withColumn(_MERGED, F.lit(False))),
        )


def add_trips(
    gold: NamedTables, silver_df: DataFrame, notes: Mapping[str, Any] | None = None
) -> GoldReport:
    """Merge new silver trips into all five tables, committing `notes` in the same transaction."""
    with gold.change() as txn:
        txn.notes.update(notes or {})
        return _stage_layer(txn, _merge_into_totals(gold, silver_df))


def merge_batch(
    batch_df: DataFrame,
    batch_id: str,
    gold_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> bool:
    """Clean a batch of raw trips and merge it into gold, giving the same result as a full rebuild.

    The merge is idempotent: if `batch_id` was already merged, skip the batch and return `False`.
    """
    gold = NamedTables(batch_df.sparkSession, gold_path)
    gold.recover()
    marker_path = f"{_BATCHES}/{hashlib.sha256(batch_id.encode()).hexdigest()}"
    if (gold.root / marker_path).exists():
        log.info("gold: batch %s is already merged", batch_id)
        return False
    with gold.change() as txn:
        (Location.of(gold.spark, txn.path) / marker_path).write_text(batch_id)
        _stage_layer(txn, _merge_into_totals(gold, clean(batch_df, rules)))
    return True


def _merge_into_totals(gold: NamedTables, silver_df: DataFrame) -> DataFrame:
    new_totals_df = running_totals(silver_df)
    if not any(name in GOLD_TABLES for name in gold.root.names()):
        return new_totals_df.withColumn(_MERGED, F.lit(True))
    existing_df = gold.load(TOTALS)
    merged_df = add_totals(existing_df.where(_MERGED).drop(_MERGED), new_totals_df)
    return existing_df.where(~F.col(_MERGED)).unionByName(
        merged_df.withColumn(_MERGED, F.lit(True))
    )


def _stage_layer(txn: Transaction, totals_df: DataFrame) -> GoldReport:
    txn.replaces.add(STATE_DIR)
    staged_df, _ = _write_and_reread(totals_df, f"{txn.path}/{TOTALS}")
    table_reports = run_in_parallel(
        totals_df.sparkSession,
        lambda table: _stage_table(txn, table, table.from_totals(staged_df)),
        GOLD_TABLES.values(),
    )
    report = GoldReport(table_reports)
    log.info("%s", report)
    return report


def _stage_table(txn: Transaction, table: MetricTable, df: DataFrame) -> TableReport:
    sorted_df = df.orderBy(*table.sort_order)
    staged_df, metrics = _write_and_reread(sorted_df, f"{txn.path}/{table.name}")
    txn.replaces.add(table.name)
    first_rows = table.head(staged_df).collect()
    return TableReport(table.name, metrics["n_rows"], metrics[TRIPS] or 0, first_rows)


def _write_and_reread(df: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    observation = Observation()
    metric_exprs = F.count("*").alias("n_rows"), F.sum(TRIPS).alias(TRIPS)
    write_parquet(df.observe(observation, *metric_exprs), path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get
