"""Append feed deliveries and reissued records to bronze with exactly-once semantics."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.text import serialize_record
from farelake.operators.enrichment import with_lineage
from farelake.operators.joins import broadcast_if_small
from farelake.schema import DELIVERED_AT, IS_REISSUE, LOAD_RUN, MONTH
from farelake.sources.location import Location
from farelake.sources.monthly import MonthlyTable, bucket_rare_months
from farelake.sources.scratch import checkpoint_with_metrics
from farelake.sources.store import STATE_DIR, Transaction, write_parquet

log = logging.getLogger(__name__)

LEDGER = f"{STATE_DIR}/deliveries"
REISSUE_LEDGER = f"{STATE_DIR}/reissues"

# Metadata key for the ID of the load run sequence, which resets when bronze is rebuilt.
LOAD_SERIES = "load_series"


@dataclass(frozen=True)
class LoadReport:
    """Summary of an incremental load. `load_run` is `None` if there was no new data."""

    load_run: int | None
    deliveries: int
    n_rows: int


def load_deliveries(
    offered: DataFrame, bronze_path: str, load_run: int | None = None
) -> LoadReport:
    """Append the deliveries in `offered` that have not been loaded into bronze yet.

    A delivery is all rows with the same `delivered_at`. Deduplication uses a ledger of loaded
    deliveries, committed in the same transaction as the data, and never compares rows.
    Late-arriving deliveries are therefore loaded too. `offered` must be read directly from its
    source files.

    Rows are tagged with `load_run` (e.g. a scheduler's run number), which must be strictly
    increasing. It defaults to the number of the last run that loaded data, plus one.
    """
    spark = offered.sparkSession
    bronze = MonthlyTable(spark, bronze_path)
    bronze.recover()

    pending_df = offered.groupBy(DELIVERED_AT).agg(F.count("*").alias("n_rows"))
    if (bronze.root / LEDGER).exists():
        ledger_df = spark.read.schema(pending_df.schema).parquet(
            f"{bronze.path}/{LEDGER}"
        )
        pending_df = pending_df.join(ledger_df, DELIVERED_AT, "left_anti")
    pending_df, metrics = checkpoint_with_metrics(
        pending_df,
        F.count("*").alias("deliveries"),
        F.count(DELIVERED_AT).alias("dated"),
        F.sum("n_rows").alias("n_rows"),
    )
    n_deliveries = metrics["deliveries"]
    if metrics["dated"] < n_deliveries:
        raise ValueError(
            f"some offered rows have no {DELIVERED_AT}, so their delivery is unknown"
        )
    if not n_deliveries:
        log.info("bronze: no new deliveries")
        return LoadReport(None, 0, 0)

    lookup_df = broadcast_if_small(pending_df, n_deliveries)
    new_rows_df = bucket_rare_months(with_lineage(offered), offered).join(
        lookup_df, DELIVERED_AT, "left_semi"
    )
    with bronze.change() as txn:
        load_run = _stage_load(bronze, txn, new_rows_df, load_run)
        write_parquet(
            pending_df.withColumn(LOAD_RUN, F.lit(load_run)), f"{txn.path}/{LEDGER}"
        )

    report = LoadReport(load_run, n_deliveries, metrics["n_rows"])
    log.info("bronze: %s", report)
    return report


def load_reissue(reissued: DataFrame, bronze_path: str) -> LoadReport:
    """Append a batch of corrected records, flagged `is_reissue`, unless it is already loaded.

    A batch is identified by its row count and content checksum, regardless of row order or file
    layout. `reissued` must be read directly from its source files.
    """
    bronze = MonthlyTable(reissued.sparkSession, bronze_path)
    bronze.recover()
    checksum_expr = F.sum(
        F.xxhash64(serialize_record(reissued.columns)).cast("decimal(38, 0)")
    )
    n_rows, checksum = reissued.agg(F.count("*"), checksum_expr).first()
    marker_path = f"{REISSUE_LEDGER}/{n_rows}_{checksum}"
    if not n_rows or (bronze.root / marker_path).exists():
        log.info("bronze: no new reissue")
        return LoadReport(None, 0, 0)
    with bronze.change() as txn:
        flagged_df = with_lineage(reissued).withColumn(IS_REISSUE, F.lit(True))
        load_run = _stage_load(
            bronze, txn, bucket_rare_months(flagged_df, reissued), None
        )
        (Location.of(bronze.spark, txn.path) / marker_path).write_text(str(load_run))
    return LoadReport(load_run, 0, n_rows)


def _stage_load(
    bronze: MonthlyTable, txn: Transaction, df: DataFrame, load_run: int | None
) -> int:
    last_run = txn.notes.get(LOAD_RUN, 0)
    if load_run is None:
        load_run = last_run + 1
    elif load_run <= last_run:
        raise ValueError(f"load run {load_run} does not come after run {last_run}")
    txn.notes[LOAD_RUN] = load_run
    txn.notes.setdefault(LOAD_SERIES, uuid.uuid4().hex)
    bronze.stage(txn, df.withColumn(LOAD_RUN, F.lit(load_run)))
    bronze.gather_strays(txn)
    return load_run


def count_rows_per_load(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Count bronze rows by load run and month. The initial load is run 0."""
    bronze_df = MonthlyTable(spark, bronze_path).read()
    load_run = (
        F.coalesce(LOAD_RUN, F.lit(0)) if LOAD_RUN in bronze_df.columns else F.lit(0)
    )
    return bronze_df.groupBy(load_run.alias(LOAD_RUN), MONTH).agg(
        F.count("*").alias("n_rows")
    )
