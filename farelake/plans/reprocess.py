"""Partial rebuilds of the lake layers. Only the affected month partitions are read or written.

Unless `rules` is provided, trips are cleaned with the rules that were used to build silver.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import on_dates, in_periods
from farelake.operators.cleaning import CleaningRules, clean
from farelake.operators.enrichment import with_lineage
from farelake.operators.joins import broadcast_if_small
from farelake.period import Period, format_month
from farelake.plans.gold import refresh_months
from farelake.plans.lake import Lake
from farelake.plans.silver import RULES_KEY, get_current_records, load_stored_rules
from farelake.schema import INGESTED_AT, PICKUP, SOURCE_FILE
from farelake.sources.drift import conform_to_schema, union_conformed
from farelake.sources.monthly import MonthlyTable
from farelake.sources.partitioned import count_rows_per_file
from farelake.sources.scratch import checkpoint_for_iteration
from farelake.sources.store import STATE_DIR, write_parquet

log = logging.getLogger(__name__)

# Directory with one manifest table per ingested month, listing the source files already loaded.
_MONTH_LOADS = f"{STATE_DIR}/month_loads"


def rebuild_months(
    spark: SparkSession,
    lake: Lake,
    months: Sequence[str],
    rules: CleaningRules | None = None,
) -> None:
    """Rebuild the silver partitions for `months` from bronze, clearing any with no valid trips.

    Gold is not modified; call `gold.refresh_months` to update it.
    """
    rules = rules or load_stored_rules(spark, lake.silver)
    invalid_months = sorted(set(months) - set(rules.months))
    if invalid_months:
        raise ValueError(
            f"the rules accept the months {rules.months}, not {invalid_months}"
        )
    trips = clean(get_current_records(MonthlyTable(spark, lake.bronze), months), rules)
    MonthlyTable(spark, lake.silver).replace_months(trips, months)
    log.info("silver: rebuilt months %s", list(months))


def replace_dates(
    reissued: DataFrame,
    lake: Lake,
    dates: Sequence[date],
    rules: CleaningRules | None = None,
) -> None:
    """Replace the trips picked up on `dates` with those in `reissued`, in bronze and silver.

    Reissued rows for other dates are ignored, and a date with no reissued rows is cleared. Only
    files containing one of the dates are rewritten. Gold is not modified. Each layer is updated
    atomically, so an interrupted job is safe to rerun.
    """
    spark = reissued.sparkSession
    rules = rules or load_stored_rules(spark, lake.silver)
    months = sorted({format_month(day) for day in dates})
    date_filter = on_dates(PICKUP, dates)

    def overwrite_dates(table: MonthlyTable, df: DataFrame) -> None:
        table.recover()
        files = count_rows_per_file(table.read_with_files(months).where(date_filter))
        table.replace_files(
            union_conformed([table.read_files(files).where(~date_filter), df]), files
        )

    bronze = MonthlyTable(spark, lake.bronze)
    incoming = with_lineage(reissued.where(date_filter), datetime.now(UTC))
    overwrite_dates(bronze, incoming)
    overwrite_dates(
        MonthlyTable(spark, lake.silver),
        clean(conform_to_schema(incoming, bronze.schema()), rules),
    )
    log.info("bronze and silver: replaced dates %s", [str(day) for day in dates])


def ingest_month(
    source: DataFrame,
    lake: Lake,
    month: str,
    rules: CleaningRules | None = None,
    overwrite: bool = False,
) -> None:
    """Load the `source` trips picked up in `month` into bronze, then refresh it in silver and gold.

    Each file is identified by path, size and modification time, and is loaded only once. Existing
    bronze rows are retained, including those from an earlier file at the same path, unless
    `overwrite` is set to replace that file's rows. `source` must be read directly from files.
    """
    spark = source.sparkSession
    period = Period.of_month(month)
    rules = (rules or load_stored_rules(spark, lake.silver)).accepting(month)
    bronze = MonthlyTable(spark, lake.bronze)
    bronze.recover()

    incoming = with_lineage(source.where(in_periods(PICKUP, [period])))
    new_files, n_files = checkpoint_for_iteration(
        _find_new_files(incoming, bronze, month)
    )
    if n_files:
        paths = broadcast_if_small(new_files.select(SOURCE_FILE), n_files)
        batch = incoming.join(paths, SOURCE_FILE, "left_semi")
        if overwrite:
            retained = bronze.read([month]).join(paths, SOURCE_FILE, "left_anti")
            batch = union_conformed([retained, batch])
        with bronze.change() as txn:
            bronze.stage(txn, batch, [month] if overwrite else [])
            write_parquet(new_files, f"{txn.path}/{_MONTH_LOADS}/{month}")

    trips = clean(get_current_records(bronze, [month]), rules)
    MonthlyTable(spark, lake.silver).replace_months(
        trips, [month], {RULES_KEY: asdict(rules)}
    )
    refresh_months(spark, lake.silver, lake.gold, [month])


def _find_new_files(incoming: DataFrame, bronze: MonthlyTable, month: str) -> DataFrame:
    """Return the path, size and modification time of source files not yet loaded for `month`."""
    modified = F.col("_metadata.file_modification_time").alias("modified")
    files = incoming.select(SOURCE_FILE, "_metadata.file_size", modified).distinct()
    loaded = (
        bronze.read([month])
        .groupBy(SOURCE_FILE)
        .agg(F.max(INGESTED_AT).alias(INGESTED_AT))
    )
    manifest_path = bronze.root / _MONTH_LOADS / month
    if manifest_path.exists():
        manifest = bronze.spark.read.parquet(str(manifest_path))
        files = files.join(manifest, files.columns, "left_anti")
        loaded = loaded.join(manifest, SOURCE_FILE, "left_anti")
    # Other jobs don't write this manifest, so a file they loaded is new only if modified since then.
    is_new = F.isnull(INGESTED_AT) | (F.col("modified") > F.col(INGESTED_AT))
    return files.join(loaded, SOURCE_FILE, "left").where(is_new).drop(INGESTED_AT)
