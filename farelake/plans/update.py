"""Incrementally load new deliveries and reissued records into all three layers in one scheduled job.

All data is appended to bronze first, so a later rebuild from bronze produces the same layers. Silver
and gold each commit a watermark (the last load run processed) in the same transaction as the data.
An interrupted update is therefore completed by the next run, regardless of that run's inputs.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.cleaning import CleaningRules, clean, is_valid
from farelake.operators.joins import Identities
from farelake.plans.deliveries import LOAD_SERIES, load_deliveries, load_reissue
from farelake.plans.gold import refresh_months
from farelake.plans.lake import Lake
from farelake.plans.silver import get_reissued_keys, load_stored_rules
from farelake.schema import IS_REISSUE, LOAD_RUN, MONTH
from farelake.sources.drift import conform_to_schema, merge_schemas, union_conformed
from farelake.sources.monthly import MonthlyTable
from farelake.sources.partitioned import STORED_FILE, count_rows_per_file
from farelake.sources.store import TransactionalStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpdateReport:
    """Counts of rows loaded into bronze, new rows rejected, and valid rows superseded by reissues."""

    loaded: int
    rejected: int
    superseded: int


@dataclass(frozen=True)
class _Backlog:
    """Files, accepted months and rejected row count for the bronze loads after run `since`."""

    since: int
    files: list[str]
    months: list[str]
    rejected: int


def update_lake(
    spark: SparkSession,
    lake: Lake,
    deliveries: DataFrame | None = None,
    reissued: DataFrame | None = None,
) -> UpdateReport:
    """Load new data from `deliveries` and `reissued` into bronze, then update silver and gold.

    A reissued row, even an invalid one, supersedes all published and delivered rows with the same
    trip key, regardless of arrival order. Only the silver files containing such rows and the
    affected gold months are rewritten. Both inputs must be read directly from files.
    """
    bronze = MonthlyTable(spark, lake.bronze)
    silver = MonthlyTable(spark, lake.silver)
    gold = TransactionalStore(spark, lake.gold)
    for layer in (bronze, silver, gold):
        layer.recover()
    inputs = (load_deliveries, deliveries), (load_reissue, reissued)
    n_loaded = sum(
        load(df, lake.bronze).n_rows for load, df in inputs if df is not None
    )

    rules = load_stored_rules(spark, lake.silver)
    metadata = bronze.notes()
    watermark_key = f"loads {metadata.get(LOAD_SERIES)}"
    latest_run = metadata.get(LOAD_RUN, 0)
    watermarks = [layer.notes().get(watermark_key, 0) for layer in (silver, gold)]
    backlogs = {
        run: _get_backlog(bronze, run, rules)
        for run in set(watermarks)
        if run < latest_run
    }
    silver_backlog, gold_backlog = map(backlogs.get, watermarks)
    report = UpdateReport(n_loaded, 0, 0)
    if silver_backlog:
        n_superseded = _update_silver(
            bronze, silver, silver_backlog, rules, {watermark_key: latest_run}
        )
        report = UpdateReport(n_loaded, silver_backlog.rejected, n_superseded)
    if gold_backlog:
        refresh_months(
            spark,
            lake.silver,
            lake.gold,
            gold_backlog.months,
            notes={watermark_key: latest_run},
        )
    log.info("update: %s", report)
    return report


def _get_backlog(
    bronze: MonthlyTable, watermark: int, rules: CleaningRules
) -> _Backlog:
    pending = bronze.read_with_files().where(F.col(LOAD_RUN) > watermark)
    month_by_file = dict(pending.select(STORED_FILE, MONTH).distinct().collect())
    invalid_count_agg = F.count("*") - F.count_if(is_valid(rules))
    n_rejected = bronze.read_files(month_by_file).agg(invalid_count_agg).first()[0]
    return _Backlog(
        watermark,
        list(month_by_file),
        sorted({*month_by_file.values()} & {*rules.months}),
        n_rejected,
    )


def _update_silver(
    bronze: MonthlyTable,
    silver: MonthlyTable,
    backlog: _Backlog,
    rules: CleaningRules,
    metadata: dict,
) -> int:
    """Merge the backlog into silver, rewriting affected files, and return the superseded row count."""
    incoming = clean(bronze.read_files(backlog.files), rules)

    def widen_schema(df: DataFrame) -> DataFrame:
        return conform_to_schema(df, merge_schemas([df.schema, incoming.schema]))

    # A rebuild may have already written part of the backlog to silver. Those rows are reprocessed.
    is_in_backlog = F.zeroifnull(LOAD_RUN) > backlog.since
    existing = widen_schema(silver.read_with_files(backlog.months))
    files = set(count_rows_per_file(existing.where(is_in_backlog)))
    n_superseded = 0
    reissued_keys = _find_reissued_keys(bronze, backlog.months)
    if reissued_keys is not None:
        superseded_by_file = count_rows_per_file(
            reissued_keys.matching(existing, F.isnull(IS_REISSUE))
        )
        n_incoming_superseded = reissued_keys.matching(
            incoming, F.isnull(IS_REISSUE)
        ).count()
        files = files | superseded_by_file.keys()
        n_superseded = sum(superseded_by_file.values()) + n_incoming_superseded

    merged = union_conformed(
        [widen_schema(silver.read_files(files)).where(~is_in_backlog), incoming]
    )
    if reissued_keys is not None:
        merged = reissued_keys.not_matching(merged, F.isnull(IS_REISSUE))
    silver.replace_files(merged, files, metadata)
    return n_superseded


def _find_reissued_keys(
    bronze: MonthlyTable, months: Sequence[str]
) -> Identities | None:
    return (
        get_reissued_keys(bronze, months)
        if IS_REISSUE in bronze.schema().names
        else None
    )
