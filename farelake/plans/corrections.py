"""Upsert corrected trip records into the silver layer."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import month_label
from farelake.operators.cleaning import CleaningRules, clean, is_valid
from farelake.operators.enrichment import with_lineage
from farelake.operators.joins import Identities
from farelake.plans.silver import load_stored_rules
from farelake.schema import MONTH, PICKUP
from farelake.sources.drift import union_conformed
from farelake.sources.monthly import MonthlyTable
from farelake.sources.partitioned import STORED_FILE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CorrectionReport:
    """Affected months and row counts of an upsert. `loaded_at` is the inserted rows' load time."""

    months: list[str]
    removed: int
    inserted: int
    loaded_at: datetime


def apply_corrections(
    corrections_df: DataFrame, silver_path: str, rules: CleaningRules | None = None
) -> CorrectionReport:
    """Upsert `corrections_df` into silver, replacing matched trips with their valid corrections.

    The merge key is the vendor plus the pickup and dropoff times and zones. Matched trips with no
    valid correction are deleted, and valid unmatched corrections are inserted. A scan of the key
    columns finds the affected files, and only those are rewritten, in a single transaction.
    `rules` defaults to the cleaning rules used to build silver.
    """
    silver = MonthlyTable(corrections_df.sparkSession, silver_path)
    silver.recover()
    rules = rules or load_stored_rules(silver.spark, silver_path)
    loaded_at = datetime.now(UTC)

    monthly_counts = (
        corrections_df.groupBy(month_label(PICKUP).alias(MONTH))
        .agg(F.count("*").alias("n_rows"), F.count_if(is_valid(rules)).alias("n_valid"))
        .collect()
    )
    inserts_by_month = {
        row[MONTH]: row.n_valid for row in monthly_counts if row.n_valid
    }
    n_corrections = sum(row.n_rows for row in monthly_counts)
    merge_keys = Identities.of(corrections_df, n_corrections)
    existing_df = silver.read_with_files(row[MONTH] for row in monthly_counts)
    matched_df = merge_keys.matching(existing_df)
    matches_per_file = matched_df.groupBy(MONTH, STORED_FILE).count().collect()

    affected_months = sorted(
        {*inserts_by_month, *(row[MONTH] for row in matches_per_file)}
    )
    if affected_months:
        affected_files = [row[STORED_FILE] for row in matches_per_file]
        unchanged_df = merge_keys.not_matching(silver.read_files(affected_files))
        corrected_df = clean(with_lineage(corrections_df, loaded_at), rules)
        silver.replace_files(
            union_conformed([unchanged_df, corrected_df]), affected_files
        )

    n_removed = sum(row["count"] for row in matches_per_file)
    report = CorrectionReport(
        affected_months, n_removed, sum(inserts_by_month.values()), loaded_at
    )
    log.info("silver: %s", report)
    return report
