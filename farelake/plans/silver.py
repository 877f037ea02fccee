"""Build the silver layer by enriching valid bronze trips, and quarantine the invalid ones."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.operators import cleaning, measures
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from farelake.operators.enrichment import with_lineage
from farelake.operators.joins import Identities
from farelake.schema import IS_REISSUE, MONTH
from farelake.sources.monthly import MonthlyTable
from farelake.sources.partitioned import count_rows_per_file
from farelake.sources.raw import read_trips

log = logging.getLogger(__name__)

RULES_KEY = "rules"


@dataclass(frozen=True)
class SilverReport:
    """Silver build metrics: `cleaning.funnel_counts`, the months written and the overall means."""

    funnel: dict[str, Any]
    months: list[str | None]
    means: dict[str, float | None]

    @property
    def n_rows(self) -> int:
        """Number of rows in the silver layer."""
        return self.funnel["final_count"]

    def __str__(self) -> str:
        return (
            f"silver: {self.n_rows:,} rows in months {self.months}\n"
            f"  cleaning: {self.funnel}\n  means: {self.means}"
        )


def get_reissued_keys(bronze: MonthlyTable, months: Sequence[str]) -> Identities:
    """Return the keys of trips in `months` that have a reissue in bronze, prepared for joining."""
    file_row_counts = count_rows_per_file(
        bronze.read_with_files(months).where(IS_REISSUE)
    )
    return Identities.of(
        bronze.read_files(file_row_counts).where(IS_REISSUE),
        sum(file_row_counts.values()),
    )


def get_current_records(bronze: MonthlyTable, months: Sequence[str]) -> DataFrame:
    """Return the bronze rows for `months`, excluding those superseded by a reissue of the trip."""
    df = bronze.read(months)
    if IS_REISSUE not in df.columns:
        return df
    return get_reissued_keys(bronze, months).not_matching(df, F.isnull(IS_REISSUE))


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    notes: Mapping[str, Any] | None = None,
) -> SilverReport:
    """Overwrite the silver layer with the valid bronze trips from the accepted months.

    Only those month partitions are read. The report's counts and means are collected as observed
    metrics during the write, so the job runs in a single pass without a shuffle.
    """
    funnel_obs = Observation()
    means_obs = Observation()
    bronze = get_current_records(MonthlyTable(spark, bronze_path), rules.months)
    trips = cleaning.clean(
        bronze.observe(funnel_obs, *cleaning.funnel_counts(rules)), rules
    )

    silver = MonthlyTable(spark, silver_path)
    notes = {**(notes or {}), RULES_KEY: asdict(rules)}
    silver.replace(trips.observe(means_obs, *measures.overall_means()), notes)

    report = SilverReport(funnel_obs.get, silver.months(), means_obs.get)
    log.info("%s", report)
    return report


def load_stored_rules(
    spark: SparkSession, silver_path: str, as_writer: bool = True
) -> CleaningRules:
    """Load the cleaning rules used to build silver, so that later jobs can apply the same ones.

    `as_writer` first recovers any interrupted commit. Only jobs about to write silver may set it.
    """
    silver = MonthlyTable(spark, silver_path)
    if as_writer:
        silver.recover()
    return CleaningRules(**silver.notes().get(RULES_KEY, {}))


def build_quarantine(
    spark: SparkSession,
    raw_path: str,
    quarantine_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> int:
    """Overwrite the quarantine table with the raw rows rejected from silver and return the count.

    Each row retains its original values, plus its source file and the first rule it fails.
    """
    count_obs = Observation()
    rejected = with_lineage(cleaning.rejects(read_trips(spark, raw_path), rules))
    # Each task holds only a few rejected rows, so rebalance to avoid writing many small files.
    rejected = rejected.hint("rebalance", MONTH)
    MonthlyTable(spark, quarantine_path).replace(
        rejected.observe(count_obs, F.count("*").alias("n"))
    )
    log.info("quarantine: %d rows", count_obs.get["n"])
    return count_obs.get["n"]
