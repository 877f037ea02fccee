"""Recover quarantined trips that fail validation only on a missing passenger count or distance.

The job updates two tables, so it commits in two steps. First, the recovered trips are committed to
silver along with the list of their quarantine files and a copy of those files' remaining rows. Then
the quarantine is rewritten from that copy. If interrupted, the next run completes this step first.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.logic import is_false_or_null
from farelake.operators import measures, ranks
from farelake.operators.cleaning import REJECT_RULE, clean, is_valid
from farelake.operators.joins import broadcast_if_small
from farelake.plans.silver import load_stored_rules
from farelake.schema import DISTANCE, MONTH, PASSENGERS, ROUTE
from farelake.sources.monthly import MonthlyTable
from farelake.sources.partitioned import count_rows_per_file
from farelake.sources.scratch import checkpoint_for_iteration
from farelake.sources.store import ConcurrentCommitError, write_parquet

log = logging.getLogger(__name__)

# Maps each imputable column to its imputation flag. Flags are null for trips that were not repaired.
IMPUTED_FLAGS = {PASSENGERS: "passengers_filled", DISTANCE: "distance_filled"}

_REPAIR = "repair"
_REMAINDER = "_repair_remainder"


@dataclass(frozen=True)
class RepairReport:
    """Trip count and revenue moved into silver, and the number of rows still quarantined."""

    trips: int
    revenue: float
    still_quarantined: int


@dataclass(frozen=True)
class _Medians:
    """Lower medians of unrepaired silver trips: overall passenger count and distance per route."""

    passengers: int | None
    distances: DataFrame

    @classmethod
    def of(cls, silver: DataFrame) -> "_Medians":
        if IMPUTED_FLAGS[DISTANCE] in silver.columns:
            silver = silver.where(F.isnull(IMPUTED_FLAGS[DISTANCE]))
        passenger_hist = ranks.with_cumulative_counts_unbucketed(
            ranks.histogram(silver, [], PASSENGERS), [], PASSENGERS
        )
        distance_hist = ranks.with_cumulative_counts(
            ranks.histogram(silver, ROUTE, DISTANCE), ROUTE, DISTANCE
        )
        route_medians = distance_hist.groupBy(*ROUTE).agg(
            ranks.quantile(DISTANCE, 50).alias("route_median")
        )
        distances = broadcast_if_small(*checkpoint_for_iteration(route_medians))
        return cls(
            passenger_hist.agg(ranks.quantile(PASSENGERS, 50)).first()[0], distances
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute and flag missing values, preserving each input row in the `original` struct."""
        medians = {PASSENGERS: F.lit(self.passengers), DISTANCE: F.col("route_median")}
        updates = {
            flag: _is_missing(col_name) for col_name, flag in IMPUTED_FLAGS.items()
        }
        for col_name, median in medians.items():
            updates[col_name] = F.when(_is_missing(col_name), median).otherwise(
                F.col(col_name)
            )
        joined = df.withColumn("original", F.struct("*")).join(
            self.distances, list(ROUTE), "left"
        )
        return joined.withColumns(updates).drop("route_median")


def _is_missing(col_name: str) -> Column:
    return F.isnull(col_name) | F.isnan(col_name) | (F.col(col_name) == 0)


def repair_quarantine(
    spark: SparkSession, silver_path: str, quarantine_path: str
) -> RepairReport:
    """Move quarantined rows into silver if they pass its cleaning rules after imputation.

    A passenger count or distance is missing if it is null, NaN or 0. Rebuilding either table
    reverts the repair in that table only, so rebuild both and then rerun the repair.
    """
    silver = MonthlyTable(spark, silver_path)
    quarantine = MonthlyTable(spark, quarantine_path)
    rules = load_stored_rules(spark, silver_path)
    _remove_repaired_from_quarantine(silver, quarantine)

    medians = _Medians.of(silver.read())
    n_trips = 0
    revenue = 0.0
    candidates = medians.fill(quarantine.read_with_files(rules.months))
    if files := count_rows_per_file(candidates.where(is_valid(rules))):
        imputed = medians.fill(quarantine.read_files(files))
        recovered = clean(imputed, rules).drop("original", REJECT_RULE)
        n_trips, revenue = measures.summarize(recovered, []).first()
        with silver.change() as txn:
            txn.notes[_REPAIR] = {"id": uuid.uuid4().hex, "files": list(files)}
            txn.replaces.add(_REMAINDER)
            silver.stage(txn, recovered.hint("rebalance", MONTH))
            remainder = imputed.where(is_false_or_null(is_valid(rules))).select(
                "original.*"
            )
            write_parquet(remainder, f"{txn.path}/{_REMAINDER}/rows")
        _remove_repaired_from_quarantine(silver, quarantine)

    report = RepairReport(n_trips, revenue, quarantine.read().count())
    log.info("quarantine: %s", report)
    return report


def _remove_repaired_from_quarantine(
    silver: MonthlyTable, quarantine: MonthlyTable
) -> None:
    """Remove the trips of silver's latest repair from the quarantine, if not already removed."""
    quarantine.recover()
    repair = silver.notes().get(_REPAIR)
    if repair and quarantine.notes().get(_REPAIR) != repair["id"]:
        if not all((quarantine.root / file).exists() for file in repair["files"]):
            raise ConcurrentCommitError(
                f"{quarantine.path} was rewritten; rebuild silver with it"
            )
        remainder = silver.spark.read.parquet(f"{silver.path}/{_REMAINDER}/rows")
        quarantine.replace_files(remainder, repair["files"], {_REPAIR: repair["id"]})


def read_repaired_trips(spark: SparkSession, silver_path: str) -> DataFrame:
    """Return the silver trips that were recovered from the quarantine."""
    silver = MonthlyTable(spark, silver_path).read()
    missing_flags = (
        flag for flag in IMPUTED_FLAGS.values() if flag not in silver.columns
    )
    flagged = silver.withColumns(
        dict.fromkeys(missing_flags, F.lit(None).cast("boolean"))
    )
    return flagged.dropna(subset=list(IMPUTED_FLAGS.values()))
