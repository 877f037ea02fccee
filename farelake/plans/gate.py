"""Data quality gate: publish a delivery to silver only if its rejection rate is within a threshold.

A high rejection rate indicates an upstream problem, so even rows that pass validation are suspect.
Gate results and withheld rows are stored in state tables of the silver layer and committed in the
same transaction as the new trips, which keeps all three consistent.
"""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.logic import is_false_or_null
from farelake.operators import measures
from farelake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    first_failed_rule,
    is_valid,
)
from farelake.operators.enrichment import with_lineage
from farelake.operators.joins import broadcast_if_small
from farelake.schema import DELIVERED_AT, REVENUE, TRIPS
from farelake.sources.monthly import MonthlyTable
from farelake.sources.scratch import checkpoint_with_metrics
from farelake.sources.store import STATE_DIR, write_parquet

log = logging.getLogger(__name__)

VERDICTS = f"{STATE_DIR}/verdicts"
WITHHELD = f"{STATE_DIR}/withheld"
PUBLISHED, HELD = "published", "held"
MAX_REJECTED_PCT = 12


def gate_deliveries(
    deliveries_df: DataFrame,
    silver_path: str,
    max_rejected_pct: float = MAX_REJECTED_PCT,
    rules: CleaningRules = DEFAULT_RULES,
) -> int:
    """Apply the quality gate to unprocessed deliveries and return the number held.

    A delivery is all rows with the same `delivered_at`. If more than `max_rejected_pct` percent of
    them fail validation, the entire delivery is held; otherwise its valid rows are appended to
    silver. All other rows are written to `WITHHELD` with a `reason`. `deliveries_df` must be read
    directly from its source files.
    """
    silver = MonthlyTable(deliveries_df.sparkSession, silver_path)
    silver.recover()
    threshold = Fraction(str(max_rejected_pct)) / 100
    exceeds_threshold = (
        F.col("n_rejected") * threshold.denominator
        > F.col("n_rows") * threshold.numerator
    )
    results_df = (
        deliveries_df.groupBy(DELIVERED_AT)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_false_or_null(is_valid(rules))).alias("n_rejected"),
        )
        .withColumn("status", F.when(exceeds_threshold, HELD).otherwise(PUBLISHED))
    )
    if has_prior_results := (silver.root / VERDICTS).exists():
        results_df = results_df.join(
            _read_state_table(silver, VERDICTS), DELIVERED_AT, "left_anti"
        )
    results_df, metrics = checkpoint_with_metrics(
        results_df,
        F.count("*").alias("judged"),
        F.count_if(F.isnull(DELIVERED_AT)).alias("undated"),
        F.count_if(exceeds_threshold).alias(HELD),
    )
    if metrics["undated"]:
        raise ValueError(
            f"some offered rows have no {DELIVERED_AT}, so their delivery is unknown"
        )
    if metrics["judged"] or not has_prior_results:
        status_df = results_df.select(
            DELIVERED_AT, exceeds_threshold.alias("delivery_held")
        )
        flagged_df = with_lineage(deliveries_df).join(
            broadcast_if_small(status_df, metrics["judged"]), DELIVERED_AT
        )
        reason = F.coalesce(
            first_failed_rule(rules), F.when(F.col("delivery_held"), "held delivery")
        )
        withheld_df = (
            flagged_df.withColumn("reason", reason)
            .dropna(subset="reason")
            .drop("delivery_held")
        )
        with silver.change() as txn:
            silver.stage(
                txn,
                clean(
                    flagged_df.where("NOT delivery_held").drop("delivery_held"), rules
                ),
            )
            write_parquet(withheld_df.hint("rebalance"), f"{txn.path}/{WITHHELD}")
            write_parquet(results_df, f"{txn.path}/{VERDICTS}")
    log.info("gate: %d new deliveries, %d held", metrics["judged"], metrics[HELD])
    return metrics[HELD]


def reconcile_deliveries(spark: SparkSession, silver_path: str) -> DataFrame:
    """Join each delivery's gate result with its actual silver totals and withheld row count."""
    silver = MonthlyTable(spark, silver_path)
    column_mapping = {TRIPS: "silver_trips", REVENUE: "silver_revenue"}
    published_df = measures.summarize(silver.read(), [DELIVERED_AT]).withColumnsRenamed(
        column_mapping
    )
    withheld_by_delivery = _read_state_table(silver, WITHHELD).groupBy(DELIVERED_AT)
    return (
        _read_state_table(silver, VERDICTS)
        .join(published_df, DELIVERED_AT, "left")
        .join(
            withheld_by_delivery.agg(F.count("*").alias("withheld_rows")),
            DELIVERED_AT,
            "left",
        )
        .fillna(0)
    )


def _read_state_table(silver: MonthlyTable, name: str) -> DataFrame:
    return silver.spark.read.parquet(f"{silver.path}/{name}")
