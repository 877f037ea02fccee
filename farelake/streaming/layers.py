"""Streaming ingestion of raw trips into the bronze, silver and gold layers."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.concurrency import run_in_parallel
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean, rejects
from farelake.operators.enrichment import with_lineage
from farelake.operators.metric_tables import GOLD_INPUT_COLUMNS
from farelake.plans.gold import add_trips
from farelake.schema import MONTH
from farelake.sources.monthly import MonthlyTable, bucket_rare_months
from farelake.sources.named import NamedTables
from farelake.streaming.batches import MicroBatch, for_each_batch

log = logging.getLogger(__name__)


def stream_to_bronze(
    raw: DataFrame, bronze_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append every incoming row to bronze, with its source file and its batch's load time."""

    def append_batch(batch: MicroBatch) -> None:
        bronze = MonthlyTable(batch.spark, bronze_path)
        if batch.is_new_to(bronze):
            with bronze.change() as txn:
                txn.notes.update(batch.receipt)
                bronze.stage(txn, bucket_rare_months(batch.rows, batch.rows))
                bronze.gather_strays(txn)

    return for_each_batch(with_lineage(raw), append_batch, checkpoint, every)


def stream_to_silver(
    raw: DataFrame,
    silver_path: str,
    quarantine_path: str,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid trips to silver and all other rows to the quarantine, logging both counts.

    Each table tracks its own last batch ID, so a batch written to only one is completed on restart.
    """

    def route_batch(batch: MicroBatch) -> None:
        outputs = {
            silver_path: clean(batch.rows, rules),
            # Rejected rows are sparse across tasks and months, so rebalance to avoid small files.
            quarantine_path: rejects(batch.rows, rules).hint("rebalance", MONTH),
        }

        def append_and_count(path: str) -> int:
            table = MonthlyTable(batch.spark, path)
            observation = Observation()
            if not batch.is_new_to(table):
                return outputs[path].count()
            table.append(
                outputs[path].observe(observation, F.count("*").alias("n")),
                batch.receipt,
            )
            return observation.get["n"]

        n_valid, n_rejected = run_in_parallel(batch.spark, append_and_count, outputs)
        n_read = n_valid + n_rejected
        log.info(
            "batch %d: read %d, kept %d, dropped %d",
            batch.number,
            n_read,
            n_valid,
            n_rejected,
        )

    return for_each_batch(with_lineage(raw), route_batch, checkpoint, every)


def stream_to_gold(
    raw: DataFrame,
    gold_path: str,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Merge the valid trips of every batch into the five gold tables."""

    def merge_batch(batch: MicroBatch) -> None:
        gold = NamedTables(batch.spark, gold_path)
        if batch.is_new_to(gold):
            add_trips(gold, batch.rows, batch.receipt)

    # Spark cannot push column pruning through `foreachBatch`, so select the columns here.
    return for_each_batch(
        clean(raw, rules).select(*GOLD_INPUT_COLUMNS), merge_batch, checkpoint, every
    )
