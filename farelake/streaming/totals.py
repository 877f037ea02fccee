"""Running trip and revenue totals, updated incrementally by each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators import measures
from farelake.schema import REVENUE
from farelake.sources.partitioned import PARTITION_DATE, DailyTable
from farelake.sources.scratch import checkpoint_with_metrics
from farelake.streaming.batches import MicroBatch


def add_to_totals(
    batch: MicroBatch, path: str, updates_df: DataFrame, keys: Sequence[str]
) -> None:
    """Idempotently merge a batch's totals by date and `keys` into the table at `path`.

    The table stores rounded revenue for consumers and the exact total for the next batch.
    """
    table = DailyTable(batch.spark, path)
    if not batch.is_new_to(table):
        return
    totals_df, affected_dates = updates_df, []
    if table.partitions():
        updates_df, metrics = checkpoint_with_metrics(
            updates_df, F.collect_set(PARTITION_DATE).alias(PARTITION_DATE)
        )
        affected_dates = metrics[PARTITION_DATE]
        existing_df = table.read(affected_dates).select(*updates_df.columns)
        totals_df = measures.merge_totals(
            existing_df.union(updates_df), [PARTITION_DATE, *keys]
        )
    table.replace_partitions(
        totals_df.select("*", measures.measure(REVENUE)), affected_dates, batch.receipt
    )
