"""Parquet tables partitioned by pickup month, used for the bronze and silver layers."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import month_label
from farelake.operators.joins import broadcast_if_small
from farelake.schema import MONTH, PICKUP, quoted
from farelake.sources.partitioned import RARE_PARTITION_RATIO, PartitionedTable
from farelake.sources.splits import small_split_bytes
from farelake.sources.store import Transaction, open_file_limit

# Placeholder partition value for rows from rare months during staging. It is never committed.
_OVERFLOW_PARTITION = "aside"

_FILE_COL = "_crowded_file"
_TOP_MONTHS_COL = "_main_months"


class MonthlyTable(PartitionedTable):
    """A table partitioned by `pickup_month`; the month `None` represents a null pickup time."""

    column = MONTH
    months = PartitionedTable.partitions
    replace_months = PartitionedTable.replace_partitions

    def replace_with_trips(self, trips: DataFrame) -> None:
        """Overwrite the table, partitioning by month. `trips` must be read directly from files."""
        bucketed_df = bucket_rare_months(
            trips.withColumn(MONTH, month_label(PICKUP)), trips
        )
        with self.change() as txn:
            self.stage_whole(txn, bucketed_df)
            self._restore_months(txn)

    def gather_strays(self, txn: Transaction) -> None:
        """Restore the months replaced by `bucket_rare_months`, then compact small files."""
        self._restore_months(txn)
        super().gather_strays(txn)

    def _restore_months(self, txn: Transaction) -> None:
        if _OVERFLOW_PARTITION in MonthlyTable(self.spark, txn.path).months():
            self._refile(txn, [_OVERFLOW_PARTITION], month_label(PICKUP))


month_folder = MonthlyTable.folder
in_months = MonthlyTable.among


def bucket_rare_months(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Route rare months to one overflow partition for large files that span too many months.

    A task that reaches the open file limit sorts its remaining rows, and a split cannot be smaller
    than a row group. With rare months in one partition, a task can stream a row group of any size.
    Stage the result and call `MonthlyTable.gather_strays` in the same transaction.

    `df` must derive from `source_df` without a join or shuffle. Months are counted on `source_df`,
    which requires scanning the pickup timestamps in its large files.
    """
    spark = df.sparkSession
    top_months_df = _top_months_of_high_fanout_files(source_df)
    high_fanout_files = top_months_df.collect()
    if not high_fanout_files:
        return df
    lookup_df = broadcast_if_small(
        spark.createDataFrame(high_fanout_files, top_months_df.schema),
        len(high_fanout_files),
    )
    is_rare_month = ~F.exists(
        _TOP_MONTHS_COL, lambda month: month.eqNullSafe(F.col(MONTH))
    )
    return (
        df.withColumn(_FILE_COL, F.input_file_name())
        .join(lookup_df, _FILE_COL, "left")
        .withColumn(
            MONTH, F.when(is_rare_month, _OVERFLOW_PARTITION).otherwise(F.col(MONTH))
        )
        .select(*map(quoted, df.columns))
    )


def _top_months_of_high_fanout_files(trips: DataFrame) -> DataFrame:
    """For each large file that would hit the open file limit, list the months given a writer."""
    limit = open_file_limit(trips.sparkSession)
    keys = F.input_file_name().alias(_FILE_COL), F.trunc(
        F.to_date(PICKUP), "month"
    ).alias(MONTH)
    row_counts = (
        _filter_large_files(trips).select(*keys).groupBy(_FILE_COL, MONTH).count()
    )
    month_counts = F.collect_list(F.struct("count", month_label(MONTH).alias(MONTH)))
    file_stats = row_counts.groupBy(_FILE_COL).agg(
        month_counts.alias("months"), F.sum("count").alias("n_rows")
    )
    # The overflow partition needs one more writer, and a task sorts as soon as it hits the limit.
    largest_months = F.slice(F.sort_array("months", asc=False), 1, max(limit - 2, 0))
    top_months = F.filter(
        largest_months,
        lambda month: month["count"] >= RARE_PARTITION_RATIO * F.col("n_rows"),
    )
    return file_stats.where(F.size("months") >= limit).select(
        _FILE_COL, top_months[MONTH].alias(_TOP_MONTHS_COL)
    )


def _filter_large_files(trips: DataFrame) -> DataFrame:
    """Prune files that fit in a small split from the scan, if file size metadata is available."""
    try:
        file_size = trips.metadataColumn("_metadata")["file_size"]
    except AnalysisException:
        return trips
    return trips.where(file_size > small_split_bytes(trips.sparkSession))
