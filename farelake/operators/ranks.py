"""Exact order statistics without shuffling all of a group's rows to a single task.

Rows are first reduced to a histogram of `(group, value, count)`. Cumulative counts over the
histogram then give the value at any rank within the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.sources.scratch import checkpoint

COUNT = "n"

# Values are bucketed on a log scale: a bucket spans under half a percent of its magnitude,
# and fewer than 400,000 buckets cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 256


def histogram(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Count the rows for each value within each group, as column `n`."""
    return df.groupBy(*keys, value).agg(F.count("*").alias(COUNT))


def with_cumulative_counts_unbucketed(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_columns: Sequence[str] = (COUNT,),
) -> DataFrame:
    """Add each group's inclusive cumulative count `<count>_upto` and its total `<count>_total`.

    A group's histogram is a single window partition, so use this only for values with bounded
    cardinality, such as whole cents or seconds within the limits of the cleaning rules.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return histogram_df.withColumns(
        {f"{name}_upto": F.sum(name).over(running_window) for name in count_columns}
        | {f"{name}_total": F.sum(name).over(group_window) for name in count_columns}
    )


def with_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_columns: Sequence[str] = (COUNT,),
) -> DataFrame:
    """Like `with_cumulative_counts_unbucketed`, but for any number of distinct finite values.

    Each group is bucketed by value range. Cumulative counts are computed per bucket in parallel,
    and only the bucket totals go through the group window, to give each bucket its offset. Both
    steps read the histogram, so it is checkpointed rather than computed twice.
    """
    signed_log = F.signum(value) * F.log1p(F.abs(value))
    # A struct key is never null, so the join below preserves groups with null keys.
    bucket_key = F.struct(
        *keys, F.floor(signed_log * _BUCKETS_PER_LOG_UNIT).alias("number")
    )
    bucketed_df = checkpoint(histogram_df.withColumn("slice", bucket_key))
    local_counts = with_cumulative_counts_unbucketed(
        bucketed_df, ["slice"], value, count_columns
    )

    buckets = bucketed_df.groupBy("slice").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    buckets = with_cumulative_counts_unbucketed(
        buckets, [f"slice.{name}" for name in keys], "slice.number", count_columns
    )
    total_columns = [f"{name}_total" for name in count_columns]
    offsets = buckets.select(
        "slice",
        *total_columns,
        *(
            (F.col(f"{name}_upto") - F.col(name)).alias(f"{name}_offset")
            for name in count_columns
        ),
    )
    cumulative = {
        f"{name}_upto": F.col(f"{name}_upto") + F.col(f"{name}_offset")
        for name in count_columns
    }
    joined_df = (
        local_counts.drop(*total_columns).join(offsets, "slice").withColumns(cumulative)
    )
    return joined_df.select(*histogram_df.columns, *cumulative, *total_columns)


def group_size() -> Column:
    """Aggregate a cumulative histogram to the number of rows in the group."""
    return F.max(f"{COUNT}_total")


def quantile(value: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the value at rank `ceil(n * percent / 100)`."""
    reaches_rank = F.col(f"{COUNT}_upto") * 100 >= F.col(f"{COUNT}_total") * percent
    return F.min(F.when(reaches_rank, F.col(value)))


def median(value: str) -> Column:
    """Aggregate a cumulative histogram to the middle value, or the mean of the middle two."""
    exceeds_half = F.col(f"{COUNT}_upto") * 2 > F.col(f"{COUNT}_total")
    return (quantile(value, 50) + F.min(F.when(exceeds_half, F.col(value)))) / 2
