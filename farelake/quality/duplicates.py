"""Full-row comparisons: exact deduplication and snapshot diffs.

Grouping treats null as equal to null, NaN as equal to NaN and -0.0 as equal to 0.0, which is the
intended behavior. Duplicates are counted before the shuffle, so heavily duplicated rows are cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import in_periods
from farelake.functions.exact import ExactAggregate
from farelake.period import Period
from farelake.schema import FARE, TRIP_KEY, PICKUP, quoted


def collapse_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate `rows`, adding a `copies` column with each record's occurrence count."""
    return rows.groupBy(*map(quoted, rows.columns)).agg(F.count("*").alias("copies"))


def diff_snapshots(old: DataFrame, new: DataFrame, period: Period) -> DataFrame:
    """Return one row per trip key added, removed or changed in `new`, for pickups in `period`.

    A key has changed if its records differ in any column or in their duplicate counts.
    """
    record_counts = (
        old.withColumn("is_new", F.lit(False))
        .unionByName(new.withColumn("is_new", F.lit(True)))
        .where(in_periods(PICKUP, [period]))
        .groupBy(*map(quoted, old.columns))
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
    )

    old_fares = ExactAggregate(FARE, "old_fare")
    new_fares = ExactAggregate(FARE, "new_fare")
    key_summary = record_counts.groupBy(*TRIP_KEY).agg(
        F.bool_or(F.col("n_old") != F.col("n_new")).alias("differs"),
        F.sum("n_old").alias("old_rows"),
        F.sum("n_new").alias("new_rows"),
        old_fares.of_repeated(F.col("n_old")),
        new_fares.of_repeated(F.col("n_new")),
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_summary.where("differs").select(
        *TRIP_KEY,
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        old_fares.rounded_total.alias("old_fare"),
        new_fares.rounded_total.alias("new_fare"),
    )
