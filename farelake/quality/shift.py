"""Distribution drift of each trip measure between two months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import is_finite
from farelake.operators import ranks
from farelake.operators.joins import create_label_df
from farelake.schema import MONTH, TRIP_MEASURES


def compute_distribution_drift(
    silver: DataFrame, before_month: str, after_month: str
) -> DataFrame:
    """Return each measure's count and mean in both months, and the drift between them.

    `max_gap` is the exact Kolmogorov-Smirnov distance: the maximum absolute difference between
    the two months' empirical CDFs. It is null if either month has no values.
    """
    count_cols = ["n_before", "n_after"]
    value_counts = (
        silver.where(F.col(MONTH).isin(before_month, after_month))
        .withColumns(
            {
                "is_before": F.col(MONTH) == before_month,
                "is_after": F.col(MONTH) == after_month,
            }
        )
        .unpivot(["is_before", "is_after"], list(TRIP_MEASURES), "measure", "value")
        .groupBy("measure", "value")
        .agg(
            F.count_if("is_before").alias("n_before"),
            F.count_if("is_after").alias("n_after"),
        )
        .where(is_finite(F.col("value")))
    )

    def weighted_mean(count_col: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(count_col)), F.sum(count_col))

    def empirical_cdf(count_col: str) -> Column:
        return F.try_divide(f"{count_col}_upto", f"{count_col}_total")

    drift_df = (
        ranks.with_cumulative_counts(value_counts, ["measure"], "value", count_cols)
        .groupBy("measure")
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in count_cols),
            weighted_mean("n_before").alias("mean_before"),
            weighted_mean("n_after").alias("mean_after"),
            F.max(F.abs(empirical_cdf("n_before") - empirical_cdf("n_after"))).alias(
                "max_gap"
            ),
        )
    )
    all_measures = create_label_df(silver.sparkSession, "measure", TRIP_MEASURES)
    return all_measures.join(drift_df, "measure", "left").fillna(0, count_cols)
