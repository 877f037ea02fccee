"""Stored random samples of trips for exploratory analysis without a full scan."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.operators import measures
from farelake.operators.joins import create_label_df
from farelake.operators.measures import FARES, coalesce_zero
from farelake.schema import MONTH, TRIPS
from farelake.sources.monthly import MonthlyTable


def store_sample(silver: DataFrame, path: str, one_in: int = 10, seed: int = 0) -> None:
    """Overwrite the table at `path` with a Bernoulli sample of trips at rate `1 / one_in`.

    Each row is sampled independently, including duplicates. The table metadata records the
    sampling rate and source months, so months with no sampled rows still appear in estimates.
    """
    observation = Observation()
    trips = silver.observe(observation, F.collect_set(MONTH).alias("months"))
    table = MonthlyTable(silver.sparkSession, path)
    with table.change() as transaction:
        table.stage_whole(transaction, trips.sample(1 / one_in, seed))
        transaction.notes.update(
            one_in=one_in, months=sorted(observation.get["months"])
        )


def estimate_monthly_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Estimate monthly trips, revenue and mean fare using only the stored sample."""
    table = MonthlyTable(spark, path)
    metadata = table.notes()
    sample_totals = measures.aggregate_totals(table.read(), [MONTH])
    months = create_label_df(spark, MONTH, metadata["months"])
    return months.join(sample_totals, MONTH, "left").select(
        MONTH,
        coalesce_zero(TRIPS).alias("sample_trips"),
        (coalesce_zero(TRIPS) * metadata["one_in"]).alias("est_trips"),
        (coalesce_zero(FARES.cents) * metadata["one_in"] / 100).alias("est_revenue"),
        FARES.mean.alias("est_avg_fare"),
    )
