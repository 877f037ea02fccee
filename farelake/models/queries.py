"""Queries that train and apply each model on the cleaned trips in `data_dir`.

Trip models are trained on the first accepted month and evaluated on the second. Models are saved to
the session's shared scratch directory, and their evaluation metrics are logged.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import silver_trips
from farelake.models import anomalies, clusters, forecast, tipping
from farelake.models.quotes import DURATION_REGRESSOR, FARE_REGRESSOR, TripRegressor
from farelake.operators.cleaning import DEFAULT_RULES
from farelake.period import Period
from farelake.schema import MONTH
from farelake.sources.monthly import MonthlyTable
from farelake.sources.scratch import checkpoint, scratch_path


def _load_train_test_trips(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> list[DataFrame]:
    """Split trips by month, materializing `columns` in one scan since each month is read twice."""
    table = MonthlyTable(spark, scratch_path(spark, "examples"))
    table.replace(silver_trips(spark, data_dir).select(*columns, MONTH))
    return [table.read([month]) for month in DEFAULT_RULES.months]


def _fit_and_evaluate(
    spark: SparkSession, data_dir: str, regressor: TripRegressor
) -> DataFrame:
    train_trips, test_trips = _load_train_test_trips(spark, data_dir, regressor.inputs)
    path = scratch_path(spark, "model")
    regressor.train(train_trips, path)
    predictions = regressor.predict(test_trips, path)
    regressor.evaluate(predictions, train_trips)
    return predictions


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual fare for each trip in the second month."""
    return _fit_and_evaluate(spark, data_dir, FARE_REGRESSOR)


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration for each trip in the second month."""
    return _fit_and_evaluate(spark, data_dir, DURATION_REGRESSOR)


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a high tip for each card trip in the second month."""
    train_trips, test_trips = _load_train_test_trips(
        spark, data_dir, tipping.INPUT_COLUMNS
    )
    path = scratch_path(spark, "model")
    tipping.train(train_trips, path)
    predictions = tipping.predict(test_trips, path)
    tipping.evaluate(predictions)
    return predictions


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the last accepted week from the preceding weeks."""
    period = DEFAULT_RULES.period
    history = Period(period.first, period.last - timedelta(weeks=1))
    predictions = checkpoint(
        forecast.forecast_week(silver_trips(spark, data_dir), history)
    )
    forecast.evaluate(predictions)
    return predictions.drop(forecast.BASELINE_COL)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by hourly demand profile, excluding low-volume zones."""
    profiles = clusters.hourly_shares(silver_trips(spark, data_dir))
    return clusters.cluster_zones(profiles, scratch_path(spark, "model"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned trip for anomalies that may indicate a faulty meter or fraud."""
    silver = silver_trips(spark, data_dir)
    path = scratch_path(spark, "model")
    anomalies.fit_baselines(silver, path)
    return anomalies.score_trips(silver, path)
