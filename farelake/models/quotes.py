"""Fare and duration regression using features available at pickup time."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import to_cents
from farelake.models.linear import TripModel
from farelake.operators import ranks
from farelake.schema import (
    DISTANCE,
    DURATION,
    FARE,
    HOUR,
    IS_WEEKEND,
    PICKUP,
    ROUTE,
    RATE_CODE,
)

log = logging.getLogger(__name__)

_PICKUP_MODEL = TripModel(
    quantities=(DISTANCE,), knots=(1, 3, 8), categories=(RATE_CODE,)
)


@dataclass(frozen=True)
class RegressionErrors:
    """Mean absolute errors of the model and of a baseline that predicts the training median."""

    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class TripRegressor:
    """A regressor for the silver column `target` that writes predictions to the column `output`.

    The target is log-transformed, which keeps predictions positive and limits the influence of
    outliers such as fares inflated by a faulty meter.
    """

    target: str
    output: str

    @property
    def inputs(self) -> list[str]:
        """The silver columns required for training, prediction and evaluation."""
        return [PICKUP, *ROUTE, DISTANCE, RATE_CODE, HOUR, IS_WEEKEND, self.target]

    def train(self, silver: DataFrame, path: str) -> None:
        """Train on `silver` and save the model to `path`."""
        _PICKUP_MODEL.train(silver, F.log(self.target), path)

    def predict(self, silver: DataFrame, path: str) -> DataFrame:
        """Return each trip's pickup time, route, distance, and actual and predicted values."""
        prediction = F.exp("prediction").alias(self.output)
        return _PICKUP_MODEL.predict(silver, path).select(
            PICKUP, *ROUTE, DISTANCE, self.target, prediction
        )

    def evaluate(
        self, predictions: DataFrame, train_trips: DataFrame
    ) -> RegressionErrors:
        """Compute and log the MAE of `predictions` and of the training-median baseline."""
        histogram = ranks.histogram(
            train_trips, [], to_cents(F.col(self.target)).alias("cents")
        )
        median = ranks.with_cumulative_counts_unbucketed(histogram, [], "cents").agg(
            ranks.median("cents") / 100
        )
        prediction_cols = F.col(self.output), F.lit(median.first()[0])
        mae = predictions.agg(
            *(F.avg(F.abs(col - F.col(self.target))) for col in prediction_cols)
        )
        metrics = RegressionErrors(*mae.first())
        log.info("%s: %s", self.output, metrics)
        return metrics


FARE_REGRESSOR = TripRegressor(FARE, "predicted_fare")
DURATION_REGRESSOR = TripRegressor(DURATION, "predicted_duration_min")
