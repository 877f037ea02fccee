"""High-tip classifier for card trips. Cash trips are excluded as their tips are not recorded."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import is_finite
from farelake.functions.labels import CARD
from farelake.models.linear import TripModel
from farelake.operators import ranks
from farelake.schema import (
    DISTANCE,
    DURATION,
    FARE,
    HOUR,
    IS_WEEKEND,
    PAYMENT,
    PICKUP,
    ROUTE,
    RATE_CODE,
    TIP_PCT,
    VENDOR,
)

log = logging.getLogger(__name__)

HIGH_TIP_PCT = 20
PROBABILITY_COL = "high_tip_probability"

# Never use the total amount as a feature: it includes the tip and would cause target leakage.
_MODEL = TripModel(
    quantities=(FARE, DISTANCE, DURATION),
    knots=(10, 30),
    categories=(VENDOR, RATE_CODE),
    binary=True,
)

# The silver columns required for training and prediction.
INPUT_COLUMNS = (
    *(PICKUP, *ROUTE, PAYMENT, TIP_PCT, HOUR, IS_WEEKEND),
    *(*_MODEL.quantities, *_MODEL.categories),
)
_AUC_BINS = 10_000


@dataclass(frozen=True)
class RankingMetrics:
    """ROC AUC (ties count as half), mean predicted probability and observed high-tip rate."""

    auc: float | None
    mean_probability: float | None
    high_tip_share: float | None


def _label_card_trips(silver: DataFrame) -> DataFrame:
    card_trips = silver.where((F.col(PAYMENT) == CARD) & is_finite(F.col(TIP_PCT)))
    return card_trips.withColumn("high_tip", F.col(TIP_PCT) >= HIGH_TIP_PCT)


def train(silver: DataFrame, path: str) -> None:
    """Train on the card trips in `silver` and save the model to `path`."""
    _MODEL.train(_label_card_trips(silver), F.col("high_tip"), path)


def predict(silver: DataFrame, path: str) -> DataFrame:
    """Return each card trip with its `high_tip` label and the saved model's probability."""
    predictions = _MODEL.predict(_label_card_trips(silver), path)
    return predictions.select(
        PICKUP, *ROUTE, FARE, "high_tip", F.col("prediction").alias(PROBABILITY_COL)
    )


def evaluate(predictions: DataFrame) -> RankingMetrics:
    """Compute and log ranking metrics for the output of `predict`, using a score histogram."""
    score_bin = F.floor(F.col(PROBABILITY_COL) * _AUC_BINS).alias("step")
    histogram = predictions.groupBy(score_bin).agg(
        F.count_if("high_tip").alias("high"),
        F.count_if(~F.col("high_tip")).alias("low"),
        F.sum(PROBABILITY_COL).alias("expected"),
    )
    cumulative_counts = ranks.with_cumulative_counts_unbucketed(
        histogram, [], "step", ["low"]
    )
    negative_share_below = F.try_divide(
        F.col("low_upto") - F.col("low") / 2, "low_total"
    )
    n_trips = F.sum("high") + F.sum("low")
    summary = cumulative_counts.where(F.col("step").isNotNull()).agg(
        F.try_divide(F.sum(F.col("high") * negative_share_below), F.sum("high")),
        F.sum("expected") / n_trips,
        F.sum("high") / n_trips,
    )
    metrics = RankingMetrics(*summary.first())
    log.info("%s: %s", PROBABILITY_COL, metrics)
    return metrics
