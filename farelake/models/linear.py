"""Trip-level generalised linear models: features, training, persistence and scoring.

Models are fitted with MLlib. A fitted model reduces to a few small lookup tables, so it is saved as
JSON and applied as a column expression, without building a feature vector for every trip.
"""

import json
import math
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import HOURS_PER_DAY
from farelake.functions.logic import double_array, first_match
from farelake.schema import HOUR, IS_WEEKEND
from farelake.sources.location import Location
from farelake.sources.scratch import checkpoint_with_metrics
from farelake.sources.store import TransactionalStore

MODEL_FILE = "model.json"

# Bin width for log-transformed features. Trips in the same bin become one weighted training row.
_BIN_WIDTH = 0.25

# Vendor and rate codes 1-6 map to levels 0-5. Unknown and null codes use the next two levels.
_OTHER_CODE, _NO_CODE = 6, 7

# Fourier harmonics used to model daily seasonality, in cycles per day.
_DAILY_HARMONICS = (1, 2, 3)


@dataclass(frozen=True)
class _Term:
    """A model term with one coefficient per zero-based `level`, multiplied by `factor`.

    The coefficients are a linear combination of the columns of `basis` (one row per level).
    """

    level: Column
    basis: np.ndarray
    factor: Column

    def features(self) -> Column:
        return F.transform(
            double_array(self.basis)[self.level], lambda x: x * self.factor
        )

    def value(self, coefficients: list[float]) -> Column:
        return double_array(coefficients)[self.level] * self.factor


def _daily_fourier_basis() -> np.ndarray:
    """Build a Fourier basis with a row per weekday hour, followed by a row per weekend hour."""
    angles = (
        np.outer(np.arange(HOURS_PER_DAY), _DAILY_HARMONICS) * 2 * np.pi / HOURS_PER_DAY
    )
    basis = np.hstack([np.sin(angles), np.cos(angles)])
    weekend_basis = np.hstack([basis, np.ones((HOURS_PER_DAY, 1))])
    return np.block(
        [[basis, np.zeros_like(weekend_basis)], [basis, weekend_basis]]
    ).round(12)


@dataclass(frozen=True)
class TripModel:
    """A GLM over numeric `quantities`, weekday and weekend time of day, and `categories`.

    Numeric features are log-transformed without clipping. The first is piecewise linear, with
    breakpoints at `knots` and linear extrapolation past the last. Each category adjusts both the
    intercept and that feature's slope, so the model can fit flat rates as well as metered fares.
    A `binary` model predicts a probability.
    """

    quantities: tuple[str, ...]
    knots: tuple[float, ...]
    categories: tuple[str, ...]
    binary: bool = False

    def train(self, trips: DataFrame, label: Column, path: str) -> None:
        """Train on `trips` to predict `label` and save to `path`, overwriting any existing model.

        If `trips` is empty or a binary label has only one class, fitting is skipped and the saved
        model predicts null.
        """
        bins, metrics = checkpoint_with_metrics(
            self._cells(trips, label.cast("double")),
            F.sum("weight").alias("trips"),
            ((F.min("label") < 1) & (F.max("label") > 0)).alias("both_outcomes"),
        )
        model = {"training_trips": metrics["trips"] or 0}
        if metrics["both_outcomes" if self.binary else "trips"]:
            model |= self._fit(bins, metrics["trips"])
        with TransactionalStore(trips.sparkSession, path).change() as transaction:
            transaction.replaces.add(MODEL_FILE)
            file = Location.of(trips.sparkSession, transaction.path) / MODEL_FILE
            file.write_text(json.dumps(model, indent=1))

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        """Add a `prediction` column using the model saved at `path`. Does not shuffle."""
        file = Location.of(trips.sparkSession, path) / MODEL_FILE
        if not file.exists():
            raise FileNotFoundError(f"no model is stored at {path}")
        model = json.loads(file.read_text())
        if "terms" not in model:
            return trips.withColumn("prediction", F.lit(None).cast("double"))

        values = (
            term.value(model["terms"][name]) for name, term in self._terms().items()
        )
        score = sum(values, F.lit(model["intercept"]))
        prediction = 1 / (1 + F.exp(-score)) if self.binary else score
        inputs = self._logarithms() | self._levels()
        return (
            trips.withColumns(inputs).withColumn("prediction", prediction).drop(*inputs)
        )

    def _logarithms(self) -> dict[str, Column]:
        return {f"log_{name}": F.log1p(name) for name in self.quantities}

    def _levels(self) -> dict[str, Column]:
        levels = {
            "time_level": F.col(HOUR) + HOURS_PER_DAY * F.col(IS_WEEKEND).cast("int")
        }
        for name in self.categories:
            code = F.col(name)
            cases = (code.isNull(), _NO_CODE), (code.between(1, _OTHER_CODE), code - 1)
            levels[f"{name}_level"] = first_match(cases, _OTHER_CODE).cast("int")
        return levels

    def _terms(self) -> dict[str, _Term]:
        primary_feature = F.col(f"log_{self.quantities[0]}")
        one = F.lit(1.0)
        features = {name: F.col(f"log_{name}") for name in self.quantities}
        for knot in self.knots:
            features[f"beyond {knot}"] = F.greatest(
                primary_feature - math.log1p(knot), F.lit(0.0)
            )
        terms = {
            name: _Term(F.lit(0), np.ones((1, 1)), col)
            for name, col in features.items()
        }
        terms["time"] = _Term(F.col("time_level"), _daily_fourier_basis(), one)
        for name in self.categories:
            level = F.col(f"{name}_level")
            dummy_encoding = np.eye(_NO_CODE + 1)[:, 1:]
            terms[name] = _Term(level, dummy_encoding, one)
            terms[f"{name} slope"] = _Term(level, dummy_encoding, primary_feature)
        return terms

    def _cells(self, trips: DataFrame, label: Column) -> DataFrame:
        log_features = self._logarithms()
        levels = self._levels()
        bin_keys = (F.floor(F.col(name) / _BIN_WIDTH) for name in log_features)
        bins = (
            trips.withColumns(log_features | levels)
            .groupBy(*levels, *bin_keys)
            .agg(
                F.count("*").alias("weight"),
                F.avg(label).alias("label"),
                *(F.avg(name).alias(name) for name in log_features),
            )
        )
        features = array_to_vector(
            F.concat(*(term.features() for term in self._terms().values()))
        )
        return bins.select("weight", "label", features.alias("features"))

    def _fit(self, bins: DataFrame, n_trips: int) -> dict[str, Any]:
        # Drop zero-variance features, such as unused codes, which would make the system singular.
        stddevs = bins.agg(Summarizer.std(F.col("features"))).first()[0].toArray()
        selected_indices = np.flatnonzero(stddevs).tolist() or [0]
        slicer = VectorSlicer(
            inputCol="features", outputCol="varying", indices=selected_indices
        )
        model = GeneralizedLinearRegression(
            family="binomial" if self.binary else "gaussian",
            featuresCol="varying",
            weightCol="weight",
            # An L2 penalty with the weight of one trip stabilizes underdetermined coefficients.
            regParam=max(1 / n_trips, 1e-7),
            tol=1e-2,
        ).fit(slicer.transform(bins))
        coefficients = np.zeros(len(stddevs))
        coefficients[selected_indices] = model.coefficients.toArray()

        terms = self._terms()
        end_offsets = np.cumsum([term.basis.shape[1] for term in terms.values()])
        weights = dict(
            zip(terms, np.split(coefficients, end_offsets[:-1]), strict=True)
        )
        level_coefs = {
            name: (term.basis @ weights[name]).tolist() for name, term in terms.items()
        }
        return {"intercept": model.intercept, "terms": level_coefs}
