"""Tests for model accuracy on held-out data and for target leakage."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.datasets import raw_trips, silver_trips
from farelake.models import anomalies, clusters, tipping
from farelake.models.quotes import DURATION_REGRESSOR, FARE_REGRESSOR
from farelake.operators.cleaning import clean
from farelake.period import Period
from farelake.schema import (
    TOTAL_AMOUNT,
    DISTANCE,
    DROPOFF,
    DURATION,
    FARE,
    MONTH,
    PICKUP,
    ROUTE,
    SPEED,
    TIP,
    TIP_PCT,
)
from farelake.sources.named import NamedTables
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.records import trip

HISTORY = Period(date(2024, 1, 1), date(2024, 2, 22))


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


@pytest.fixture
def january(spark, sample_dir):
    return silver_trips(spark, sample_dir).where(F.col(MONTH) == "2024-01")


@pytest.fixture
def february(spark, sample_dir):
    return silver_trips(spark, sample_dir).where(F.col(MONTH) == "2024-02")


@pytest.mark.parametrize(
    "quote, allowed_share", [(FARE_REGRESSOR, 0.2), (DURATION_REGRESSOR, 0.4)]
)
def test_regressor_beats_median_without_leakage(
    january, february, model_path, quote, allowed_share
):
    quote.train(january, model_path)
    scored_df = quote.predict(february, model_path)
    scored_pdf = scored_df.toPandas()
    median = january.select(quote.target).toPandas()[quote.target].median()
    model_mae = (scored_pdf[quote.output] - scored_pdf[quote.target]).abs().mean()
    baseline_mae = (median - scored_pdf[quote.target]).abs().mean()
    assert model_mae <= allowed_share * baseline_mae
    report = quote.evaluate(scored_df, january)
    assert (report.model, report.baseline) == pytest.approx((model_mae, baseline_mae))

    masked_columns = dict.fromkeys(
        (FARE, TIP, TIP_PCT, TOTAL_AMOUNT, DURATION, SPEED), F.lit(1.0)
    )
    masked_scored_df = quote.predict(
        february.withColumns(masked_columns).drop(DROPOFF), model_path
    )
    assert_same_rows(
        masked_scored_df.select(quote.output), scored_df.select(quote.output)
    )


@pytest.mark.parametrize(
    "query, target", [("fare_model", FARE), ("duration_model", DURATION)]
)
def test_every_holdout_trip_has_finite_positive_prediction(
    spark, result, data_dir, target
):
    holdout_df = silver_trips(spark, data_dir).where(F.col(MONTH) == "2024-02")
    expected_df = holdout_df.select(PICKUP, *ROUTE, DISTANCE, target)
    assert_same_rows([row[:-1] for row in result.rows], expected_df)
    assert all(0 < row[-1] < 1e6 for row in result.rows)


@pytest.mark.parametrize("quote", [FARE_REGRESSOR, DURATION_REGRESSOR])
def test_predictions_increase_monotonically_with_distance(
    january, silver, model_path, quote
):
    quote.train(january, model_path)
    trips = silver(
        trip(miles=miles, seconds=14_000) for miles in (0.01, 0.09, 30, 60, 120, 190)
    )
    predictions = [
        row[-1] for row in quote.predict(trips, model_path).orderBy(DISTANCE).collect()
    ]
    assert (np.diff(predictions) > 0).all() and predictions[-1] > 1.5 * predictions[3]


def test_null_and_unknown_rate_codes_are_separate_categories(silver, model_path):
    fares = {1: 10, 99: 40, None: 80}
    trips = silver(
        [trip(tariff=rate_code, fare=fare) for rate_code, fare in fares.items()] * 100
    )
    FARE_REGRESSOR.train(trips, model_path)
    for row in FARE_REGRESSOR.predict(trips, model_path).collect():
        assert row.predicted_fare == pytest.approx(row.fare_amount, rel=0.05)


def test_predict_with_single_training_row_empty_training_set_or_missing_model(
    silver, model_path
):
    unseen_df = silver([trip(miles=150, seconds=9000, tariff=None, vendor=None)])
    FARE_REGRESSOR.train(silver([trip(fare=12)]), model_path)
    assert FARE_REGRESSOR.predict(unseen_df, model_path).first()[-1] == pytest.approx(
        12
    )
    FARE_REGRESSOR.train(silver([]), model_path)
    assert FARE_REGRESSOR.predict(unseen_df, model_path).first()[-1] is None
    with pytest.raises(FileNotFoundError):
        FARE_REGRESSOR.predict(unseen_df, f"{model_path}-mistyped")


def test_tip_classifier_meets_auc_threshold_without_leakage(
    january, february, model_path
):
    tipping.train(january, model_path)
    scored_df = tipping.predict(february, model_path)
    scored_pdf = scored_df.toPandas()
    auc = brute_force.compute_roc_auc(
        scored_pdf.high_tip, scored_pdf.high_tip_probability
    )
    assert auc >= 0.75
    assert (
        abs(scored_pdf.high_tip_probability.mean() - scored_pdf.high_tip.mean()) <= 0.04
    )
    assert tipping.evaluate(scored_df).auc == pytest.approx(auc, abs=1e-3)

    masked_df = february.withColumns(
        {name: F.col(name) * 0 for name in (TIP, TIP_PCT, TOTAL_AMOUNT)}
    )
    masked_scored_df = tipping.predict(masked_df, model_path)
    assert_same_rows(masked_scored_df.drop("high_tip"), scored_df.drop("high_tip"))


@pytest.mark.parametrize("query", ["tip_model"])
def test_every_holdout_card_trip_has_tip_probability(spark, result, data_dir):
    holdout_df = silver_trips(spark, data_dir).where(
        "pickup_month = '2024-02' AND payment_type = 1 AND abs(tip_pct) < double('inf')"
    )
    expected_df = holdout_df.select(PICKUP, *ROUTE, FARE, F.col(TIP_PCT) >= 20)
    assert_same_rows(result.without(tipping.PROBABILITY_COL).rows, expected_df)
    assert all(0 <= row.high_tip_probability <= 1 for row in result.rows)


def test_tip_classifier_requires_both_classes_in_training_data(silver, model_path):
    high = trip(fare=10, tip=5)
    low = trip(fare=50, tip=0)
    tipping.train(silver([high, {**low, "payment_type": 2}]), model_path)
    assert tipping.predict(silver([high]), model_path).first()[-1] is None
    tipping.train(silver([high, low]), model_path)
    p_high, p_low = (
        row[-1] for row in tipping.predict(silver([high, low]), model_path).collect()
    )
    assert 1 >= p_high > p_low >= 0


def check_clusters(rows, pickups):
    """Validate clusters against `(zone, hour, trips)`; return the unexplained variance ratio."""
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for zone, hour, count in pickups:
        hourly_counts[zone][hour] += count
    eligible = {
        zone: counts
        for zone, counts in sorted(hourly_counts.items())
        if counts.sum() >= 50
    }
    rows = sorted(rows)
    assert [row[:3] for row in rows] == [
        (z, n.sum(), n.argmax()) for z, n in eligible.items()
    ]
    if not rows:
        return 0

    profiles = np.array([counts / counts.sum() for counts in eligible.values()])
    cluster_ids, first_indices, labels = np.unique(
        [row[3] for row in rows], return_index=True, return_inverse=True
    )
    assert list(cluster_ids) == [rows[i][0] for i in first_indices]
    assert len(cluster_ids) == min(4, len(np.unique(profiles, axis=0)))
    centroids = np.array(
        [profiles[labels == k].mean(axis=0) for k in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(labels)), labels]
    assert (assigned_dist <= distances.min(axis=1) + 1e-9).all()
    return (assigned_dist**2).sum() / max(
        ((profiles - profiles.mean(axis=0)) ** 2).sum(), 1e-12
    )


def test_clustering_caps_k_at_distinct_profiles_and_saves_centroids(
    spark, silver, model_path
):
    pickups = [(1, 8, 50), (2, 8, 70), (3, 8, 25), (3, 22, 25), (4, 22, 49)]
    trips = silver(
        trip(f"2024-01-10 {h:02}:00", origin=z) for z, h, n in pickups for _ in range(n)
    )
    rows = clusters.cluster_zones(clusters.hourly_shares(trips), model_path).collect()
    assert check_clusters(rows, pickups) == 0
    centroids = sorted(NamedTables(spark, model_path).load("centres").collect())
    assert [
        (cluster, size, centroid[8], centroid[22])
        for cluster, size, centroid in centroids
    ] == [
        (1, 2, 1.0, 0.0),
        (3, 1, 0.5, 0.5),
    ]


@pytest.mark.parametrize("query", ["trip_anomaly_scores"])
def test_every_trip_has_finite_anomaly_score(spark, result, data_dir):
    assert len(result.rows) == silver_trips(spark, data_dir).count()
    assert all(0 <= row.anomaly_score < 1e6 for row in result.rows)


def test_anomaly_scoring_falls_back_to_coarser_peer_groups(
    spark, sample_dir, silver, model_path
):
    normal_df = silver_trips(spark, sample_dir)
    anomalies.fit_baselines(normal_df, model_path)
    # Synthetic anomalies.
    outliers = [
        trip(fare=999, miles=0.001, seconds=283 * 60, origin=zone)
        for zone in (132, 900)
    ]
    outliers += [trip(fare=950, tariff=rate_code) for rate_code in (4, 44)]
    assert all(
        row.is_suspicious
        for row in anomalies.score_trips(silver(outliers), model_path).collect()
    )
    scored_df = anomalies.score_trips(normal_df, model_path)
    assert scored_df.where(
        "detour_deviation + fare_deviation + pace_deviation IS NULL"
    ).isEmpty()


# Synthetic anomalies, keyed by the signal expected to detect them.
FAULTS = {
    "fare": {FARE: "fare_amount * 4"},
    "pace": {DROPOFF: f"{PICKUP} + ({DROPOFF} - {PICKUP}) * 6"},
    "tip": {TIP: "fare_amount * 3"},
    "detour": {
        DISTANCE: "trip_distance * 6",
        FARE: "fare_amount * 4",
        DROPOFF: f"{PICKUP} + ({DROPOFF} - {PICKUP}) * 3",
    },
}


@pytest.mark.parametrize("signal", FAULTS)
def test_detects_anomalies_injected_into_training_data(
    spark, sample_dir, model_path, signal
):
    is_injected = f"second({PICKUP}) = 0"
    overrides = {
        name: F.expr(f"if({is_injected}, {expr}, {name})")
        for name, expr in FAULTS[signal].items()
    }
    trips = clean(raw_trips(spark, sample_dir).withColumns(overrides))
    anomalies.fit_baselines(trips, model_path)
    scored_df = anomalies.score_trips(trips, model_path)
    scored_pdf = scored_df.withColumn("planted", F.expr(is_injected)).toPandas()

    assert (
        brute_force.compute_roc_auc(scored_pdf.planted, scored_pdf.anomaly_score) >= 0.9
    )
    assert scored_pdf[scored_pdf.planted].main_signal.mode()[0] == signal
    assert scored_pdf[~scored_pdf.planted].is_suspicious.mean() <= 0.02
