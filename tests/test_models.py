"""Tests for model accuracy on held-out days and for predictions with minimal training data."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from railpulse.models.alert_causes import predict_alert_causes
from railpulse.models.forecast import route_hour_forecast
from railpulse.models.stop_types import stop_delay_clusters
from railpulse.models.trip_outcomes import major_delay_risk, trip_end_delay_model
from railpulse.plans import models
from railpulse.plans.settings import DEFAULTS
from railpulse.sources.data_folder import read_trips
from tests.building import alert, make_alerts_df, at, rows, trip, make_trips_df
from tests.comparing import query_ground_truth

SPLIT_DAY = DEFAULTS.cutoff.date()


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def columns(records):
    return map(np.array, zip(*records))


def test_predicts_delay_and_risk_for_every_holdout_run(spark, data_dir):
    runs = [
        run
        for run in query_ground_truth("worst_delays_of_runs", data_dir)
        if run[0] >= SPLIT_DAY
    ]
    predictions = sorted(rows(models.trip_end_delay_model(spark, data_dir)))
    assert [row[:3] for row in predictions] == [
        (day, trip_id, max_delays[-1]) for day, trip_id, max_delays in runs
    ]
    assert all(np.isfinite(row[3]) for row in predictions)
    risks = sorted(rows(models.major_delay_risk(spark, data_dir)))
    outcomes = [
        (day, trip_id, max(max_delays) > 300)
        for day, trip_id, max_delays in runs
        if max_delays[0] <= 300
    ]
    assert [row[:3] for row in risks] == outcomes
    assert all(0 <= row[3] <= 1 for row in risks)


def test_forecasts_every_holdout_hour(spark, data_dir):
    hours = query_ground_truth("hourly_delay_shares", data_dir)
    result = sorted(rows(models.route_hour_forecast(spark, data_dir)))
    assert [row[:4] for row in result] == [
        hour for hour in hours if hour[1].date() >= SPLIT_DAY
    ]
    assert all(0 <= row[4] <= 1 for row in result)


def test_clusters_every_stop_with_enough_observations(spark, data_dir):
    result = sorted(rows(models.stop_delay_clusters(spark, data_dir)))
    assert [row[:5] for row in result] == query_ground_truth("stop_profiles", data_dir)
    assert all(row[5] in range(4) for row in result)


def test_predicts_cause_for_every_alert_outside_training_set(spark, data_dir):
    result = sorted(rows(models.alert_cause_model(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (alert_id, cause)
        for alert_id, cause, first_seen in query_ground_truth(
            "first_alert_causes", data_dir
        )
        if cause not in range(3, 13) or first_seen.date() >= SPLIT_DAY
    ]
    assert all(row[2] in range(3, 13) for row in result)


def test_end_delay_model_outperforms_median_baseline(spark, sample):
    runs = query_ground_truth("worst_delays_of_runs", sample)
    result = rows(models.trip_end_delay_model(spark, sample))
    _, _, actual, predicted = columns(result)
    median = np.median(
        [max_delays[-1] for day, _, max_delays in runs if day < SPLIT_DAY]
    )
    error, baseline_error = (
        np.minimum(abs(actual - p), 600).mean() for p in (predicted, median)
    )
    assert error < 0.35 * baseline_error


def test_fit_uses_all_training_runs_and_is_robust_to_outliers(spark, monkeypatch):
    original_fit = LinearRegression._fit
    training_counts = []

    def counting_fit(estimator, train_df):
        training_counts.append(train_df.filter("weight > 0").count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LinearRegression, "_fit", counting_fit)
    runs = [(-20, delay_change) for delay_change in [30] * 20 + [700, 86_400]] + [
        (0, 0)
    ]
    updates = [
        trip(
            trip_id=str(n),
            ingestion_ts=at(days=day, minutes=minutes),
            arrival_delay=delay,
        )
        for n, (day, delay_change) in enumerate(runs)
        for minutes, delay in ((0, 0), (10, delay_change))
    ]
    [(predicted,)] = rows(
        trip_end_delay_model(make_trips_df(spark, updates), SPLIT_DAY), "predicted_sec"
    )
    assert set(training_counts) == {22}
    assert predicted == pytest.approx(30, abs=1)


def test_major_delay_risk_has_high_auc(spark, sample):
    _, _, became_major, risk = columns(rows(models.major_delay_risk(spark, sample)))
    assert (risk[became_major, None] > risk[None, ~became_major]).mean() > 0.9


def test_forecast_outperforms_global_mean_baseline(spark, samples):
    data_dir = str(samples / "sf0.1")
    hours = query_ground_truth("hourly_delay_shares", data_dir)
    _, _, counts, shares = columns(hour for hour in hours if hour[1].date() < SPLIT_DAY)
    global_mean = np.average(shares, weights=counts)
    _, _, weights, actual, forecast = columns(
        rows(models.route_hour_forecast(spark, data_dir))
    )
    mse, baseline_mse = (
        np.average((actual - p) ** 2, weights=weights) for p in (forecast, global_mean)
    )
    assert mse < 0.9 * baseline_mse


def test_clusters_explain_most_variance_between_stops(spark, sample):
    _, *shares, labels = columns(rows(models.stop_delay_clusters(spark, sample)))
    profiles = np.stack(shares, axis=1)

    def compute_sse(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert profiles.sum(axis=1) == pytest.approx(1)
    assert set(labels) == {0, 1, 2, 3}
    assert sum(
        compute_sse(profiles[labels == c]) for c in range(4)
    ) < 0.45 * compute_sse(profiles)


def test_alert_cause_accuracy_on_holdout_set(spark, samples):
    result = rows(models.alert_cause_model(spark, str(samples / "sf0.1")))
    assert {predicted for _, _, predicted in result} <= set(range(3, 13))
    correct = [
        actual == predicted for _, actual, predicted in result if actual in range(3, 13)
    ]
    assert np.mean(correct) > 0.8


def test_predictions_have_no_target_leakage(spark, sample):
    """Runs on an unseen route with the same start but different outcomes get equal predictions."""
    paired_runs = [
        trip(trip_id=trip_id, route_id=None, arrival_delay=100)
        for trip_id in ("calm", "late")
    ]
    paired_runs += [
        trip(trip_id=trip_id, ingestion_ts=at(minutes=10), arrival_delay=delay)
        for trip_id, delay in (("calm", 0), ("late", 2**31 - 1))
    ]
    updates_df = read_trips(spark, sample).union(make_trips_df(spark, paired_runs))
    for model in (trip_end_delay_model, major_delay_risk):
        on_time, late = rows(
            model(updates_df, SPLIT_DAY).filter(col("trip_id").isin("calm", "late"))
        )
        assert on_time[2] != late[2] and on_time[3] == late[3]


@pytest.mark.parametrize(
    "training_days", [[], [-20]], ids=["no-example", "one-example"]
)
def test_models_predict_with_minimal_training_data(spark, training_days):
    days = [*training_days, 0]
    times = [at(days=day, minutes=minutes) for day in days for minutes in (0, 10)]
    updates_df = make_trips_df(
        spark, [trip(ingestion_ts=time, arrival_delay=90) for time in times]
    )
    alerts_df = make_alerts_df(
        spark, [alert(alert_id=str(t), ingestion_ts=t, cause=8) for t in times[::2]]
    )
    assert rows(trip_end_delay_model(updates_df, SPLIT_DAY), "predicted_sec") == [
        (90.0,)
    ]
    [(risk,)] = rows(major_delay_risk(updates_df, SPLIT_DAY), "risk")
    [(share,)] = rows(
        route_hour_forecast(updates_df, SPLIT_DAY, "UTC"), "forecast_share"
    )
    [(cause,)] = rows(predict_alert_causes(alerts_df, SPLIT_DAY), "predicted_cause")
    assert 0 < risk < 1 and 0 <= share <= 1 and 3 <= cause <= 12


@pytest.mark.parametrize("profiles", [0, 1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, profiles):
    delays = [0, -100, 100, 400][:profiles]
    stops = enumerate(delays[:1] * 50 + delays)
    updates_df = make_trips_df(
        spark, [trip(stop_id=str(i), arrival_delay=delay) for i, delay in stops] * 5
    )
    result = rows(stop_delay_clusters(updates_df))
    assert (
        len({row[-1] for row in result}) == len({row[1:] for row in result}) == profiles
    )
