"""Tests for model accuracy on out-of-time holdout data and for data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.models import causes, outlook, queries, signatures, virtual_sensor
from faultline.schemas import LABELS_SCHEMA
from faultline.sources.dataset import Dataset
from faultline.specs import load_sql_spec
from tests.comparison import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.helpers import make_df, make_equipment_log, utc


def collect_as_array(df, *columns):
    return np.array(collect_rows(df.select(*columns)), dtype=float).reshape(
        -1, len(columns)
    )


def compute_roc_auc(scores, labels):
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def assert_is_k_means_solution(clustered_df, n_clusters):
    matrix = collect_as_array(
        clustered_df,
        "temperature",
        "vibration",
        "centre_temperature",
        "centre_vibration",
        "cluster_id",
    )
    points = matrix[:, :2]
    assigned_centroids = matrix[:, 2:4]
    cluster_ids = matrix[:, 4]
    total_std = np.sqrt(points.var(axis=0).sum())
    assert set(cluster_ids) == set(range(n_clusters))
    distances = np.linalg.norm(
        points[:, None] - np.unique(assigned_centroids, axis=0), axis=2
    )
    assert np.allclose(
        np.linalg.norm(points - assigned_centroids, axis=1), distances.min(axis=1)
    )
    for cluster_id in range(n_clusters):
        assert (
            np.linalg.norm(
                (points - assigned_centroids)[cluster_ids == cluster_id].mean(axis=0)
            )
            <= 0.05 * total_std
        )
    assert (distances.min(axis=1) ** 2).mean() <= 0.7 * total_std**2


def test_failure_modes_are_a_k_means_solution_over_all_signatures(spark, fleet):
    clustered_df = queries.cluster_failure_modes(spark, fleet)
    assert_matches_sql(
        clustered_df.select(clustered_df.columns[:4]),
        fleet,
        load_sql_spec("signatures"),
    )
    assert_is_k_means_solution(clustered_df, 5)


@pytest.mark.parametrize("n_distinct", [1, 3, 5, 6])
def test_no_cluster_is_empty_when_nearly_all_signatures_are_identical(
    spark, n_distinct
):
    values = [0.0] * 200 + [float(value) for value in range(1, n_distinct)]
    log = make_equipment_log(
        spark,
        [
            (equipment_id, 1, utc(2023, 9, 1), value, 1.0)
            for equipment_id, value in enumerate(values)
        ],
    )
    assert_is_k_means_solution(signatures.assign_failure_modes(log), min(n_distinct, 5))


def test_every_holdout_failure_is_assigned_a_cause_seen_in_training(spark, fleet):
    result = queries.classify_failure_cause(spark, fleet)
    labelled_sql = load_sql_spec("labelled_failures")
    holdout_sql = f"FROM ({labelled_sql}) WHERE event_timestamp >= '2023-12-01'"
    training_causes = {
        cause
        for *_, cause in collect_rows(
            run_sql(fleet, f"({labelled_sql}) EXCEPT {holdout_sql}")
        )
    } - {None}
    assert_matches_sql(result.drop("predicted_cause", "confidence"), fleet, holdout_sql)
    assert all(
        cause in training_causes and 0 <= confidence <= 1
        for *_, cause, confidence in collect_rows(result)
    )


def test_cause_classifier_beats_majority_class_baseline(spark, sample_fleet):
    result = queries.classify_failure_cause(spark, sample_fleet)
    pairs = collect_rows(result.select("labelled_cause", "predicted_cause").dropna())
    n_majority_class = max(Counter(label for label, _ in pairs).values())
    assert sum(
        label == predicted for label, predicted in pairs
    ) >= n_majority_class + 0.3 * len(pairs)


def test_cause_classifier_predicts_rarest_of_over_100_classes(spark):
    training_failures = [
        (cause, utc(2023, 9, day))
        for cause in range(101)
        for day in range(1, 13 if cause == 100 else 16)
    ]
    holdout_failures = [(cause, utc(2023, 12, 5)) for cause in range(101)]
    log = make_equipment_log(
        spark,
        [
            (cause, 1, time, 10.0 * cause, 0.0)
            for cause, time in training_failures + holdout_failures
        ],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, cause, time, f"cause {cause}") for cause, time in training_failures],
    )
    predictions = causes.classify_causes(log, labels, utc(2023, 12, 1)).select(
        "equipment_id", "predicted_cause"
    )
    assert_rows(predictions, [(cause, f"cause {cause}") for cause in range(101)])


def test_holdout_labels_do_not_leak_into_predicted_causes(spark, odd_fleet):
    dataset = Dataset(spark, odd_fleet)
    cutoff = queries.TRAINING_END
    with_all_labels, with_training_labels = (
        causes.classify_causes(dataset.history, labels, cutoff).drop("labelled_cause")
        for labels in (
            dataset.labels,
            dataset.labels.where(F.col("failed_at") < cutoff),
        )
    )
    assert_rows(with_all_labels, collect_rows(with_training_labels))


@pytest.mark.parametrize(("cause", "confidence"), [("icing", 1.0), (None, None)])
def test_cause_classifier_handles_zero_or_one_training_label(spark, cause, confidence):
    log = make_equipment_log(
        spark, [(1, 1, utc(2023, 9, 1), 1.0, 1.0), (1, 1, utc(2023, 12, 5), None, None)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(1, 1, utc(2023, 9, 1), cause)])
    assert_rows(
        causes.classify_causes(log, labels, utc(2023, 12, 1)),
        [(1, utc(2023, 12, 5), None, cause, confidence)],
    )


def test_every_machine_with_failure_history_has_risk_score(spark, fleet):
    result = queries.predict_failure_risk(spark, fleet)
    assert_matches_sql(result.drop("risk"), fleet, load_sql_spec("risk_outcomes"))
    assert all(0 <= risk <= 1 for *_, risk in collect_rows(result))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_scores_meet_auc_threshold_and_are_calibrated(spark, data_root, scale):
    risk, failed = collect_as_array(
        queries.predict_failure_risk(spark, str(data_root / scale)), "risk", "failed"
    ).T
    assert compute_roc_auc(risk, failed) >= 0.62
    assert abs(risk.mean() - failed.mean()) <= 0.15


def test_every_group_with_failure_history_has_forecast(spark, fleet):
    result = queries.forecast_group_failures(spark, fleet)
    assert_matches_sql(
        result.drop("forecast"), fleet, load_sql_spec("forecast_outcomes")
    )
    assert all(0 <= forecast < np.inf for *_, forecast in collect_rows(result))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_weekly_seasonal_naive_baseline(spark, data_root, scale):
    result = queries.forecast_group_failures(spark, str(data_root / scale))
    actual, naive, forecast = np.log1p(
        collect_as_array(result, "actual", "naive", "forecast").T
    )
    assert np.linalg.norm(forecast - actual) <= 0.95 * np.linalg.norm(naive - actual)


def test_holdout_rows_do_not_leak_into_risk_or_forecast(spark, sample_fleet):
    log = Dataset(spark, sample_fleet).history
    cutoff = utc(2023, 12, 18)
    training_log = log.where(F.col("event_timestamp") < cutoff)
    risks = [
        outlook.estimate_failure_risk(df, cutoff).drop("failed")
        for df in (log, training_log)
    ]
    forecasts = [
        outlook.forecast_daily_group_failures(df, cutoff.date()).drop("actual")
        for df in (log, training_log)
    ]
    assert_rows(risks[0], collect_rows(risks[1]))
    assert_rows(forecasts[0], collect_rows(forecasts[1]))


@pytest.mark.parametrize(
    "days_before",
    [[1], [900], range(1, 200)],
    ids=["just begun", "long ago", "every day"],
)
def test_risk_and_forecast_handle_degenerate_training_data(spark, days_before):
    log = make_equipment_log(
        spark,
        [
            (1, 1, utc(2023, 12, 18) - timedelta(days=days), 1.0, 1.0)
            for days in days_before
        ],
    )
    ((*_, risk),) = collect_rows(outlook.estimate_failure_risk(log, utc(2023, 12, 18)))
    forecasts = collect_as_array(
        outlook.forecast_daily_group_failures(log, date(2023, 12, 18)), "forecast"
    )
    assert 0 < risk < 1
    assert len(forecasts) == 14 and ((forecasts >= 0) & (forecasts <= 1.001)).all()


def test_every_holdout_point_of_known_sensor_has_estimate(spark, fleet):
    result = queries.virtual_sensor_temperature(spark, fleet)
    assert_matches_sql(
        result.drop("estimate"), fleet, load_sql_spec("usual_temperatures")
    )
    assert np.isfinite(collect_as_array(result, "estimate")).all()


def test_virtual_sensor_beats_typical_temperature_baseline(spark, sample_fleet):
    points = (
        queries.virtual_sensor_temperature(spark, sample_fleet)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    points = points[points.duplicated(["equipment_id", "event_timestamp"], keep=False)]
    assert (points.estimate - points.measured).abs().median() <= 0.75 * (
        points.usual - points.measured
    ).abs().median()


def test_target_sensor_holdout_temperatures_do_not_leak_into_its_estimates(
    spark, odd_fleet
):
    log = Dataset(spark, odd_fleet).history
    cutoff = queries.TRAINING_END
    is_target_holdout = (F.col("sensor_id") == 10) & (
        F.col("event_timestamp") >= cutoff
    )
    perturbed_log = log.withColumn(
        "temperature", F.when(is_target_holdout, 33.333).otherwise(F.col("temperature"))
    )
    original_estimates, perturbed_estimates = (
        virtual_sensor.estimate_temperatures(df, cutoff)
        .where("sensor_id = 10")
        .drop("measured")
        for df in (log, perturbed_log)
    )
    assert_rows(original_estimates, collect_rows(perturbed_estimates), tolerance=0)
