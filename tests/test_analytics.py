"""Boundary tests for the analytics thresholds, with hand-computed expected results."""

from datetime import timedelta

from faultline.analytics import failures, machines, networks, reliability, sensors
from faultline.models import outlook, signatures
from tests.comparison import assert_rows
from tests.helpers import make_equipment_log, lookups, utc

START = utc(2023, 10, 2, 12)


def offset_from_start(**offset):
    return START + timedelta(**offset)


def make_failure_log(spark, timestamps_by_equipment):
    return make_equipment_log(
        spark,
        [
            (equipment_id, 1, ts, 1.0, 1.0)
            for equipment_id, timestamps in timestamps_by_equipment
            for ts in timestamps
        ],
    )


def make_temperature_series(spark, values_by_sensor):
    """Build an equipment log with each sensor's temperature readings on consecutive days."""
    rows = [
        (1, sensor, offset_from_start(days=day), value, None)
        for sensor, values in values_by_sensor
        for day, value in enumerate(values)
    ]
    return make_equipment_log(spark, rows)


def make_equipment_df(spark, *groups):
    return lookups(
        spark,
        [(equipment_id, None, group) for equipment_id, group in enumerate(groups, 1)],
    ).equipment


def test_rolling_baseline_spans_exactly_seven_days_and_excludes_current_row(spark):
    points = [
        (offset_from_start(), 9.0),
        (offset_from_start(days=3), 1.0),
        (offset_from_start(days=7), 2.0),
        (offset_from_start(days=7, microseconds=1), 50.0),
        (offset_from_start(days=15), 4.0),
    ]
    baseline_df = sensors.rolling_baseline(
        make_equipment_log(spark, [(1, 1, *point, None) for point in points])
    )
    assert_rows(
        baseline_df.select("measured", "n_baseline", "baseline_mean", "baseline_max"),
        [
            (9.0, 0, None, None),
            (1.0, 1, 9.0, 9.0),
            (2.0, 2, 5.0, 9.0),
            (50.0, 2, 1.5, 2.0),
            (4.0, 0, None, None),
        ],
    )


def test_outlier_detection_requires_ten_points_and_nonzero_mad(spark):
    ten_points = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 100.0]
    log_df = make_temperature_series(
        spark, [(1, ten_points), (2, ten_points[1:]), (3, [5.0] * 9 + [100.0])]
    )
    assert_rows(
        sensors.sensor_outliers(log_df),
        [
            (
                1,
                "temperature",
                offset_from_start(days=9),
                100.0,
                5.5,
                2.5,
                0.6745 * 94.5 / 2.5,
            )
        ],
    )


def test_drift_requires_three_points_and_is_zero_for_constant_sensor(spark):
    log_df = make_temperature_series(
        spark, [(1, [1.0, 3.0, 5.0]), (2, [1.0, 3.0]), (3, [0.1, 0.1, 0.1])]
    )
    assert_rows(
        sensors.sensor_drift(log_df),
        [(1, "temperature", 3, 2.0, 1.0), (3, "temperature", 3, 0.0, None)],
    )


def test_sensor_is_flagged_silent_after_three_missed_failures(spark):
    log_df = make_temperature_series(
        spark, [(7, [1.0] * 4), (8, [None]), (9, [1.0, 1.0])]
    )
    sensor_map_df = lookups(
        spark, sensors=[(1, 7), (1, 8), (1, 9), (1, 10), (2, 11)]
    ).sensor_map
    assert_rows(
        machines.silent_sensors(log_df, sensor_map_df),
        [
            (1, 8, offset_from_start(), offset_from_start(days=1), 3),
            (1, 10, None, offset_from_start(), 4),
        ],
    )


def test_survival_curve_counts_24_hours_as_one_day_and_censors_failure_at_cutoff(spark):
    log_df = make_failure_log(
        spark,
        [
            (
                1,
                [
                    offset_from_start(),
                    offset_from_start(days=1),
                    offset_from_start(days=2, seconds=1),
                    offset_from_start(days=4),
                ],
            )
        ],
    )
    curve_df = reliability.survival_curve(
        log_df, make_equipment_df(spark, "A"), until=offset_from_start(days=4)
    )
    assert_rows(curve_df, [("A", 1, 3, 1, 0, 2 / 3), ("A", 2, 2, 1, 1, 1 / 3)])


def test_tied_groups_share_rank_and_equipment_ties_break_by_id(spark):
    log_df = make_failure_log(
        spark,
        [
            (1, [offset_from_start()]),
            (2, [offset_from_start()]),
            (3, [offset_from_start(), offset_from_start(days=1)]),
        ],
    )
    equipment_df = make_equipment_df(spark, "A", "B", "C", "D")
    ranks_df = failures.group_failure_averages(log_df, equipment_df).select(
        "group_name", "place"
    )
    assert_rows(ranks_df, [("D", 1), ("A", 2), ("B", 2), ("C", 4)])
    top_df = failures.top_failing_equipment(log_df, equipment_df, n_places=2)
    assert_rows(top_df, [(1, 3, None, 2, 0.5, 0.5), (2, 1, None, 1, 0.25, 0.75)])


def test_co_failure_edge_requires_three_co_occurring_failures_per_machine(spark):
    burst = [offset_from_start(seconds=second) for second in range(3)]
    log_df = make_failure_log(
        spark, [(1, burst[:2]), (2, burst), (3, burst), (4, burst[:2]), (5, burst)]
    )
    clusters_df = networks.co_failure_clusters(
        log_df, make_equipment_df(spark, "A", "A", "A", "A", "B")
    )
    assert_rows(clusters_df, [(2, 2, 2, 1), (3, 2, 2, 1)])


def test_anomaly_score_is_null_when_measures_are_nearly_collinear(spark):
    log_df = make_equipment_log(
        spark,
        [
            (
                1,
                1,
                offset_from_start(days=day),
                float(day),
                2.0 * day + 0.01 * (day % 2),
            )
            for day in range(11)
        ],
    )
    assert_rows(
        signatures.compute_anomaly_scores(log_df, offset_from_start(days=10)).select(
            "n_trained", "score"
        ),
        [(10, None)],
    )


def test_failure_risk_window_includes_start_and_excludes_end(spark):
    log_df = make_failure_log(
        spark,
        [
            (1, [offset_from_start(days=-1), offset_from_start()]),
            (2, [offset_from_start(microseconds=-1), offset_from_start(days=7)]),
            (3, [offset_from_start()]),
        ],
    )
    assert_rows(
        outlook.estimate_failure_risk(log_df, offset_from_start()).drop("risk"),
        [(1, 1, True), (2, 1, False)],
    )
