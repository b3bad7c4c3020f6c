"""Validate iterative fits against reference solutions and sketch estimates against exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.analytics import queries, reliability, sketches
from faultline.specs import load_sql_spec
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.helpers import make_equipment_log, lookups, utc


def fit_weibull_by_bisection(hours, observed):
    log_durations = np.log(hours / hours.max())
    low, high = 1e-6, 1e12
    for _ in range(200):
        shape = np.sqrt(low * high)
        too_high = (
            np.average(log_durations, weights=np.exp(shape * log_durations))
            - log_durations[observed].mean()
            > 1 / shape
        )
        low, high = (low, shape) if too_high else (shape, high)
    return float(shape), float(
        hours.max()
        * (np.exp(shape * log_durations).sum() / observed.sum()) ** (1 / shape)
    )


def test_weibull_fits_maximise_the_likelihood(spark, fleet):
    expected = []
    for group, intervals in (
        run_sql(fleet, load_sql_spec("spells")).to_pandas().groupby("group_name")
    ):
        hours = intervals.n_hours.to_numpy()
        observed = intervals.ended.to_numpy()
        if observed.sum() >= 10 and np.ptp(hours[observed]) > 0:
            expected.append(
                (
                    group,
                    int(observed.sum()),
                    int((~observed).sum()),
                    *fit_weibull_by_bisection(hours, observed),
                )
            )
    assert expected
    assert_rows(queries.weibull_reliability(spark, fleet), expected)


@pytest.mark.parametrize(
    ("seconds", "open_seconds"),
    [
        ([3600] * 10 + [3601], 10),
        ([3600] * 10 + [3601], 10**8),
        ([1] * 20 + [10**9], 5),
        ([60] * 12, 7),
    ],
    ids=["nearly regular", "regular and then quiet", "one huge gap", "exactly regular"],
)
def test_weibull_fit_handles_extreme_failure_intervals(spark, seconds, open_seconds):
    timestamps = [
        utc(1980, 1, 1) + timedelta(seconds=int(second))
        for second in np.cumsum([0, *seconds])
    ]
    log_df = make_equipment_log(spark, [(1, 7, ts, 0.0, 0.0) for ts in timestamps])
    fits_df = reliability.weibull_fits(
        log_df,
        lookups(spark).equipment,
        timestamps[-1] + timedelta(seconds=open_seconds),
    )
    expected_fit = fit_weibull_by_bisection(
        np.array([*seconds, open_seconds]) / 3600,
        np.arange(len(timestamps)) < len(seconds),
    )
    assert_rows(
        fits_df,
        [("NORTH", len(seconds), 1, *expected_fit)] if len(set(seconds)) > 1 else [],
    )


def test_source_scores_match_direct_pagerank_solution(spark, fleet):
    equipment_ids = sorted(
        {
            equipment_id
            for equipment_id, _ in collect_rows(
                run_sql(fleet, load_sql_spec("failures"))
            )
        }
    )
    weights = np.zeros((len(equipment_ids), len(equipment_ids)))
    for follower, leader, weight in collect_rows(
        run_sql(fleet, load_sql_spec("follower_weights"))
    ):
        weights[equipment_ids.index(leader), equipment_ids.index(follower)] = weight
    damped_transitions = 0.85 * weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(equipment_ids)) - damped_transitions,
        np.full(len(equipment_ids), 0.15),
    )
    expected = zip(equipment_ids, (weights > 0).sum(axis=1).tolist(), scores.tolist())
    assert_rows(queries.failure_source_scores(spark, fleet), expected)


def test_approx_active_sensor_counts_are_within_five_percent(spark, fleet):
    sensors_by_day = defaultdict(list)
    for *_, sensor, ts, _, _ in collect_rows(run_sql(fleet, load_sql_spec("history"))):
        if ts:
            sensors_by_day[ts.date()].append(sensor)
    estimates = collect_rows(queries.approx_active_sensors(spark, fleet))
    assert_rows(
        [row[:2] for row in estimates],
        [(day, len(sensors)) for day, sensors in sensors_by_day.items()],
    )
    for day, _, daily_estimate, rolling_estimate in estimates:
        window_sensors = {
            sensor
            for lag in range(30)
            for sensor in sensors_by_day[day - timedelta(days=lag)]
        }
        assert daily_estimate == pytest.approx(
            len(set(sensors_by_day[day])), rel=0.05, abs=2
        )
        assert rolling_estimate == pytest.approx(len(window_sensors), rel=0.05, abs=2)


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    log_df = spark.range(300_000).select(
        F.col("id").alias("sensor_id"), F.lit(utc(2023, 9, 1)).alias("event_timestamp")
    )
    sketches_df = sketches.daily_sensor_sketches(log_df)
    assert len(sketches_df.first().sketch) < 20_000
    assert sketches.active_sensors(sketches_df).first().sensors_day == pytest.approx(
        300_000, rel=0.05
    )


def test_approx_group_percentiles_are_observed_values_within_rank_tolerance(
    spark, fleet
):
    grouped_values = defaultdict(list)
    for _, _, group, _, _, temperature, vibration in collect_rows(
        run_sql(fleet, load_sql_spec("finite_history"))
    ):
        for measure, value in (("temperature", temperature), ("vibration", vibration)):
            if value is not None:
                grouped_values[group, measure].append(value)
    estimates = collect_rows(queries.approx_group_percentiles(spark, fleet))
    assert_rows(
        [row[:3] for row in estimates],
        [(*key, len(values)) for key, values in grouped_values.items()],
    )
    for group, measure, n, *percentiles in estimates:
        values = np.array(grouped_values[group, measure])
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), percentiles):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * n - 1


def assert_finds_heavy_hitters(result_df, counts_by_month):
    heavy_hitters = collect_rows(result_df)
    for month, sensor, n_lines, estimate in heavy_hitters:
        counts = counts_by_month[month]
        assert n_lines == counts.total()
        assert (
            counts[sensor] >= 0.001 * n_lines
            and abs(estimate - counts[sensor]) <= 0.001 * n_lines
        )
    for month, counts in counts_by_month.items():
        threshold = 0.002 * counts.total()
        assert {(month, sensor) for sensor, n in counts.items() if n >= threshold} <= {
            row[:2] for row in heavy_hitters
        }


def test_chattering_sensors_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    sensor = (
        F.when(F.col("id") % 499 == 0, 0)
        .when(F.col("id") % 1009 == 1, 1)
        .otherwise(F.col("id"))
    )
    sensors_df = spark.range(200_000).select(sensor.alias("sensor"))
    lines_df = sensors_df.select(
        F.format_string("sensor[%d]", "sensor"), F.lit(utc(2024, 1, 1))
    ).toDF("line", "uploaded_at")
    counts = Counter(sensor for (sensor,) in collect_rows(sensors_df))
    assert_finds_heavy_hitters(
        sketches.chattering_sensors(lines_df), {"2024-01": counts}
    )
