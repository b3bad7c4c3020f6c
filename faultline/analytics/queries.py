"""Entry points that run each analysis on the tables in a data directory (see ``faultline.sources.dataset``)."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from faultline.analytics import (
    episodes,
    failures,
    machines,
    networks,
    reliability,
    sensors,
    sketches,
)
from faultline.functions.fields import SENSOR, TIMESTAMP
from faultline.schemas import FAILURE_KEY
from faultline.sources.dataset import Dataset
from faultline.sources.table import Table
from faultline.workspace import new_scratch_path

# The default reporting period.
FIRST_DAY = date(2023, 9, 1)
LAST_DAY = date(2023, 12, 31)
PERIOD_END = datetime(2024, 1, 1, tzinfo=UTC)


def failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failure with summary statistics of its sensor readings."""
    return failures.failure_events(Dataset(spark, data_dir).history)


def failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures at the total, group and machine levels, both monthly and all-time."""
    return failures.failure_rollup(Dataset(spark, data_dir).history)


def top_failing_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines by failure count across the history and the new logs."""
    dataset = Dataset(spark, data_dir)
    new_rows = dataset.lookups.equipment_log(dataset.log_lines, [TIMESTAMP, SENSOR])
    combined = dataset.history.select(*FAILURE_KEY).union(new_rows.select(*FAILURE_KEY))
    return failures.top_failing_equipment(combined, dataset.equipment)


def group_failure_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by mean failures per machine."""
    dataset = Dataset(spark, data_dir)
    return failures.group_failure_averages(dataset.history, dataset.equipment)


def group_failure_trend(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return daily failure counts per group, with a week-over-week comparison."""
    return failures.group_failure_trend(Dataset(spark, data_dir).history, first, last)


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's repeated failures into episodes."""
    return episodes.failure_episodes(Dataset(spark, data_dir).history)


def time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum time between failures per machine."""
    return reliability.time_between_failures(Dataset(spark, data_dir).history)


def failure_survival_curve(
    spark: SparkSession, data_dir: str, until: datetime = PERIOD_END
) -> DataFrame:
    """Estimate, per group, the probability of running a given number of days without another failure."""
    dataset = Dataset(spark, data_dir)
    return reliability.survival_curve(dataset.history, dataset.equipment, until)


def weibull_reliability(
    spark: SparkSession, data_dir: str, until: datetime = PERIOD_END
) -> DataFrame:
    """Fit a Weibull distribution to the time to next failure for each group."""
    dataset = Dataset(spark, data_dir)
    return reliability.weibull_fits(dataset.history, dataset.equipment, until)


def peak_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors on each machine that most often recorded the peak temperature or vibration."""
    return machines.peak_sensors(Dataset(spark, data_dir).history)


def incomplete_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failures where at least one expected sensor did not report."""
    dataset = Dataset(spark, data_dir)
    return machines.incomplete_failures(dataset.history, dataset.sensor_map)


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that have stopped reporting while their machine continues to log failures."""
    dataset = Dataset(spark, data_dir)
    return machines.silent_sensors(dataset.history, dataset.sensor_map)


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each machine's channels."""
    return machines.sensor_correlations(Dataset(spark, data_dir).history)


def sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each sensor's measurements."""
    return sensors.sensor_profiles(Dataset(spark, data_dir).history)


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that are outliers for their sensor."""
    return sensors.sensor_outliers(Dataset(spark, data_dir).history)


def rolling_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement with its sensor's rolling mean and maximum over the previous seven days."""
    return sensors.rolling_baseline(Dataset(spark, data_dir).history)


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift rate."""
    return sensors.sensor_drift(Dataset(spark, data_dir).history)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical readings for each sensor."""
    return sensors.stuck_sensors(Dataset(spark, data_dir).history)


def fill_missing_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measurements from the same sensor's previous and next readings."""
    return sensors.filled_holes(Dataset(spark, data_dir).history)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active sensors per day and over the trailing 30 days."""
    sketch_table = Table(spark, new_scratch_path(spark, "daily_sensor_sketches"))
    sketch_table.append(
        sketches.daily_sensor_sketches(Dataset(spark, data_dir).history)
    )
    return sketches.active_sensors(sketch_table.read())


def approx_group_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each group's measurements."""
    return sketches.group_percentiles(Dataset(spark, data_dir).history)


def approx_chattering_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sensors in each month's logs."""
    return sketches.chattering_sensors(Dataset(spark, data_dir).log_lines)


def shared_sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of machines connected by shared sensors."""
    return networks.shared_sensor_clusters(Dataset(spark, data_dir).sensor_map)


def co_failing_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of machines in the same group that fail within a minute of each other."""
    dataset = Dataset(spark, data_dir)
    return networks.co_failing_equipment(dataset.history, dataset.equipment)


def co_failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of machines that repeatedly fail together."""
    dataset = Dataset(spark, data_dir)
    return networks.co_failure_clusters(dataset.history, dataset.equipment)


def failure_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each failure back to the root failure of its cascade."""
    dataset = Dataset(spark, data_dir)
    return networks.failure_cascades(dataset.history, dataset.equipment)


def failure_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score machines by how strongly their failures tend to precede those of other machines."""
    dataset = Dataset(spark, data_dir)
    return networks.failure_source_scores(dataset.history, dataset.equipment)
