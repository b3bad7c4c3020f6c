"""Entry points that train and apply the models on a data directory's tables (see ``faultline.sources.dataset``)."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from faultline.models import causes, outlook, signatures, templates, virtual_sensor
from faultline.sources.dataset import Dataset

# The default cutoffs hold out the last month, week and two weeks of 2023, respectively.
TRAINING_END = datetime(2023, 12, 1, tzinfo=UTC)
RISK_CUTOFF = datetime(2023, 12, 25, tzinfo=UTC)
FIRST_FORECAST_DAY = date(2023, 12, 18)


def cluster_failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failures into modes by temperature and vibration."""
    return signatures.assign_failure_modes(Dataset(spark, data_dir).history)


def score_unusual_failures(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Compute an anomaly score for each failure at or after ``cutoff``, relative to its machine's earlier failures."""
    return signatures.compute_anomaly_scores(Dataset(spark, data_dir).history, cutoff)


def classify_failure_cause(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Predict the cause of each failure at or after ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    return causes.classify_causes(dataset.history, dataset.labels, cutoff)


def predict_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Predict the probability that each machine fails in the week after ``cutoff``."""
    return outlook.estimate_failure_risk(Dataset(spark, data_dir).history, cutoff)


def forecast_group_failures(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each group's daily failure count for the two weeks starting on ``first_day``."""
    return outlook.forecast_daily_group_failures(
        Dataset(spark, data_dir).history, first_day
    )


def virtual_sensor_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return each temperature reading at or after ``cutoff`` with its leave-one-out estimate."""
    return virtual_sensor.estimate_temperatures(
        Dataset(spark, data_dir).history, cutoff
    )


def learn_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from unparsed log lines and propose regex patterns for their fields."""
    return templates.learn_templates(
        templates.find_unparsed_lines(Dataset(spark, data_dir).log_lines)
    )
