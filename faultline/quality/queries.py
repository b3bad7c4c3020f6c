"""Data quality reports that run on the tables in a data directory (see ``faultline.sources.dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.plans.lookups import merge_lookup_exports
from faultline.quality import lookups, parsing, repairs, uploads
from faultline.sources.dataset import Dataset
from faultline.sources.exports import LookupExports


def parse_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unconvertible values per field and upload date."""
    return parsing.compute_daily_parse_quality(Dataset(spark, data_dir).log_lines)


def misread_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that the standard patterns miss or parse incorrectly."""
    return parsing.find_misread_measurements(Dataset(spark, data_dir).log_lines)


def line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log line templates with parse statistics for each."""
    return parsing.profile_line_shapes(Dataset(spark, data_dir).log_lines)


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained and dropped lines in each upload."""
    dataset = Dataset(spark, data_dir)
    return uploads.reconcile_uploads(dataset.log_lines, dataset.lookups)


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each upload that an earlier upload already delivered."""
    return uploads.detect_resent_uploads(Dataset(spark, data_dir).log_lines)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival lag statistics per event date."""
    return uploads.compute_arrival_lag(Dataset(spark, data_dir).log_lines)


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine-sensor pair with the sensor's join fan-out."""
    return lookups.build_catalog_with_fan_out(Dataset(spark, data_dir).lookups)


def audit_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup entries that make joins drop or duplicate readings."""
    return lookups.audit_lookups(Dataset(spark, data_dir).lookups)


def unresolved_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors whose readings are dropped because they match no machine."""
    dataset = Dataset(spark, data_dir)
    return lookups.find_unresolved_sensors(dataset.log_lines, dataset.lookups)


def suggest_sensor_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely machine for each unmapped sensor."""
    dataset = Dataset(spark, data_dir)
    return lookups.suggest_sensor_owners(dataset.log_lines, dataset.sensor_map)


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors whose rows would change if the lookup exports were applied."""
    dataset = Dataset(spark, data_dir)
    merged_lookups = merge_lookup_exports(
        dataset.lookups, LookupExports(dataset.exports)
    )
    return lookups.assess_lookup_change_impact(
        dataset.log_lines, dataset.lookups, merged_lookups
    )


def recover_lost_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing timestamps for loaded lines from neighbouring lines in the same upload."""
    dataset = Dataset(spark, data_dir)
    return repairs.recover_timestamps(dataset.log_lines, dataset.lookups)


def undelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from failed uploads that appear in no readable upload and are therefore safe to resubmit."""
    return repairs.find_undelivered_readings(Dataset(spark, data_dir).uploads)
