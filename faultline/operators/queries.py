"""Queries for each pipeline stage, from raw line to equipment log row, over the tables in a data directory.

Inspect a stage in isolation to trace the source of an unexpected value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultline.functions.fields import (
    SENSOR,
    TEMPERATURE,
    TIMESTAMP,
    TOLERANT_FIELDS,
    VIBRATION,
    Field,
)
from faultline.operators.parse import extract_fields, parse_lines
from faultline.schemas import LINE_KEY
from faultline.sources.dataset import Dataset


def extract_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first timestamp in each line as a string, or '' if absent."""
    return extract_fields(Dataset(spark, data_dir).log_lines, [TIMESTAMP], LINE_KEY)


def extract_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digits of the first sensor ID in each line, or '' if absent."""
    return extract_fields(Dataset(spark, data_dir).log_lines, [SENSOR], LINE_KEY)


def extract_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first temperature in each line as a string, or '' if absent."""
    return extract_fields(Dataset(spark, data_dir).log_lines, [TEMPERATURE], LINE_KEY)


def extract_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first vibration value in each line as a string, or '' if absent."""
    return extract_fields(Dataset(spark, data_dir).log_lines, [VIBRATION], LINE_KEY)


def project_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four standard fields as strings, dropping the raw line."""
    return extract_fields(Dataset(spark, data_dir).log_lines)


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's timestamp. Missing or malformed values become null."""
    return parse_lines(Dataset(spark, data_dir).log_lines, [TIMESTAMP], LINE_KEY)


def cast_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's temperature and vibration as numbers. Missing or malformed values become null."""
    return parse_lines(
        Dataset(spark, data_dir).log_lines, [TEMPERATURE, VIBRATION], LINE_KEY
    )


def coerce_sensor_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's sensor ID as a numeric join key. Missing or malformed values become null."""
    return parse_lines(Dataset(spark, data_dir).log_lines, [SENSOR], LINE_KEY)


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed reading."""
    return parse_lines(Dataset(spark, data_dir).log_lines, keep=LINE_KEY)


def parse_custom_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = TOLERANT_FIELDS
) -> DataFrame:
    """Parse each line with custom field definitions, defaulting to ``TOLERANT_FIELDS``."""
    return parse_lines(Dataset(spark, data_dir).log_lines, fields, LINE_KEY)


def join_equipment_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each machine to its sensors."""
    return Dataset(spark, data_dir).lookups.catalog()


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its machine, keeping the key of its source line."""
    dataset = Dataset(spark, data_dir)
    return dataset.lookups.equipment_log(dataset.log_lines, keep=LINE_KEY)


def project_equipment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the equipment log from all lines, mapping each reading to its machine and group."""
    dataset = Dataset(spark, data_dir)
    return dataset.lookups.equipment_log(dataset.log_lines)
