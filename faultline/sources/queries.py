"""Queries that apply the source readers to the tables of a data folder (see ``faultline.sources.dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schemas import MACHINE_COLUMNS
from faultline.sources.dataset import Dataset
from faultline.sources.exports import EQUIPMENT, SENSOR_MAP, LookupExports
from faultline.sources.table import Table
from faultline.workspace import new_scratch_path


def scan_sensor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine and sensor ids from every row of the valid sensor map exports."""
    return (
        _load_validated_exports(spark, data_dir, SENSOR_MAP)
        .sensor_lines()
        .drop("uploaded_at")
    )


def scan_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every object in the valid equipment exports, with the names of its extra attributes."""
    extra_keys = F.array_join(F.map_keys("attributes"), ",").alias("further_attributes")
    return (
        _load_validated_exports(spark, data_dir, EQUIPMENT)
        .machine_objects()
        .select("file_id", *MACHINE_COLUMNS, extra_keys)
    )


def validate_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup export's validation result and rejection reason, if any."""
    return _load_validated_exports(spark, data_dir).verdicts()


def _load_validated_exports(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> LookupExports:
    exports = LookupExports(Dataset(spark, data_dir).exports, kind)
    exports.set_rejected_aside(
        Table(spark, new_scratch_path(spark, "rejected_exports"))
    )
    return exports
