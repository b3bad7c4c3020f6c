"""Batch jobs that run on the tables in a data directory (see ``faultline.sources.dataset``).

Each job writes to a scratch copy of the stored table and reads the result back, so it acts as a
dry run and never modifies the data directory.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.plans import inbox, ingest, lookups, maintenance, views
from faultline.plans.quarantine import Quarantine
from faultline.quality.uploads import detect_resent_uploads
from faultline.schemas import (
    EQUIPMENT_LOG_COLUMNS,
    LINE_KEY,
    MACHINE_COLUMNS,
    MEASURES,
    UPLOAD_KEY,
)
from faultline.sources.dataset import Dataset
from faultline.sources.day_table import DayTable
from faultline.sources.exports import EQUIPMENT, SENSOR_MAP, LookupExports
from faultline.sources.table import Table
from faultline.workspace import new_scratch_path

RANGE_START = datetime(2023, 11, 10, 6, tzinfo=UTC)
RANGE_END = datetime(2023, 11, 17, 18, tzinfo=UTC)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three temporary views and return their row counts."""
    return sql_equipment_log(spark, data_dir, views.VIEW_SIZES_SQL)


def sql_equipment_log(
    spark: SparkSession, data_dir: str, statement: str | None = None
) -> DataFrame:
    """Run a SQL statement against the parsed logs and lookups. Defaults to the equipment log query."""
    dataset = Dataset(spark, data_dir)
    return views.run_sql(dataset.log_lines, dataset.lookups, statement)


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each upload: processed or failed."""
    outcomes_table = Table(
        spark, new_scratch_path(spark, "outcomes"), partition_by="status"
    )
    inbox.record_outcomes(Dataset(spark, data_dir).uploads, outcomes_table)
    return outcomes_table.read()


def append_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new logs to the equipment log and return the daily row counts before and after."""
    dataset = Dataset(spark, data_dir)
    return maintenance.append_and_count(
        _build_history_table(dataset), dataset.lookups.equipment_log(dataset.log_lines)
    )


def read_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return the stored readings from ``start`` (inclusive) to ``end`` (exclusive)."""
    return _build_history_table(Dataset(spark, data_dir)).read_range(start, end)


def ingest_new_attributes(
    spark: SparkSession, data_dir: str, shown: tuple[str, ...] = ("model", "site")
) -> DataFrame:
    """Ingest logs with the exported attributes and return the equipment log with the attributes in ``shown``."""
    dataset = Dataset(spark, data_dir)
    table = _build_history_table(dataset)
    ingest.ingest_with_attributes(
        dataset.log_lines,
        dataset.sensor_map,
        LookupExports(dataset.exports, EQUIPMENT),
        table,
    )
    stored_df = table.read()
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in shown
        if name not in stored_df.columns
    }
    return stored_df.withColumns(missing_columns).select(*EQUIPMENT_LOG_COLUMNS, *shown)


def merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment log after an insert-only merge of the new logs."""
    dataset = Dataset(spark, data_dir)
    table = _build_history_table(dataset)
    maintenance.insert_missing(
        table,
        dataset.lookups.equipment_log(dataset.log_lines),
        marks={"inserted": F.lit(True)},
    )
    return (
        table.read()
        .select(*EQUIPMENT_LOG_COLUMNS, "inserted")
        .fillna({"inserted": False})
    )


def upsert_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections from later uploads and return the current reading per machine, sensor and timestamp."""
    dataset = Dataset(spark, data_dir)
    table = DayTable(spark, new_scratch_path(spark, "current_readings"))
    maintenance.initialize_current_readings(table, dataset.history)
    undated_table = Table(spark, new_scratch_path(spark, "undated_readings"))
    maintenance.upsert_readings(
        table,
        dataset.lookups.equipment_log(dataset.log_lines, keep=LINE_KEY),
        undated_table,
    )
    return table.read().select(*maintenance.READING_KEY, *MEASURES, "origin")


def retract_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract duplicate uploads from the equipment log and report the deletions per day."""
    dataset = Dataset(spark, data_dir)
    table = _build_history_table(dataset)
    table.append(dataset.lookups.equipment_log(dataset.log_lines, keep=UPLOAD_KEY))
    return maintenance.retract_uploads(
        table,
        detect_resent_uploads(dataset.log_lines).filter(
            F.col("verdict") == "duplicate"
        ),
    )


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment log restated with each machine's current code and group."""
    dataset = Dataset(spark, data_dir)
    table = _build_history_table(dataset)
    maintenance.restate_machine_attributes(table, dataset.equipment)
    return table.read().select(
        *EQUIPMENT_LOG_COLUMNS, maintenance.is_restated().alias("restated")
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new logs, then incrementally refresh and return the daily summary per machine."""
    dataset = Dataset(spark, data_dir)
    log = _build_history_table(dataset)
    summary = Table(
        spark, new_scratch_path(spark, "daily_summary"), partition_by="event_date"
    )
    maintenance.build_daily_summary(log, summary)
    previous_manifest = log.manifest()
    log.append(dataset.lookups.equipment_log(dataset.log_lines))
    maintenance.refresh_daily_summary(log, summary, log.read_since(previous_manifest))
    return summary.read()


def quarantine_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines dropped during a load, each with its rejection reason."""
    return _build_quarantine(Dataset(spark, data_dir)).table.read()


def backfill_resolved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows backfilled from quarantined lines after the lookup exports are applied."""
    dataset = Dataset(spark, data_dir)
    log = DayTable(spark, new_scratch_path(spark, "equipment_log"))
    _build_quarantine(dataset).backfill(
        lookups.merge_lookup_exports(dataset.lookups, LookupExports(dataset.exports)),
        log,
    )
    return log.read().select(*LINE_KEY, *EQUIPMENT_LOG_COLUMNS)


def merge_sensor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor map after merging all valid exports."""
    dataset = Dataset(spark, data_dir)
    table = _stored(dataset.sensor_map, "sensor_map")
    rejected_table = Table(spark, new_scratch_path(spark, "rejected_exports"))
    lookups.merge_sensor_map(
        table, LookupExports(dataset.exports, SENSOR_MAP), rejected_table
    )
    return table.read().select("equipment_id", "sensor_id", "file_id")


def merge_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment lookup after merging all valid exports."""
    dataset = Dataset(spark, data_dir)
    table = _stored(dataset.equipment, "equipment")
    rejected_table = Table(spark, new_scratch_path(spark, "rejected_exports"))
    lookups.merge_equipment(
        table, LookupExports(dataset.exports, EQUIPMENT), rejected_table
    )
    return table.read().select(*MACHINE_COLUMNS, "file_id", "action")


def sensor_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's machine assignments with their validity periods."""
    exports = LookupExports(Dataset(spark, data_dir).exports, SENSOR_MAP)
    return _stored(
        lookups.build_assignment_periods(exports), "sensor_assignments"
    ).read()


def _stored(df: DataFrame, name: str) -> Table:
    table = Table(df.sparkSession, new_scratch_path(df.sparkSession, name))
    table.append(df)
    return table


def _build_history_table(dataset: Dataset) -> DayTable:
    table = DayTable(dataset.spark, new_scratch_path(dataset.spark, "equipment_log"))
    table.append(dataset.history)
    return table


def _build_quarantine(dataset: Dataset) -> Quarantine:
    quarantine = Quarantine(
        dataset.spark, new_scratch_path(dataset.spark, "quarantine")
    )
    quarantine.admit(dataset.log_lines, dataset.lookups)
    return quarantine
