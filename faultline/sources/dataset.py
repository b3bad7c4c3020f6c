"""Access to a directory of Parquet tables containing a fleet's logs, lookups and history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faultline import schemas
from faultline.operators.enrich import Lookups
from faultline.sources.day_table import DayTable


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    @property
    def log_lines(self) -> DataFrame:
        """Uploaded logs, one row per line."""
        return self._read("log_lines", schemas.LOG_LINES_SCHEMA)

    @property
    def uploads(self) -> DataFrame:
        """Uploaded logs, one row per file with its binary content."""
        return self._read("inbox_files", schemas.INBOX_FILES_SCHEMA)

    @property
    def notices(self) -> DataFrame:
        """Upload notifications."""
        return self._read("upload_notices", schemas.NOTICES_SCHEMA)

    @property
    def equipment(self) -> DataFrame:
        """The equipment lookup table."""
        return self._read("equipment", schemas.EQUIPMENT_SCHEMA)

    @property
    def sensor_map(self) -> DataFrame:
        """The sensor-to-machine mapping."""
        return self._read("equipment_sensors", schemas.SENSOR_MAP_SCHEMA)

    @property
    def lookups(self) -> Lookups:
        return Lookups(self.equipment, self.sensor_map)

    @property
    def exports(self) -> DataFrame:
        """Raw CSV and JSON exports that update the two lookups."""
        return self._read("lookup_files", schemas.EXPORTS_SCHEMA)

    @property
    def history(self) -> DataFrame:
        """The equipment log so far. A table that loads keep at ``<folder>/equipment_log_history`` comes first."""
        table = DayTable(self.spark, f"{self.folder}/equipment_log_history")
        if table.exists():
            return table.read().select(*schemas.EQUIPMENT_LOG_COLUMNS)
        return self._read("equipment_log_history", schemas.EQUIPMENT_LOG_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        """Failure cause labels assigned by technicians."""
        return self._read("failure_labels", schemas.LABELS_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
