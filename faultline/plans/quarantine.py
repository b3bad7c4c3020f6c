"""Quarantine the lines dropped during a load and backfill them once the lookups are fixed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.fields import STANDARD_FIELDS, Field
from faultline.operators.enrich import (
    BLANK,
    UNKNOWN_EQUIPMENT,
    UNMAPPED_SENSOR,
    Lookups,
)
from faultline.operators.parse import parse_lines
from faultline.schemas import LINE_KEY
from faultline.sources.day_table import DayTable
from faultline.sources.manifests import LoadId
from faultline.sources.table import Table
from faultline.workspace import materialize

# Lines without a sensor ID cannot be recovered by updating the lookups.
_REPAIRABLE = (UNMAPPED_SENSOR, UNKNOWN_EQUIPMENT)


class Quarantine:
    """A table of dropped lines, partitioned by drop reason. ``fields`` defines the log format."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[Field] = STANDARD_FIELDS
    ):
        self.table = Table(spark, path, partition_by="reason")
        self.fields = fields

    def dropped_lines(self, lines_df: DataFrame, lookups: Lookups) -> DataFrame:
        """Return the raw lines that produce no equipment log row, with their sensor ID and drop reason."""
        dropped_df = lookups.with_fate(
            parse_lines(lines_df, self.fields, keep=[*LINE_KEY, "line"])
        ).filter(F.col("fan_out") == 0)
        reason = F.when(F.btrim("line", F.lit(" \t")) == "", BLANK).otherwise(
            F.col("reason")
        )
        return dropped_df.select(*LINE_KEY, "line", "sensor_id", reason.alias("reason"))

    def admit(
        self, lines_df: DataFrame, lookups: Lookups, load: LoadId | None = None
    ) -> None:
        """Quarantine the lines in ``lines_df`` that a load with these lookups would drop."""
        self.table.append(self.dropped_lines(lines_df, lookups), load)

    def backfill(self, lookups: Lookups, log_table: DayTable) -> None:
        """Append the lines that now match a machine to ``log_table`` and remove them from quarantine.

        Appended rows record their source line, so a run that fails between the two steps is safe to retry.
        """
        recovered_df = materialize(
            lookups.equipment_log(
                self.table.read(_REPAIRABLE), self.fields, keep=LINE_KEY
            )
        )
        log_table.ensure_columns(recovered_df)
        loaded_keys_df = (
            log_table.read(log_table.partitions_of(recovered_df))
            .select(*LINE_KEY)
            .dropna()
        )
        log_table.append(recovered_df.join(loaded_keys_df, list(LINE_KEY), "left_anti"))
        self.table.rewrite(
            lambda quarantined_df: self.dropped_lines(quarantined_df, lookups),
            _REPAIRABLE,
        )
