"""Batch ingestion of log files into the equipment log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultline.functions.fields import STANDARD_FIELDS, Field
from faultline.operators.enrich import Lookups
from faultline.sources.attributes import expand_attributes
from faultline.sources.day_table import DayTable
from faultline.sources.exports import LookupExports
from faultline.sources.logs import read_log_lines
from faultline.sources.lookups import read_lookups
from faultline.workspace import materialize


def ingest_batch(
    spark: SparkSession,
    logs: str | Sequence[str],
    sensor_map: str,
    equipment: str,
    output: str,
    *,
    fields: Sequence[Field] = STANDARD_FIELDS,
    further_attributes: bool = True,
    file_format: str = "parquet",
) -> DayTable:
    """Parse the log files, join each reading to its machine and append to the table at ``output``.

    Not idempotent: every run appends, even if the files were loaded before. Hidden files are skipped with a
    warning, and a corrupt gzip file fails the run; ``ingest_inbox`` handles both.
    """
    lookups = read_lookups(spark, sensor_map, equipment, further_attributes)
    table = DayTable(spark, output, file_format=file_format)
    table.append(lookups.equipment_log(read_log_lines(spark, logs), fields))
    return table


def ingest_named_table(
    spark: SparkSession,
    logs: str | Sequence[str],
    sensor_map: str,
    equipment: str,
    table_name: str,
    *,
    fields: Sequence[Field] = STANDARD_FIELDS,
    further_attributes: bool = True,
) -> DayTable:
    """Like ``ingest_batch``, but write to catalog table ``table_name``, created on first use and queryable in SQL."""
    lookups = read_lookups(spark, sensor_map, equipment, further_attributes)
    table = DayTable.named(spark, table_name)
    table.append(lookups.equipment_log(read_log_lines(spark, logs), fields))
    return table


def ingest_with_attributes(
    lines_df: DataFrame, sensor_map: DataFrame, exports: LookupExports, table: DayTable
) -> None:
    """Join lines to the latest exported machine records and append them, with one column per machine attribute."""
    machines_df = expand_attributes(materialize(exports.newest_machines()))
    table.append(Lookups(machines_df, sensor_map).equipment_log(lines_df))
