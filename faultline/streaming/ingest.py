"""Streaming ingestion of uploads into the equipment log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.fields import STANDARD_FIELDS, Field
from faultline.operators.enrich import Lookups
from faultline.operators.parse import parse_lines
from faultline.plans.lookups import LookupHistory
from faultline.plans.quarantine import Quarantine
from faultline.schemas import (
    EQUIPMENT_LOG_COLUMNS,
    EQUIPMENT_LOG_SCHEMA,
    LINE_KEY,
    LINE_SCHEMA,
    UPLOAD_KEY,
    UPLOAD_SCHEMA,
)
from faultline.sources.day_table import DayTable
from faultline.sources.manifests import LoadId
from faultline.streaming.batches import for_each_load
from faultline.workspace import materialize


def ingest_stream(
    lines: DataFrame,
    read_lookups: Callable[[], Lookups],
    table: DayTable,
    checkpoint: str,
    quarantine: Quarantine | None = None,
    fields: Sequence[Field] = STANDARD_FIELDS,
) -> DataStreamWriter:
    """Enrich incoming lines and append them to ``table``, reloading the lookups for each micro-batch.

    Lines that match no machine are written to ``quarantine``, if provided.
    """
    table.ensure_columns(f"{UPLOAD_SCHEMA}, {EQUIPMENT_LOG_SCHEMA}")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        lookups = read_lookups().narrowed_to(parse_lines(batch_df, fields))
        table.append(lookups.equipment_log(batch_df, fields, keep=UPLOAD_KEY), load_id)
        if quarantine:
            quarantine.admit(batch_df, lookups, load_id)

    return for_each_load(lines, checkpoint, process_batch)


def ingest_as_of_upload(
    lines: DataFrame,
    read_history: Callable[[], LookupHistory],
    table: DayTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Enrich incoming lines with the lookups as of their upload time and append them to ``table``.

    Unlike in ``ingest_stream``, the output does not depend on processing time.
    """
    table.ensure_columns(f"{LINE_SCHEMA}, {EQUIPMENT_LOG_SCHEMA}")

    def process_batch(readings: DataFrame, load_id: LoadId) -> None:
        table.append(
            read_history()
            .enrich(materialize(readings))
            .select(*LINE_KEY, *EQUIPMENT_LOG_COLUMNS),
            load_id,
        )

    return for_each_load(
        parse_lines(lines, keep=LINE_KEY).dropna(subset="sensor_id"),
        checkpoint,
        process_batch,
    )
