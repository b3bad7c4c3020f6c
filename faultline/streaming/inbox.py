"""Continuous ingestion of raw files from an inbox directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.fields import STANDARD_FIELDS, Field
from faultline.plans.inbox import InboxLoader
from faultline.plans.quarantine import Quarantine
from faultline.sources.day_table import DayTable
from faultline.sources.inbox import Archive
from faultline.sources.lookups import read_lookups
from faultline.streaming.batches import for_each_load


def watch_inbox(
    spark: SparkSession,
    inbox_path: str,
    sensor_map_path: str,
    equipment_path: str,
    output_path: str,
    archive_path: str,
    checkpoint: str,
    *,
    fields: Sequence[Field] = STANDARD_FIELDS,
    further_attributes: bool = True,
    quarantine: Quarantine | None = None,
    max_files: int | None = None,
) -> DataStreamWriter:
    """Build a stream that loads each file in ``inbox_path`` once, then archives and records it as processed or failed.

    Files are identified by path, modification time and size. Spark's file source tracks only the path and skips
    empty and hidden files, so it would miss uploads. This stream polls instead, by default every ten seconds.
    Each trigger drains the inbox in batches of at most ``max_files``, reloading the lookups for each batch.
    """
    loader = InboxLoader(
        inbox_path,
        lambda: read_lookups(
            spark, sensor_map_path, equipment_path, further_attributes
        ),
        DayTable(spark, output_path),
        Archive(spark, archive_path),
        fields,
        quarantine,
    )
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_load(
        rate_stream, checkpoint, lambda *_: loader.drain(max_files)
    ).trigger(processingTime="10 seconds")
