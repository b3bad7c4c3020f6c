"""Exactly-once micro-batch processing."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from faultline.sources.folder import Folder
from faultline.sources.manifests import LoadId
from faultline.workspace import temporary_scratch


def for_each_load(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, LoadId], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ``LoadId``.

    Spark can replay a batch after a restart. Tables skip load IDs they have already committed, so
    replays are idempotent. The load ID includes the query ID stored in the checkpoint, so a stream
    started with a new checkpoint does not collide with an earlier one.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(Folder(spark, checkpoint).read_text("metadata"))["id"]
        with temporary_scratch(spark):
            handler(batch_df, LoadId(query_id, batch_id))

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()
