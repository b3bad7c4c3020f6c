"""SparkSession configuration for this library's jobs.

Jobs produce the same results in any session, regardless of time zone or ANSI mode. These settings
only improve performance and make the output easier to read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has row group statistics, enabling predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loops and micro-batches rerun more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Listing thousands of local directories is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Keeps all cores busy when a small load is written to many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    app_name: str = "faultline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and small datasets."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        settings={**LOCAL_CONF, **parallelism_conf, **(settings or {})}
    )
