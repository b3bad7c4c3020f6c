"""Sessionize each machine's repeated failures into episodes so that an incident is counted only once.

Timestamps are first assigned to buckets as wide as the maximum gap. All failures in a bucket belong to
the same episode, so a plain aggregation reduces them to one row. The per-machine sort is therefore
bounded by the time range (48 rows per day by default) rather than by the machine's failure rate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.analytics.failures import drop_null_timestamps, distinct_failures
from faultline.functions.clock import elapsed_micros, to_micros, period_index
from faultline.functions.measures import finite
from faultline.operators.joins import skew_join

EPISODE_GAP = timedelta(minutes=30)


def failure_spans(failures: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Aggregate distinct failures into a start time, end time and count per machine and time bucket (``cell``)."""
    return failures.groupBy(
        "equipment_id", period_index("event_timestamp", gap).alias("cell")
    ).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count("*").alias("n_failures"),
    )


def merge_spans(spans: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Merge each machine's spans that overlap or are at most ``gap`` apart."""
    episodes = _with_episode_number(spans, gap).groupBy("equipment_id", "episode_no")
    return episodes.agg(
        *(expr.alias(name) for name, expr in _episode_aggregates().items())
    ).drop("episode_no")


def failure_episodes(log: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Return one row per episode: a sequence of a machine's failures, each within ``gap`` of the previous one."""
    episode_window = Window.partitionBy("equipment_id", "episode_no")
    buckets = _with_episode_number(
        failure_spans(distinct_failures(log), gap), gap
    ).withColumns(
        {
            name: expr.over(episode_window)
            for name, expr in _episode_aggregates().items()
        }
    )
    sensors = (
        drop_null_timestamps(log)
        .groupBy(
            "equipment_id",
            period_index("event_timestamp", gap).alias("cell"),
            "sensor_id",
        )
        .agg(F.max(finite("temperature")).alias("temperature"))
    )
    return (
        skew_join(sensors, buckets, ["equipment_id", "cell"])
        .groupBy("equipment_id", "started_at", "ended_at", "episode_no", "n_failures")
        .agg(
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def _with_episode_number(spans: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("equipment_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = F.when(
        elapsed_micros(prev_max_end, "started_at") <= to_micros(gap), 0
    ).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.withColumn("episode_no", start_flag).withColumn(
        "episode_no", F.sum("episode_no").over(running_window)
    )


def _episode_aggregates() -> dict[str, Column]:
    return {
        "started_at": F.min("started_at"),
        "ended_at": F.max("ended_at"),
        "n_failures": F.sum("n_failures"),
    }
