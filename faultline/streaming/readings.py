"""Incrementally maintained views of the readings in a stream of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.measures import finite, unpivot_measures
from faultline.operators.joins import join_lookup
from faultline.operators.parse import parse_timestamped_readings, parse_lines
from faultline.operators.sizing import repartition_by_row_count
from faultline.plans.maintenance import insert_missing
from faultline.schemas import LINE_KEY, LINE_SCHEMA, MEASURES, READING_COLUMNS
from faultline.sources.day_table import DayTable
from faultline.sources.manifests import LoadId
from faultline.sources.table import Table
from faultline.streaming.batches import for_each_load

_LATEST_SCHEMA = """
    sensor_id bigint, event_timestamp timestamp, temperature double, vibration double,
    uploaded_at timestamp, n_lines bigint
"""
_ALERTS_SCHEMA = f"""
    {LINE_SCHEMA}, measure string, sensor_id bigint, event_timestamp timestamp,
    measured double, side string, bound double
"""


def append_distinct_readings(
    lines: DataFrame, table: DayTable, checkpoint: str
) -> DataStreamWriter:
    """Append deduplicated readings to ``table``, regardless of how late a duplicate arrives.

    Deduplicates against the target table, since ``dropDuplicates`` would keep every reading in the state store forever.
    """
    readings = parse_timestamped_readings(lines).select(*READING_COLUMNS)
    table.ensure_columns(readings)
    return for_each_load(
        readings,
        checkpoint,
        lambda batch_df, load_id: insert_missing(table, batch_df, load=load_id),
    )


class LatestReadings:
    """The latest reading and line count per sensor. Late data never overwrites a newer reading.

    The streaming state holds one row per sensor. Each batch appends only the changed sensors, and reads select the
    latest row for each (merge-on-read). Every ``fold_every`` batches, the table is compacted to drop superseded rows.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_every: int = 50):
        self.table = Table(spark, folder)
        self.table.ensure_columns(_LATEST_SCHEMA)
        self.fold_every = fold_every

    def read(self) -> DataFrame:
        return _get_latest_per_sensor(self.table.read())

    def follow(self, lines: DataFrame, checkpoint: str) -> DataStreamWriter:
        latest = F.max(
            F.struct(
                "event_timestamp", "uploaded_at", "file_name", "line_no", *MEASURES
            )
        )
        latest_cols = (
            latest[name].alias(name)
            for name in ("event_timestamp", *MEASURES, "uploaded_at")
        )
        updates = (
            parse_timestamped_readings(lines, keep=LINE_KEY)
            .groupBy("sensor_id")
            .agg(*latest_cols, F.count("*").alias("n_lines"))
        )
        return for_each_load(updates, checkpoint, self._upsert).outputMode("update")

    def _upsert(self, updates: DataFrame, load_id: LoadId) -> None:
        self.table.append(updates, load_id)
        if len(self.table.manifest().folders) > self.fold_every:
            self.table.rewrite(_get_latest_per_sensor)


def _get_latest_per_sensor(states: DataFrame) -> DataFrame:
    """Return the latest row per sensor. ``n_lines`` increases with every update, so it serves as the version."""
    return (
        states.groupBy("sensor_id")
        .agg(F.max_by(F.struct("*"), "n_lines").alias("newest"))
        .select("newest.*")
    )


def compute_sensor_ranges(history: DataFrame, min_timestamps: int = 20) -> DataFrame:
    """Compute each sensor's minimum and maximum per measure as ``<measure>_range``.

    A range requires finite values at ``min_timestamps`` or more distinct timestamps.
    """
    bounds_per_timestamp = (
        repartition_by_row_count(
            history.dropna(subset="event_timestamp"),
            "sensor_id",
            "event_timestamp",
            n_rows=history.count(),
        )
        .groupBy("sensor_id", "event_timestamp")
        .agg(
            *(F.min(finite(measure)).alias(f"{measure}_low") for measure in MEASURES),
            *(F.max(finite(measure)).alias(f"{measure}_high") for measure in MEASURES),
        )
    )
    range_cols = (
        F.when(
            F.count(f"{measure}_low") >= min_timestamps,
            F.struct(
                F.min(f"{measure}_low").alias("low"),
                F.max(f"{measure}_high").alias("high"),
            ),
        ).alias(f"{measure}_range")
        for measure in MEASURES
    )
    return (
        bounds_per_timestamp.groupBy("sensor_id")
        .agg(*range_cols)
        .dropna("all", subset=[f"{name}_range" for name in MEASURES])
    )


def detect_range_alerts(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one alert per line and measure whose value is strictly outside the sensor's known range."""
    measurements = join_lookup(readings, ranges, ["sensor_id"]).select(
        *LINE_KEY,
        "sensor_id",
        "event_timestamp",
        unpivot_measures(measured=F.col, known=lambda name: F.col(f"{name}_range")),
    )
    is_above = F.col("measured") > F.col("known.high")
    is_below = F.col("measured") < F.col("known.low")
    return measurements.filter(is_above | is_below).select(
        *LINE_KEY,
        "measure",
        "sensor_id",
        "event_timestamp",
        "measured",
        F.when(is_above, "above").otherwise("below").alias("side"),
        F.when(is_above, F.col("known.high"))
        .otherwise(F.col("known.low"))
        .alias("bound"),
    )


def append_range_alerts(
    lines: DataFrame, ranges: DataFrame, alerts: Table, checkpoint: str
) -> DataStreamWriter:
    """Append range alerts for incoming lines. ``ranges`` is read for every batch, so it should be a stored table."""
    alerts.ensure_columns(_ALERTS_SCHEMA)
    return for_each_load(
        parse_lines(lines, keep=LINE_KEY),
        checkpoint,
        lambda batch_df, load_id: alerts.append(
            detect_range_alerts(batch_df, ranges), load_id
        ),
    )
