"""Per-sensor time series analytics.

Most analyses use one reading per sensor, measure and timestamp: the maximum finite value across all
machines the sensor is stored under. Duplicate loads and shared sensors therefore do not affect them.
"""

from __future__ import annotations

import operator
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.analytics.failures import drop_null_timestamps
from faultline.functions.clock import DAY, WEEK, elapsed_micros, to_micros, period_index
from faultline.functions.measures import finite, unpivot_measures
from faultline.operators.groups import GroupOps, apply_per_group
from faultline.schemas import MEASURES

CHANNEL_KEY = ("sensor_id", "measure")

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


def max_readings(log: DataFrame, *keys: str) -> DataFrame:
    """Return each measure's maximum finite value per ``keys`` and timestamp, or null if there is none."""
    return (
        drop_null_timestamps(log)
        .groupBy(*keys, "event_timestamp")
        .agg(*(F.max(finite(name)).alias(name) for name in MEASURES))
    )


def sensor_readings_with_nulls(log: DataFrame) -> DataFrame:
    """Return one row per sensor, timestamp and measure. ``measured`` is null if no finite value was logged."""
    return max_readings(log, "sensor_id").select(
        "sensor_id", "event_timestamp", unpivot_measures(measured=F.col)
    )


def sensor_readings(log: DataFrame) -> DataFrame:
    return (
        sensor_readings_with_nulls(log)
        .filter(F.isnotnull("measured"))
        .select(*CHANNEL_KEY, "event_timestamp", "measured")
    )


def sensor_profiles(log: DataFrame) -> DataFrame:
    """Compute summary statistics and exact percentiles of deduplicated readings per sensor and measure."""

    def compute_profiles(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        readings = df.select(
            "sensor_id",
            "event_timestamp",
            *(finite(name).alias(name) for name in MEASURES),
        )
        return group_ops.percentiles(
            readings.distinct().select("sensor_id", unpivot_measures(measured=F.col)),
            CHANNEL_KEY,
            "measured",
            {"median_value": 0.5, "p95_value": 0.95},
            n_values=F.count("measured"),
            n_missing=F.count_if(F.isnull("measured")),
            min_value=F.min("measured"),
            max_value=F.max("measured"),
            mean_value=F.mean("measured"),
            std_value=F.stddev("measured"),
        )

    return apply_per_group(log, ["sensor_id"], compute_profiles)


def sensor_outliers(
    log: DataFrame, threshold: float = 3.5, min_points: int = 10
) -> DataFrame:
    """Return the readings whose absolute modified z-score exceeds ``threshold``.

    The score uses the sensor's median and median absolute deviation, which are robust to spikes.
    """
    deviation = F.col("measured") - F.col("median_value")

    def find_outliers(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        readings = group_ops.with_median(
            sensor_readings(df), CHANNEL_KEY, F.col("measured"), "median_value"
        )
        readings = group_ops.with_median(readings, CHANNEL_KEY, F.abs(deviation), "mad")
        return (
            group_ops.with_totals(readings, CHANNEL_KEY, n_points=F.count("*"))
            .withColumn("score", F.try_divide(_MAD_PER_SIGMA * deviation, "mad"))
            .filter((F.col("n_points") >= min_points) & (F.abs("score") > threshold))
            .drop("n_points")
        )

    return apply_per_group(log, ["sensor_id"], find_outliers)


def rolling_baseline(log: DataFrame, span: timedelta = WEEK) -> DataFrame:
    """Return each reading with the count, mean and maximum of its sensor's readings in the preceding ``span``.

    A sliding window would re-aggregate the whole span for every reading. Instead, time is split into blocks
    of length ``span``. A reading's baseline combines the prefix of its own block up to its offset with the
    suffix of the previous block from that offset. Each reading is replicated into the next block, so both
    parts are running aggregates. A sensor's blocks are independent and can be processed in parallel.
    """
    offset = F.pmod(F.unix_micros("event_timestamp"), F.lit(to_micros(span)))
    block_window = Window.partitionBy(*CHANNEL_KEY, "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = {
        "start": (
            F.when(~F.col("is_echo"), F.col("measured")),
            block_window.orderBy("offset", "is_echo"),
        ),
        "end": (
            F.when(F.col("is_echo"), F.col("measured")),
            block_window.orderBy(F.desc("offset"), F.desc("is_echo")),
        ),
    }
    running_aggs = {
        f"{part}_{name}": agg_fn(value).over(window)
        for part, (value, window) in parts.items()
        for name, agg_fn in (("count", F.count), ("sum", F.sum), ("max", F.max))
    }
    n_baseline = F.col("start_count") + F.col("end_count")
    baseline_sum = F.zeroifnull("start_sum") + F.zeroifnull("end_sum")

    def add_running_aggregates(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        replicated_readings = (
            sensor_readings(df)
            .select(
                "*",
                offset.alias("offset"),
                F.explode(F.lit([False, True])).alias("is_echo"),
            )
            .withColumn(
                "block",
                period_index("event_timestamp", span) + F.col("is_echo").cast("int"),
            )
        )
        blocks = group_ops.arranged(
            replicated_readings, [*CHANNEL_KEY, "block"], fan_out=2 * len(MEASURES)
        )
        return blocks.withColumns(running_aggs).filter(~F.col("is_echo"))

    return apply_per_group(log, ["sensor_id"], add_running_aggregates).select(
        *CHANNEL_KEY,
        "event_timestamp",
        "measured",
        n_baseline.alias("n_baseline"),
        F.try_divide(baseline_sum, n_baseline).alias("baseline_mean"),
        F.greatest("start_max", "end_max").alias("baseline_max"),
    )


def sensor_drift(log: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares trend per sensor and measure, and return its slope per day and R-squared."""
    # Measure time relative to the sensor's latest timestamp; large epoch offsets would lose precision.
    days = elapsed_micros("last", "event_timestamp") / to_micros(DAY)
    has_variance = F.min("measured") < F.max("measured")

    def fit_trend(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return (
            group_ops.with_totals(
                max_readings(df, "sensor_id"),
                ["sensor_id"],
                last=F.max("event_timestamp"),
            )
            .select("sensor_id", days.alias("days"), unpivot_measures(measured=F.col))
            .dropna(subset="measured")
            .groupBy(*CHANNEL_KEY)
            .agg(
                F.count("*").alias("n_points"),
                F.when(has_variance, F.regr_slope("measured", "days"))
                .otherwise(0.0)
                .alias("slope_per_day"),
                F.when(has_variance, F.regr_r2("measured", "days")).alias("r_squared"),
            )
        )

    return apply_per_group(log, ["sensor_id"], fit_trend).filter(
        F.col("n_points") >= min_points
    )


def stuck_sensors(log: DataFrame, min_points: int = 5) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive readings with the same value."""

    def aggregate_runs(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        numbered_readings = group_ops.timeline(CHANNEL_KEY).with_run_numbers(
            sensor_readings(df),
            F.col("measured"),
            operator.eq,
            number="run_no",
            total="n_runs",
        )
        return numbered_readings.groupBy(*CHANNEL_KEY, "run_no").agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.min("measured").alias("stuck_value"),
            F.count("*").alias("n_points"),
            F.some(F.col("run_no") == F.col("n_runs")).alias("ongoing"),
        )

    return (
        apply_per_group(log, ["sensor_id"], aggregate_runs)
        .filter(F.col("n_points") >= min_points)
        .drop("run_no")
    )


def filled_holes(log: DataFrame) -> DataFrame:
    """Return each null reading with a value linearly interpolated from the nearest non-null readings."""
    valid_reading = F.when(
        F.isnotnull("measured"),
        F.struct(F.col("event_timestamp").alias("at"), "measured"),
    )

    def find_missing_readings(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        readings = group_ops.timeline(CHANNEL_KEY).with_neighbours(
            sensor_readings_with_nulls(df), valid_reading, "previous", "next"
        )
        return readings.filter(F.isnull("measured"))

    weight = elapsed_micros("previous.at", "event_timestamp") / elapsed_micros(
        "previous.at", "next.at"
    )
    interpolated = (
        F.col("previous.measured")
        + (F.col("next.measured") - F.col("previous.measured")) * weight
    )
    return apply_per_group(log, ["sensor_id"], find_missing_readings).select(
        *CHANNEL_KEY,
        "event_timestamp",
        F.col("previous.at").alias("previous_at"),
        F.col("next.at").alias("next_at"),
        F.coalesce(interpolated, "previous.measured", "next.measured").alias("filled"),
    )
