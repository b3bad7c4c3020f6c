"""Estimate a sensor's temperature from the other sensors' readings for the same failure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.analytics.failures import drop_null_timestamps
from faultline.analytics.machines import EQUIPMENT_SENSOR_KEY
from faultline.analytics.sensors import max_readings
from faultline.functions.clock import timestamp_literal
from faultline.operators.groups import GroupOps, apply_per_group
from faultline.schemas import FAILURE_KEY

# Offset-corrected readings are summed as integer thousandths of a degree. Subtracting a sensor's own
# contribution from an integer sum is exact, so its reading cannot leak into its estimate.
_UNITS_PER_DEGREE = 1000

# A reading outside these training quantiles by more than this fraction of their range is treated as a
# spike or a fault code and excluded from the other sensors' estimates.
_PLAUSIBLE_QUANTILES = [0.01, 0.99]
_PLAUSIBLE_MARGIN = 0.25
_MAX_DEGREES = 10_000


def estimate_temperatures(log_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a leave-one-out ``estimate`` of each temperature at or after ``cutoff``, for sensors with training data.

    Assumes that a failure brings the whole machine to one temperature level and that each sensor reads a
    constant offset from it. The offsets are learned as medians. The estimate is the mean of the other
    sensors' offset-corrected readings plus the sensor's own offset. If no other sensor has a usable
    reading, it falls back to ``usual``, the sensor's training median.
    """
    is_training = F.col("event_timestamp") < timestamp_literal(cutoff)
    training_reading = F.when(is_training, F.col("measured"))
    deviation = F.when(F.col("n_trained") > 1, training_reading - F.col("level"))
    is_plausible = F.col("measured").between(
        *_compute_plausible_range(log_df.filter(is_training))
    )
    corrected_reading = F.when(
        is_plausible, F.rint((F.col("measured") - F.col("offset")) * _UNITS_PER_DEGREE)
    ).try_cast("long")

    def with_failure_level(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        readings = (
            max_readings(df, *EQUIPMENT_SENSOR_KEY)
            .withColumnRenamed("temperature", "measured")
            .drop("vibration")
        )
        readings = group_ops.with_median(
            readings, FAILURE_KEY, training_reading, "level"
        )
        return group_ops.with_totals(
            readings, FAILURE_KEY, n_trained=F.count(training_reading)
        )

    def with_corrected_totals(readings: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.with_totals(
            readings,
            FAILURE_KEY,
            sum_of_all=F.try_sum("witness"),
            n_of_all=F.count("witness"),
        )

    def with_corrected_readings(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        readings = group_ops.per_subgroup(
            drop_null_timestamps(df), FAILURE_KEY, with_failure_level
        )
        readings = group_ops.with_median(
            readings, EQUIPMENT_SENSOR_KEY, deviation, "offset"
        )
        readings = group_ops.with_median(
            readings, EQUIPMENT_SENSOR_KEY, training_reading, "usual"
        )
        test_df = readings.filter(~is_training & F.isnotnull("usual")).withColumn(
            "witness", corrected_reading
        )
        return group_ops.per_subgroup(test_df, FAILURE_KEY, with_corrected_totals)

    leave_one_out_mean = F.try_divide(
        F.try_subtract("sum_of_all", F.zeroifnull("witness")),
        (F.col("n_of_all") - F.isnotnull("witness").cast("int")) * _UNITS_PER_DEGREE,
    )
    estimate = F.coalesce(leave_one_out_mean + F.col("offset"), "usual").alias(
        "estimate"
    )
    corrected_df = apply_per_group(log_df, ["equipment_id"], with_corrected_readings)
    return corrected_df.select(
        *EQUIPMENT_SENSOR_KEY, "event_timestamp", "measured", "usual", estimate
    )


def _compute_plausible_range(train_df: DataFrame) -> tuple[float, float]:
    """Return the lower and upper bounds of a plausible temperature.

    Rounding to whole degrees gives a histogram of bounded size which, unlike a sketch, is independent of row order.
    """
    degrees = F.when(F.abs("temperature") <= _MAX_DEGREES, F.rint("temperature"))
    low, high = train_df.agg(F.percentile(degrees, _PLAUSIBLE_QUANTILES)).first()[
        0
    ] or (0.0, 0.0)
    margin = _PLAUSIBLE_MARGIN * (high - low) + 1
    return low - margin, high + margin
