"""Approximate aggregations using fixed-size sketches, where an exact result would require a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.analytics.failures import drop_null_timestamps
from faultline.functions.clock import utc_day, utc_month
from faultline.functions.fields import SENSOR
from faultline.functions.measures import finite, unpivot_measures
from faultline.operators.parse import parse_lines

# 2 ** 14 registers: 16 kB per day, with a standard error of 0.8 percent.
_REGISTER_BITS = 14

ALARM_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_sensor_sketches(log: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of sensor IDs for each day."""
    return (
        drop_null_timestamps(log)
        .groupBy(utc_day("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("sensor_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def active_sensors(sketches: DataFrame, n_days: int = 30) -> DataFrame:
    """Estimate distinct sensor counts per day and over the trailing ``n_days``, using only the daily sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
        )
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"sensors_{n_days}_days"
            ),
        )
        .dropna(subset="n_rows")
    )


def group_percentiles(
    log: DataFrame,
    percentiles: Mapping[str, float] = ALARM_PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles per group and measure, with a rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "measured", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    return (
        log.select("group_name", unpivot_measures(measured=finite))
        .dropna(subset="measured")
        .groupBy("group_name", "measure")
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def chattering_sensors(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: sensors that produce at least ``min_share`` of an upload month's lines.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count. It is sized
    for an error well under a quarter of ``min_share``, and the threshold is three quarters of ``min_share``,
    so sensors below half of ``min_share`` are never returned.
    """
    top_k = math.ceil(2 / min_share)
    n_counters = math.ceil(20 / min_share)
    frequent_sensors = F.call_function(
        "approx_top_k", "sensor_id", F.lit(top_k), F.lit(n_counters)
    )
    return (
        parse_lines(lines, [SENSOR], keep=["uploaded_at"])
        .dropna(subset="sensor_id")
        .groupBy(utc_month("uploaded_at").alias("upload_month"))
        .agg(
            F.count("*").alias("month_lines"),
            F.inline(frequent_sensors).alias("sensor_id", "estimated_lines"),
        )
        .filter(F.col("estimated_lines") >= 0.75 * min_share * F.col("month_lines"))
        .select("upload_month", "sensor_id", "month_lines", "estimated_lines")
    )
