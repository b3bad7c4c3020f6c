"""Upload reconciliation, duplicate detection and late-arrival metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import SECOND, elapsed_micros, utc_day, floor_periods
from faultline.functions.fields import SENSOR, TIMESTAMP
from faultline.operators.enrich import (
    NO_SENSOR,
    UNKNOWN_EQUIPMENT,
    UNMAPPED_SENSOR,
    Lookups,
)
from faultline.operators.parse import parse_timestamped_readings, parse_lines
from faultline.operators.windows import SlicedWindow
from faultline.schemas import READING_COLUMNS, UPLOAD_KEY
from faultline.workspace import materialize

# Each day's lags are ranked in slices of 2 ** 16 seconds.
_LAG_SLICE_BITS = 16


def reconcile_uploads(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Count dropped lines by reason, retained lines and output rows for each upload."""
    is_matched = F.col("fan_out") > 0
    is_incomplete = (
        F.isnull("event_timestamp") | F.isnull("temperature") | F.isnull("vibration")
    )
    return (
        lookups.with_fate(parse_lines(lines, keep=UPLOAD_KEY))
        .groupBy(*UPLOAD_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("reason") == NO_SENSOR).alias("n_no_sensor"),
            F.count_if(F.col("reason") == UNMAPPED_SENSOR).alias("n_unmapped"),
            F.count_if(F.col("reason") == UNKNOWN_EQUIPMENT).alias(
                "n_unknown_equipment"
            ),
            F.count_if(is_matched).alias("n_kept"),
            F.count_if(is_matched & is_incomplete).alias("n_incomplete"),
            F.sum("fan_out").alias("n_rows"),
        )
    )


def detect_resent_uploads(lines: DataFrame) -> DataFrame:
    """Count distinct and resent readings per upload, and classify it as 'empty', 'new', 'duplicate' or 'overlap'.

    Uploads are never compared pairwise. Each reading is attributed to the earliest upload that contains
    it and counts as resent in all others.
    """
    is_reading = F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull()
    deduplicated_df = materialize(parse_lines(lines, keep=UPLOAD_KEY).distinct())
    first_upload = F.min(F.struct("uploaded_at", "file_name")).alias("first")
    first_seen_df = (
        deduplicated_df.filter(is_reading)
        .groupBy(*READING_COLUMNS)
        .agg(first_upload)
        .select("first.*", F.lit(True).alias("is_first"))
    )
    counts_df = (
        deduplicated_df.select(*UPLOAD_KEY, is_reading.alias("is_reading"))
        .unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy(*UPLOAD_KEY)
        .agg(
            F.count_if("is_reading").alias("n_readings"),
            (F.count_if("is_reading") - F.count_if("is_first")).alias("n_resent"),
        )
    )
    verdict = (
        F.when(F.col("n_readings") == 0, "empty")
        .when(F.col("n_resent") == 0, "new")
        .when(F.col("n_resent") == F.col("n_readings"), "duplicate")
        .otherwise("overlap")
    )
    return counts_df.withColumn("verdict", verdict)


def compute_arrival_lag(lines: DataFrame) -> DataFrame:
    """Summarize the lag between event time and upload time for each event date.

    Lags are whole seconds, so exact percentiles can be computed from the count per distinct lag.
    """
    lag_seconds = floor_periods(
        elapsed_micros("event_timestamp", "uploaded_at"), SECOND
    )
    arrivals_df = materialize(
        parse_timestamped_readings(lines, [TIMESTAMP, SENSOR], keep=UPLOAD_KEY)
        .groupBy(
            utc_day("event_timestamp").alias("event_date"),
            *UPLOAD_KEY,
            lag_seconds.alias("lag"),
        )
        .agg(F.count("*").alias("n"))
    )
    daily_stats_df = arrivals_df.groupBy("event_date").agg(
        F.sum("n").alias("n_lines"),
        F.count_distinct(*UPLOAD_KEY).alias("n_uploads"),
        F.sum(
            F.when(utc_day("uploaded_at") > F.col("event_date"), F.col("n")).otherwise(
                0
            )
        ).alias("n_late"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    lag_window = SlicedWindow(
        ["event_date"], ["lag"], F.shiftright("lag", _LAG_SLICE_BITS)
    )
    cumulative_df = lag_window.with_running_total(
        arrivals_df.groupBy("event_date", "lag").agg(F.sum("n").alias("n")),
        F.col("n"),
        "n_so_far",
        "n_all",
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("n_so_far") * 100 >= F.col("n_all") * percent, F.col("lag"))
        )

    percentiles_df = cumulative_df.groupBy("event_date").agg(
        lag_percentile(50).alias("median_lag"), lag_percentile(95).alias("p95_lag")
    )
    return daily_stats_df.join(percentiles_df, "event_date").select(
        "event_date",
        "n_lines",
        "n_uploads",
        "n_late",
        "median_lag",
        "p95_lag",
        "last_uploaded_at",
    )
