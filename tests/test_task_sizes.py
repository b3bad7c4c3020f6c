"""Tests that larger inputs increase the task count rather than the task size, without changing results."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultline import limits
from faultline.analytics import failures, machines, sensors
from faultline.models.virtual_sensor import estimate_temperatures
from faultline.operators.sizing import repartition_for_write, measure_partition_sizes
from faultline.operators.windows import SlicedWindow
from faultline.schemas import LOG_LINES_SCHEMA
from faultline.sources.day_table import DayTable
from faultline.sources.logs import watch_parquet
from faultline.sources.manifests import LoadId
from faultline.streaming.batches import run_available_now
from faultline.streaming.failures import HourlyFailures
from faultline.streaming.ingest import ingest_stream
from faultline.streaming.readings import compute_sensor_ranges
from faultline.workspace import materialize, materialize_if_needed
from tests.comparison import assert_rows, collect_rows
from tests.helpers import counted_work, log_line, lookups, settings, upload, utc

TASK_ROWS = 500
SMALL_WRITE_CONF = {limits.WRITE_BYTES.key: str(TASK_ROWS * 50)}


def generate_synthetic_log(spark, n_machines=200, n_partitions=1):
    """Generate 6,000 rows over four months, three per failure. Temperature varies; vibration is constant or null."""
    failure_id = F.floor(F.col("id") / 3)
    equipment_id = failure_id % n_machines
    return spark.range(6000, numPartitions=n_partitions).select(
        equipment_id.alias("equipment_id"),
        (equipment_id * 3 + F.col("id") % 3).alias("sensor_id"),
        F.timestamp_seconds(failure_id * 5000 + int(utc(2023, 9, 1).timestamp())).alias(
            "event_timestamp"
        ),
        F.sin("id").alias("temperature"),
        F.when(F.col("id") % 7 > 0, 1.5).alias("vibration"),
    )


def assert_task_rows_within_limit(spark, transform, log_df, most=2 * TASK_ROWS):
    expected = collect_rows(transform(log_df))
    assert expected
    small_task_conf = {
        limits.TASK_ROWS.key: str(TASK_ROWS),
        limits.GROUP_ROWS.key: "100",
    }
    with settings(spark, small_task_conf), counted_work(spark) as metrics:
        assert_rows(transform(log_df), expected)
    assert 0 < metrics["task_rows"] <= most


def test_stuck_sensors(spark):
    assert_task_rows_within_limit(
        spark, sensors.stuck_sensors, generate_synthetic_log(spark)
    )


def test_rolling_baseline(spark):
    assert_task_rows_within_limit(
        spark, sensors.rolling_baseline, generate_synthetic_log(spark)
    )


def test_rolling_baseline_with_high_volume_sensors(spark):
    """Rows are partitioned by whole weeks, so task sizes are less even."""
    assert_task_rows_within_limit(
        spark,
        sensors.rolling_baseline,
        generate_synthetic_log(spark, n_machines=1),
        most=5 * TASK_ROWS,
    )


def test_failure_events(spark):
    assert_task_rows_within_limit(
        spark, failures.failure_events, generate_synthetic_log(spark)
    )


def test_sensor_correlations(spark):
    """The upper bound comes from the task that sums the sizes of the 2,000 failures."""
    assert_task_rows_within_limit(
        spark, machines.sensor_correlations, generate_synthetic_log(spark), most=2000
    )


def test_missing_value_imputation(spark):
    assert_task_rows_within_limit(
        spark, sensors.filled_holes, generate_synthetic_log(spark)
    )


def test_sliced_window_neighbours(spark):
    daily_window = SlicedWindow(
        ["sensor_id"], ["event_timestamp"], F.to_date("event_timestamp")
    )

    def add_neighbours(log_df):
        return daily_window.with_neighbours(
            log_df, F.col("vibration"), "previous", "next"
        )

    assert_task_rows_within_limit(
        spark, add_neighbours, generate_synthetic_log(spark, n_machines=1)
    )


def test_estimate_temperatures(spark):
    assert_task_rows_within_limit(
        spark,
        lambda df: estimate_temperatures(df, utc(2023, 12, 1)),
        generate_synthetic_log(spark),
    )


def test_estimate_temperatures_with_high_volume_machine(spark):
    assert_task_rows_within_limit(
        spark,
        lambda df: estimate_temperatures(df, utc(2023, 12, 1)),
        generate_synthetic_log(spark, n_machines=1),
    )


def test_estimate_temperatures_with_failures_too_large_for_one_task(spark):
    """Add two synthetic 150-sensor failures to the small ones, one before the cutoff and one after it."""
    event_time = F.when(F.col("id") < 150, F.lit(utc(2023, 10, 1))).otherwise(
        F.lit(utc(2023, 12, 2))
    )
    large_failures_df = spark.range(300).select(
        F.lit(0), F.col("id") % 150, event_time, F.cos("id"), F.lit(1.5)
    )
    log_df = generate_synthetic_log(spark, n_machines=1).union(large_failures_df)
    assert_task_rows_within_limit(
        spark, lambda df: estimate_temperatures(df, utc(2023, 12, 1)), log_df
    )


def test_compute_sensor_ranges(spark):
    def compute_temperature_ranges(log_df):
        return compute_sensor_ranges(log_df).select("sensor_id", "temperature_range.*")

    assert_task_rows_within_limit(
        spark,
        compute_temperature_ranges,
        generate_synthetic_log(spark, n_machines=10, n_partitions=2),
    )


def test_streaming_ingest_writes_in_bounded_tasks(spark, tmp_path):
    """The synthetic upload is skewed: 100 lines on each of 20 days, and 4,000 identical lines on another day."""
    times = [f"2024-01-{day:02} 03:04:05" for day in range(1, 21)] * 100 + [
        "2024-01-31 03:04:05"
    ] * 4000
    lines_df = upload(spark, [log_line(7, time) for time in times])
    lines_df.write.parquet(f"{tmp_path}/lines")
    stream_df = watch_parquet(spark, f"{tmp_path}/lines", LOG_LINES_SCHEMA)
    log_table = DayTable(spark, f"{tmp_path}/log")
    with settings(spark, SMALL_WRITE_CONF), counted_work(spark) as metrics:
        run_available_now(
            ingest_stream(
                stream_df, lambda: lookups(spark), log_table, f"{tmp_path}/progress"
            )
        )
    assert 0 < metrics["task_rows"] <= TASK_ROWS
    expected_df = lookups(spark).equipment_log(lines_df)
    assert_rows(
        log_table.read().select(*expected_df.columns), collect_rows(expected_df)
    )
    files_per_partition = Counter(
        Path(name).parent.name for name in log_table.read().inputFiles()
    )
    assert files_per_partition.pop("event_date=2024-01-31") > 1
    assert list(files_per_partition.values()) == [1] * 20


@pytest.mark.parametrize("time", [utc(2024, 1, 2), None], ids=["one day", "no time"])
def test_rewrite_splits_partition_of_identical_rows_across_tasks(spark, tmp_path, time):
    log_table = DayTable(spark, str(tmp_path), "at")
    log_table.append(
        spark.range(6000).select(F.lit(time).cast("timestamp").alias("at"))
    )
    with settings(spark, SMALL_WRITE_CONF), counted_work(spark) as metrics:
        log_table.rewrite(lambda df: df)
    assert 0 < metrics["task_rows"] <= 2 * TASK_ROWS
    assert_rows(log_table.read().select("at"), [(time,)] * 6000)


def test_materialized_input_is_written_in_bounded_tasks_without_extra_copy(
    spark, tmp_path
):
    df = materialize(generate_synthetic_log(spark))
    log_table = DayTable(spark, str(tmp_path))
    with settings(spark, SMALL_WRITE_CONF), counted_work(spark) as metrics:
        log_table.append(df)
    assert metrics["read"] == 2 * 6000
    assert 0 < metrics["task_rows"] <= TASK_ROWS
    assert_rows(log_table.read().drop("event_date"), collect_rows(df))


def test_parsed_shuffled_and_nondeterministic_dataframes_are_materialized(spark):
    lines_df = materialize(upload(spark, [log_line(7)]))
    for df in (
        lookups(spark).equipment_log(lines_df),
        lines_df.distinct(),
        lines_df.withColumn("draw", F.rand()),
    ):
        assert set(materialize_if_needed(df).inputFiles()).isdisjoint(
            lines_df.inputFiles()
        )


def test_repartition_with_stale_partition_sizes_preserves_rows(spark):
    df = spark.range(6000).withColumn("part", F.nullif(F.col("id") % 3, F.lit(0)))
    with settings(spark, SMALL_WRITE_CONF):
        assert_rows(
            repartition_for_write(
                df,
                "part",
                measure_partition_sizes(df.filter("part = 1"), F.col("part")),
            ),
            collect_rows(df),
        )


def test_hourly_failures_split_large_partition_across_files(spark, tmp_path):
    """6,000 synthetic machines fail at the same time. Each file holds the rows sorted by one task."""
    hour = utc(2024, 1, 2, 3)
    hourly = HourlyFailures(spark, str(tmp_path))
    reading_cols = {
        "group_name": F.lit("NORTH"),
        "event_timestamp": F.lit(hour),
        "temperature": F.lit(20.5),
    }
    with settings(spark, SMALL_WRITE_CONF):
        hourly.add(
            spark.range(6000).toDF("equipment_id").withColumns(reading_cols),
            LoadId("stream", 0),
        )
    assert_rows(hourly.read(), [("NORTH", hour, 6000, 6000, 20.5)])
    rows_per_file_df = (
        hourly.seen.read()
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(n_rows for _, n_rows in collect_rows(rows_per_file_df)) <= 2 * TASK_ROWS


@pytest.mark.parametrize(
    "broadcast_bytes",
    [limits.BROADCAST_BYTES.default, -1],
    ids=["broadcast", "shuffled"],
)
def test_hourly_failures_are_aggregated_in_bounded_tasks(
    spark, tmp_path, broadcast_bytes
):
    """Ingest a synthetic upload twice. In it, 300 machines fail ten times each, then the first fails 3,000 times."""
    lookup_tables = lookups(
        spark, [(n, "CODE", f"G{n}") for n in range(300)], [(n, n) for n in range(300)]
    )
    lines = [
        log_line(n, f"2024-01-02 03:04:{second:02}")
        for n in range(300)
        for second in range(10)
    ]
    lines += [
        log_line(0, f"2024-01-02 04:{second // 60:02}:{second % 60:02}")
        for second in range(3000)
    ]
    small_task_conf = {
        limits.TASK_ROWS.key: str(TASK_ROWS // 2),
        limits.BROADCAST_BYTES.key: str(broadcast_bytes),
    }
    hourly = HourlyFailures(spark, f"{tmp_path}/live")
    with settings(spark, SMALL_WRITE_CONF | small_task_conf), counted_work(
        spark
    ) as metrics:
        for _ in range(2):
            upload(spark, lines).write.mode("append").parquet(f"{tmp_path}/lines")
            stream_df = watch_parquet(spark, f"{tmp_path}/lines", LOG_LINES_SCHEMA)
            run_available_now(
                hourly.follow(stream_df, lambda: lookup_tables, f"{tmp_path}/progress")
            )
    first_hour_rows = [(f"G{n}", utc(2024, 1, 2, 3), 20, 10, 20.5) for n in range(300)]
    assert_rows(
        hourly.read(), [*first_hour_rows, ("G0", utc(2024, 1, 2, 4), 6000, 3000, 20.5)]
    )
    assert 0 < metrics["task_rows"] <= 2 * TASK_ROWS
