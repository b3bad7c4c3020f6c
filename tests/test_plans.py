"""Tests for physical plans: column pruning, shuffle counts and hot key distribution."""

import re

import pytest
from pyspark.sql import functions as F

from faultline import limits
from faultline.analytics import queries, sensors
from faultline.plans.queries import sql_equipment_log
from tests.comparison import collect_rows
from tests.helpers import get_executed_plan, settings, utc


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        queries.failure_events,
        queries.peak_sensors,
        queries.sensor_correlations,
        queries.sensor_profiles,
        queries.sensor_outliers,
        queries.rolling_sensor_baseline,
        queries.sensor_drift,
        queries.stuck_sensors,
        queries.fill_missing_measurements,
    ],
)
def test_query_without_hot_keys_shuffles_once_and_prunes_unused_columns(
    spark, odd_fleet, query
):
    plan = get_executed_plan(query(spark, odd_fleet))
    assert count_shuffles(plan) == 1
    assert "group_name" not in plan and "Python" not in plan


def test_sql_join_does_not_shuffle_logs_for_small_lookups(spark, odd_fleet):
    assert count_shuffles(get_executed_plan(sql_equipment_log(spark, odd_fleet))) == 0


@pytest.mark.parametrize("analysis", [sensors.rolling_baseline, sensors.filled_holes])
def test_hot_sensor_key_is_distributed_across_tasks(spark, analysis):
    log = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 500).alias("sensor_id"),
        F.timestamp_seconds(F.col("id") * 350 + int(utc(2023, 9, 1).timestamp())).alias(
            "event_timestamp"
        ),
        F.sin("id").alias("temperature"),
        F.when(F.col("id") % 2 == 0, F.cos("id")).alias("vibration"),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {limits.GROUP_ROWS.key: "1000", **shuffle_conf}):
        partition_counts = [
            n
            for _, n in collect_rows(
                analysis(log).groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_counts) < 0.1 * sum(partition_counts)
