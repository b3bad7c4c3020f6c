import pytest
from pyspark.sql import functions as F

from faultline import limits
from faultline.analytics.machines import sensor_correlations
from faultline.operators.joins import (
    join_lookup,
    many_to_many_join,
    skew_join,
    with_group_aggregates,
)
from faultline.operators.sizing import measure_bytes
from faultline.plans.views import run_sql
from tests.comparison import assert_rows, collect_rows
from tests.helpers import (
    counted_work,
    get_executed_plan,
    make_df,
    make_equipment_log,
    lookups,
    settings,
    utc,
)

# Lower the AQE thresholds so that a partition of a few thousand rows counts as skewed.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 1000)
    return spark.range(0, 30_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_broadcasts_only_within_limit_and_matches_plain_join(spark, how):
    facts = make_df(
        spark,
        "key bigint, fact string",
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")],
    )
    lookup = make_df(
        spark,
        "key bigint, name string",
        [(1, "x" * 1000), (1, "y"), (2, None), (None, "z")],
    )
    lookup_bytes = measure_bytes(lookup)
    assert 1000 < lookup_bytes < 2000
    for limit, is_broadcast in ((lookup_bytes, True), (lookup_bytes - 1, False)):
        with settings(spark, {limits.BROADCAST_BYTES.key: str(limit)}):
            joined = join_lookup(facts, lookup, ["key"], how)
            assert_rows(joined, collect_rows(facts.join(lookup, "key", how)))
            assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast


@pytest.mark.parametrize("hot_key", [7, None])
def test_join_lookup_salts_duplicate_hot_key_rows_when_lookup_exceeds_broadcast_limit(
    spark, hot_key
):
    facts = make_skewed_df(spark, hot_key).drop("value")
    lookup = spark.range(500).toDF("key").withColumn("n", F.lit(1))
    conf = {
        limits.BROADCAST_BYTES.key: "0",
        limits.GROUP_ROWS.key: "1000",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf | {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(facts, lookup, ["key"], "left")
        assert_rows(joined, collect_rows(facts.join(lookup, "key", "left")))
        assert (
            max(
                n
                for _, n in collect_rows(joined.groupBy(F.spark_partition_id()).count())
            )
            < 5000
        )


def test_skewed_partition_is_split_between_two_aggregations_on_join_key(spark):
    df = make_skewed_df(spark, 7)

    def count_below_max(joined):
        return joined.groupBy("key").agg(F.count_if(F.col("value") < F.col("highest")))

    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        baseline_df = count_below_max(
            df.join(df.groupBy("key").agg(F.max("value").alias("highest")), "key")
        )
        skew_aware_df = count_below_max(
            with_group_aggregates(df, ["key"], highest=F.max("value"))
        )
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_aware_df)
        assert_rows(skew_aware_df, collect_rows(baseline_df))


def test_skew_join_splits_skewed_null_key_partition(spark):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined = skew_join(
            make_skewed_df(spark, None), spark.range(500).toDF("key"), ["key"], "left"
        )
        assert "skew=true" in get_executed_plan(joined)
        assert joined.count() == 30_000


def test_many_to_many_join_returns_all_pairs_and_distributes_hot_key_across_tasks(
    spark,
):
    left, right = (
        spark.range(60).select(
            F.greatest("id", F.lit(49)).alias("key"), F.col("id").alias(n)
        )
        for n in "ab"
    )
    with settings(spark, {limits.PAIRS_PER_TASK.key: "100"}):
        pairs = many_to_many_join(left, right, ["key"])
        assert_rows(pairs, collect_rows(left.join(right, "key")))
        assert (
            pairs.withColumn("task", F.spark_partition_id())
            .filter("key = 49")
            .select("task")
            .distinct()
            .count()
            == 4
        )


@pytest.mark.parametrize(
    "join",
    [run_sql, lambda lines, lookup_tables: lookup_tables.equipment_log(lines)],
    ids=["sql", "frames"],
)
def test_large_lookup_join_scans_logs_once_and_distributes_hot_sensor(
    spark, tmp_path, join
):
    sensor_id = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 200)
    lines = spark.range(0, 300_000, numPartitions=12).select(
        F.format_string("sensor[%d]", sensor_id)
    )
    lines.write.text(str(tmp_path / "logs"))
    lookup_tables = lookups(spark, sensors=[(1, i) for i in range(200)])
    no_broadcast_conf = {
        limits.BROADCAST_BYTES.key: "-1",
        "spark.sql.files.maxPartitionBytes": "400k",
    }
    with settings(
        spark,
        no_broadcast_conf
        | {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        with counted_work(spark) as metrics:
            df = join(
                spark.read.text(str(tmp_path / "logs")).toDF("line"), lookup_tables
            )
            partition_counts = collect_rows(
                df.groupBy(F.spark_partition_id()).agg(
                    F.count("*"), F.count_if(df.sensor_id == 1)
                )
            )
    assert sum(n_rows for _, n_rows, _ in partition_counts) == 300_000
    assert sum(n_hot > 0 for *_, n_hot in partition_counts) >= 8
    assert metrics["read"] < 1.1 * 300_000


def test_sensor_correlations_salts_join_for_machine_with_many_sensors_and_few_rows(
    spark,
):
    rows = [
        (1, sensor, utc(2024, 1, day), float(sensor * day), 0.0)
        for sensor in range(1, 41)
        for day in range(1, 11)
    ]
    unsalted_df = sensor_correlations(make_equipment_log(spark, rows))
    with settings(spark, {limits.PAIRS_PER_TASK.key: "1000"}):
        salted_df = sensor_correlations(make_equipment_log(spark, rows))
        assert "_lane" in get_executed_plan(
            salted_df
        ) and "_lane" not in get_executed_plan(unsalted_df)
        assert_rows(salted_df, collect_rows(unsalted_df))
