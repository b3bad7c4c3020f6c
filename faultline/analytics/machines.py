"""Comparisons between sensors on the same machine."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.analytics.failures import drop_null_timestamps, distinct_failures
from faultline.analytics.reliability import with_next_failure
from faultline.analytics.sensors import max_readings
from faultline.functions.measures import finite, unpivot_measures
from faultline.operators.groups import (
    GroupOps,
    apply_per_group,
    apply_pairwise_per_group,
)
from faultline.operators.joins import join_lookup, skew_join, with_group_aggregates
from faultline.schemas import FAILURE_KEY, MEASURES
from faultline.workspace import materialize

EQUIPMENT_SENSOR_KEY = ("equipment_id", "sensor_id")


def expected_sensors(sensor_map: DataFrame) -> DataFrame:
    return sensor_map.select(*EQUIPMENT_SENSOR_KEY).dropna().distinct()


def peak_sensors(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Per machine and measure, return the sensors that most often had a failure's peak temperature or vibration."""
    metrics = {
        "temperature": finite("temperature"),
        "vibration": F.abs(finite("vibration")),
    }

    def with_peaks(df: DataFrame, groups: GroupOps) -> DataFrame:
        values = df.groupBy(*FAILURE_KEY, "sensor_id").agg(
            *(F.max(metrics[name]).alias(name) for name in MEASURES)
        )
        return groups.with_totals(
            values, FAILURE_KEY, **{f"{name}_peak": F.max(name) for name in MEASURES}
        )

    def count_peaks(df: DataFrame, groups: GroupOps) -> DataFrame:
        return (
            groups.per_subgroup(df, FAILURE_KEY, with_peaks)
            .select(
                *EQUIPMENT_SENSOR_KEY,
                unpivot_measures(
                    is_peak=lambda name: F.col(name) == F.col(f"{name}_peak")
                ),
            )
            .groupBy(*EQUIPMENT_SENSOR_KEY, "measure")
            .agg(
                F.count_if("is_peak").alias("n_peaks"),
                F.count("is_peak").alias("n_failures"),
            )
        )

    counts = apply_per_group(
        drop_null_timestamps(log), ["equipment_id"], count_peaks
    ).filter(F.col("n_peaks") > 0)
    # Spark pushes the row_number limit below the shuffle, so the window processes only a few rows per machine.
    rank = F.row_number().over(
        Window.partitionBy("equipment_id", "measure").orderBy(
            F.desc("n_peaks"), "sensor_id"
        )
    )
    ranked = counts.select(
        "equipment_id",
        "measure",
        rank.alias("place"),
        "sensor_id",
        "n_peaks",
        "n_failures",
    )
    return ranked.filter(F.col("place") <= top_n)


def incomplete_failures(log: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Return failures where any of the machine's mapped sensors did not report, with the missing sensor IDs."""
    sensors = with_group_aggregates(
        expected_sensors(sensor_map), ["equipment_id"], n_expected=F.count("*")
    )
    expected = join_lookup(distinct_failures(log), sensors, ["equipment_id"])
    missing_ids = F.sort_array(F.collect_list("sensor_id")).cast("array<string>")
    return (
        expected.join(
            distinct_failures(log, "sensor_id"),
            [*FAILURE_KEY, "sensor_id"],
            "left_anti",
        )
        .groupBy(*FAILURE_KEY, "n_expected")
        .agg(
            F.count("*").alias("n_missing"),
            F.array_join(missing_ids, ",").alias("missing_sensors"),
        )
    )


def silent_sensors(
    log: DataFrame, sensor_map: DataFrame, min_missed: int = 3
) -> DataFrame:
    """Return mapped sensors that are missing from at least the last ``min_missed`` failures of their machine.

    A sensor's last report always corresponds to a failure of its machine. Numbering the failures once
    therefore gives each sensor's missed count without joining every sensor to every failure.
    """

    def with_failure_number(df: DataFrame, groups: GroupOps) -> DataFrame:
        intervals = with_next_failure(df, groups)
        return groups.timeline(["equipment_id"]).with_running_total(
            intervals, F.lit(1), "failure_no", "n_all"
        )

    failures = materialize(distinct_failures(log))
    missed_since_report = apply_per_group(
        failures, ["equipment_id"], with_failure_number
    ).select(
        "equipment_id",
        F.col("event_timestamp").alias("last_reported"),
        F.col("next_failure").alias("first_missed"),
        (F.col("n_all") - F.col("failure_no")).alias("n_missed"),
    )
    missed_since_start = failures.groupBy("equipment_id").agg(
        F.min("event_timestamp").alias("first_missed"), F.count("*").alias("n_missed")
    )
    reports = (
        drop_null_timestamps(log)
        .groupBy(*EQUIPMENT_SENSOR_KEY)
        .agg(F.max("event_timestamp").alias("last_reported"))
    )
    sensors = materialize(
        expected_sensors(sensor_map).join(reports, list(EQUIPMENT_SENSOR_KEY), "left")
    )
    stopped_reporting = skew_join(
        sensors, missed_since_report, ["equipment_id", "last_reported"]
    )
    never_reported = skew_join(
        sensors.filter(F.isnull("last_reported")), missed_since_start, ["equipment_id"]
    )
    return (
        stopped_reporting.unionByName(never_reported)
        .filter(F.col("n_missed") >= min_missed)
        .select(*EQUIPMENT_SENSOR_KEY, "last_reported", "first_missed", "n_missed")
    )


def sensor_correlations(log: DataFrame, min_shared: int = 10) -> DataFrame:
    """Compute Pearson correlations between a machine's channels that share at least ``min_shared`` timestamps.

    A channel is a (sensor, measure) pair. The correlation is null if either channel is constant over the shared
    timestamps. Values are paired only within a failure, and their products are aggregated map-side.
    """

    def build_correlation_struct(measure_a: str, measure_b: str) -> Column:
        a = F.col(measure_a)
        b = F.col("partner")[measure_b]
        return F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.regr_count(a, b).alias("n_shared"),
            F.try_divide(
                F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
            ).alias("correlation"),
        )

    def correlate(df: DataFrame, groups: GroupOps) -> DataFrame:
        values = groups.with_totals(
            max_readings(df, *EQUIPMENT_SENSOR_KEY),
            EQUIPMENT_SENSOR_KEY,
            n_instants=F.count("*"),
        )
        eligible = values.filter(F.col("n_instants") >= min_shared)
        return (
            groups.with_partners(
                eligible, FAILURE_KEY, F.struct("sensor_id", *MEASURES)
            )
            .withColumns(
                {"sensor_a": F.col("sensor_id"), "sensor_b": F.col("partner.sensor_id")}
            )
            .filter(F.col("sensor_a") <= F.col("sensor_b"))
            .groupBy("equipment_id", "sensor_a", "sensor_b")
            .agg(
                F.inline(
                    F.array(
                        *(
                            build_correlation_struct(*measures)
                            for measures in product(MEASURES, repeat=2)
                        )
                    )
                )
            )
        )

    return (
        apply_pairwise_per_group(
            drop_null_timestamps(log), ["equipment_id"], FAILURE_KEY, correlate
        )
        .filter(
            (F.col("sensor_a") < F.col("sensor_b"))
            | (F.col("measure_a") < F.col("measure_b"))
        )
        .filter(F.col("n_shared") >= min_shared)
        .select(
            "equipment_id",
            "sensor_a",
            "measure_a",
            "sensor_b",
            "measure_b",
            "n_shared",
            "correlation",
        )
    )
