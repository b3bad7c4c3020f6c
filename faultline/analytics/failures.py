"""Failure counts and summary statistics.

A failure is a distinct (machine, timestamp) pair in the equipment log, regardless of how many sensors or
duplicate rows it has. Rows with a null timestamp are ignored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day, utc_month
from faultline.functions.measures import finite, unpivot_measures
from faultline.operators.groups import apply_by_key_size
from faultline.operators.joins import skew_join
from faultline.operators.percentiles import (
    compute_exact_percentiles,
    percentile_of_sorted,
)
from faultline.operators.sizing import repartition_by_row_count
from faultline.operators.windows import SlicedWindow
from faultline.schemas import FAILURE_KEY, MEASURES
from faultline.workspace import materialize

# Means are ranked in log-scale buckets. About 11,000 buckets cover the full range of a 64-bit count.
_BUCKETS_PER_LOG_UNIT = 256


def drop_null_timestamps(log: DataFrame) -> DataFrame:
    return log.filter(F.col("event_timestamp").isNotNull())


def distinct_failures(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct combinations of the failure key and any ``extra_cols``."""
    return drop_null_timestamps(log).select(*FAILURE_KEY, *extra_cols).distinct()


def failure_counts(failures: DataFrame) -> DataFrame:
    return failures.groupBy("equipment_id").agg(F.count("*").alias("n_failures"))


def group_memberships(equipment: DataFrame) -> DataFrame:
    """Return the distinct non-null (machine, group) pairs in the equipment lookup table."""
    return equipment.select("equipment_id", "group_name").dropna().distinct()


def failure_events(log: DataFrame) -> DataFrame:
    """Return one row per failure with the min, mean and max of each measure over its distinct readings."""
    agg_funcs = {"min": F.min, "mean": F.mean, "max": F.max}
    df = repartition_by_row_count(
        drop_null_timestamps(log), *FAILURE_KEY, n_rows=log.count()
    )
    readings = df.groupBy(
        *FAILURE_KEY, "sensor_id", *(finite(name).alias(name) for name in MEASURES)
    ).count()
    return readings.groupBy(*FAILURE_KEY).agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        *(
            func(measure).alias(f"{name}_{measure}")
            for measure in MEASURES
            for name, func in agg_funcs.items()
        ),
    )


def failure_signatures(log: DataFrame) -> DataFrame:
    """Compute the median of each measure's distinct finite values per failure, or null if there are none."""

    def small_group_medians(df: DataFrame) -> DataFrame:
        sets = df.groupBy(*FAILURE_KEY).agg(
            *(F.sort_array(F.collect_set(name)).alias(name) for name in MEASURES)
        )
        return sets.withColumns(
            {name: percentile_of_sorted(F.col(name), 0.5) for name in MEASURES}
        )

    def large_group_medians(df: DataFrame) -> DataFrame:
        values = materialize(
            df.select(*FAILURE_KEY, unpivot_measures(measured=F.col)).distinct()
        )
        medians = compute_exact_percentiles(
            values, [*FAILURE_KEY, "measure"], "measured", {"median": 0.5}
        )
        return (
            medians.groupBy(*FAILURE_KEY).pivot("measure", list(MEASURES)).max("median")
        )

    # Adding zero normalizes -0.0 to 0.0; collect_set would otherwise treat them as distinct values.
    values = drop_null_timestamps(log).select(
        *FAILURE_KEY, *((finite(name) + 0.0).alias(name) for name in MEASURES)
    )
    return apply_by_key_size(
        values, FAILURE_KEY, small=small_group_medians, large=large_group_medians
    )


def failure_rollup(log: DataFrame) -> DataFrame:
    """Count failures and failing machines at the total, group and machine levels, both monthly and all-time.

    A failure stored under two groups counts toward both groups, but only once toward the total.
    """

    def count_per_machine(*group_cols: str) -> DataFrame:
        month = utc_month("event_timestamp").alias("month")
        monthly_counts = (
            distinct_failures(log, *group_cols)
            .groupBy(*group_cols, "equipment_id", month)
            .count()
        )
        period_counts = monthly_counts.withColumn(
            "period", F.explode(F.array("month", F.lit("all")))
        )
        return period_counts.groupBy(*group_cols, "equipment_id", "period").agg(
            F.sum("count").alias("n_failures")
        )

    aggs = (F.sum("n_failures").alias("n_failures"), F.count("*").alias("n_equipment"))
    keys = ["group_name", "equipment_id", "period"]
    level = (
        F.when(F.grouping("equipment_id") == 1, "group")
        .otherwise("equipment")
        .alias("level")
    )
    groups = (
        count_per_machine("group_name")
        .groupingSets([keys, ["group_name", "period"]], *keys)
        .agg(level, *aggs)
    )
    total = (
        count_per_machine().groupBy("period").agg(F.lit("total").alias("level"), *aggs)
    )
    return groups.unionByName(total, allowMissingColumns=True).select(
        "level", *keys, "n_failures", "n_equipment"
    )


def top_failing_equipment(
    log: DataFrame, equipment: DataFrame, n_places: int = 10
) -> DataFrame:
    """Return the top ``n_places`` machines by failure count, with their share of all failures."""
    counts = materialize(failure_counts(distinct_failures(log)))
    total_failures = counts.agg(F.sum("n_failures")).scalar()
    sort_cols = (F.desc("n_failures"), "equipment_id")
    top_machines = counts.orderBy(*sort_cols).limit(n_places)
    matched_equipment = equipment.join(top_machines, "equipment_id", "left_semi")
    codes = matched_equipment.groupBy("equipment_id").agg(F.min("code").alias("code"))
    rank_window = Window.orderBy(*sort_cols)
    return top_machines.join(codes, "equipment_id", "left").select(
        F.row_number().over(rank_window).alias("place"),
        "equipment_id",
        "code",
        "n_failures",
        (F.col("n_failures") / total_failures).alias("failure_share"),
        (F.sum("n_failures").over(rank_window) / total_failures).alias(
            "cumulative_share"
        ),
    )


def group_failure_averages(log: DataFrame, equipment: DataFrame) -> DataFrame:
    """Compute each group's mean failures per machine and rank the groups in ascending order of that mean."""
    groups = materialize(
        skew_join(
            group_memberships(equipment),
            failure_counts(distinct_failures(log)),
            ["equipment_id"],
            "left",
        )
        .fillna(0, "n_failures")
        .groupBy("group_name")
        .agg(
            F.count("*").alias("n_equipment"),
            F.count_if(F.col("n_failures") == 0).alias("n_never_failed"),
            F.sum("n_failures").alias("n_failures"),
        )
        .withColumn("mean_failures", F.col("n_failures") / F.col("n_equipment"))
    )
    window = SlicedWindow(
        [], ["mean_failures"], F.floor(F.log1p("mean_failures") * _BUCKETS_PER_LOG_UNIT)
    )
    totals = window.with_running_total(
        groups.groupBy("mean_failures").count(), F.col("count"), "n_up_to", "n_groups"
    )
    ranks = totals.select(
        "mean_failures", (F.col("n_up_to") - F.col("count") + 1).alias("place")
    )
    return skew_join(groups, ranks, ["mean_failures"]).select(*groups.columns, "place")


def daily_group_failures(log: DataFrame) -> DataFrame:
    """Count failures per group (as stored in the log) and ``event_date``, omitting days with no failures."""
    failures = distinct_failures(
        log.filter(F.col("group_name").isNotNull()), "group_name"
    )
    return failures.groupBy(
        "group_name", utc_day("event_timestamp").alias("event_date")
    ).agg(F.count("*").alias("n_failures"))


def fill_missing_dates(df: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row per group in ``df`` and date from ``start`` through ``end``, filling missing counts with 0."""
    entry_in_range = F.when(
        F.col("event_date").between(start, end), F.struct("event_date", "n_failures")
    )
    count_maps = df.groupBy("group_name").agg(
        F.map_from_entries(F.collect_list(entry_in_range)).alias("calendar")
    )
    date_spine = count_maps.withColumn(
        "event_date", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    return date_spine.withColumn(
        "n_failures", F.zeroifnull(F.try_element_at("calendar", "event_date"))
    ).drop("calendar")


def group_failure_trend(log: DataFrame, start: date, end: date) -> DataFrame:
    """Return daily failure counts per group from ``start`` through ``end``, with a rolling week-over-week ratio."""
    window = Window.partitionBy("group_name").orderBy("event_date")
    return (
        fill_missing_dates(daily_group_failures(log), start - timedelta(days=13), end)
        .withColumn("last_7_days", F.sum("n_failures").over(window.rowsBetween(-6, 0)))
        .withColumn(
            "previous_7_days", F.sum("n_failures").over(window.rowsBetween(-13, -7))
        )
        .withColumn("growth", F.try_divide("last_7_days", "previous_7_days"))
        .filter(F.col("event_date") >= start)
    )
