"""Reliability and survival analysis of the time between machine failures."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.analytics.failures import distinct_failures, group_memberships
from faultline.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    elapsed_micros,
    timestamp_literal,
    to_micros,
    floor_periods,
)
from faultline.operators.groups import GroupOps, apply_per_group
from faultline.operators.joins import join_lookup
from faultline.workspace import materialize

# Newton's method converges quadratically, so no further iteration is needed after a step this small.
_CONVERGENCE_TOLERANCE = 1e-6


def with_next_failure(failures: DataFrame, groups: GroupOps) -> DataFrame:
    """Add ``next_failure``: the timestamp of the machine's next failure, or null if there is none."""
    return groups.timeline(["equipment_id"]).with_neighbours(
        failures, F.col("event_timestamp"), after="next_failure"
    )


def time_between_failures(log: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum time between failures per machine, in seconds."""
    gap = elapsed_micros("event_timestamp", "next_failure") / to_micros(SECOND)

    def aggregate_gaps(failures: DataFrame, groups: GroupOps) -> DataFrame:
        return groups.percentiles(
            with_next_failure(failures, groups).withColumn("gap", gap),
            ["equipment_id"],
            "gap",
            {"median_gap": 0.5},
            n_failures=F.count("*"),
            first_failure=F.min("event_timestamp"),
            last_failure=F.max("event_timestamp"),
            mean_gap=F.mean("gap"),
            max_gap=F.max("gap"),
        ).select(
            "equipment_id",
            "n_failures",
            "first_failure",
            "last_failure",
            "mean_gap",
            "median_gap",
            "max_gap",
        )

    return apply_per_group(
        distinct_failures(log), ["equipment_id"], aggregate_gaps, sized_by=log
    )


def group_survival_intervals(
    log: DataFrame, equipment: DataFrame, until: datetime
) -> DataFrame:
    """Return the time to next failure (``micros``) for each failure before ``until``, once per group of its machine.

    A machine's last interval is right-censored at ``until`` and has ``ended`` set to false.
    """
    failures = distinct_failures(
        log.filter(F.col("event_timestamp") < timestamp_literal(until))
    )
    intervals = apply_per_group(
        failures, ["equipment_id"], with_next_failure, sized_by=log
    ).select(
        "equipment_id",
        elapsed_micros(
            "event_timestamp", F.coalesce("next_failure", timestamp_literal(until))
        ).alias("micros"),
        F.isnotnull("next_failure").alias("ended"),
    )
    return join_lookup(intervals, group_memberships(equipment), ["equipment_id"]).drop(
        "equipment_id"
    )


def survival_curve(log: DataFrame, equipment: DataFrame, until: datetime) -> DataFrame:
    """Compute, per group, the Kaplan-Meier probability that the time to next failure exceeds ``n_days``."""
    duration_counts = (
        group_survival_intervals(log, equipment, until)
        .groupBy(
            "group_name", (floor_periods(F.col("micros") - 1, DAY) + 1).alias("n_days")
        )
        .agg(
            F.count_if("ended").alias("n_failed"),
            F.count_if(~F.col("ended")).alias("n_open"),
        )
    )
    running_window = Window.partitionBy("group_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_at_risk = F.sum(F.col("n_failed") + F.col("n_open")).over(
        running_window.orderBy(F.desc("n_days"))
    )
    survival = F.product(1 - F.col("n_failed") / F.col("n_at_risk")).over(
        running_window.orderBy("n_days")
    )
    return duration_counts.withColumn("n_at_risk", n_at_risk).select(
        "group_name",
        "n_days",
        "n_at_risk",
        "n_failed",
        "n_open",
        survival.alias("survival"),
    )


def weibull_fits(
    log: DataFrame, equipment: DataFrame, until: datetime, min_uncensored: int = 10
) -> DataFrame:
    """Estimate each group's Weibull ``shape`` and ``scale_hours`` for time to next failure by maximum likelihood.

    A shape below 1 indicates repeat failures soon after repair; above 1, wear-out. Open intervals are
    right-censored. All groups are fitted together, with one aggregation over the intervals per Newton step.
    """
    intervals = materialize(
        group_survival_intervals(log, equipment, until).select(
            "group_name",
            "ended",
            F.log(F.col("micros") / to_micros(HOUR)).alias("log_hours"),
        )
    )
    uncensored_log_hours = F.when(F.col("ended"), F.col("log_hours"))
    unconverged = materialize(
        intervals.groupBy("group_name")
        .agg(
            F.count_if("ended").alias("n_failed"),
            F.count_if(~F.col("ended")).alias("n_open"),
            F.max("log_hours").alias("longest"),
            F.try_divide(
                F.lit(math.pi / math.sqrt(6)), F.stddev(uncensored_log_hours)
            ).alias("shape"),
            (F.min(uncensored_log_hours) < F.max(uncensored_log_hours)).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("n_failed") >= min_uncensored))
        .withColumns({"too_low": F.lit(0.0), "too_high": F.lit(math.inf)})
    )
    fitted = None
    while fitted is None or not unconverged.isEmpty():
        updated = materialize(_newton_step(intervals, unconverged))
        converged = updated.filter("settled").select(
            "group_name", "n_failed", "n_open", "shape", "scale_hours"
        )
        fitted = converged if fitted is None else fitted.union(converged)
        unconverged = updated.filter(~F.col("settled"))
    return fitted


def _newton_step(intervals: DataFrame, fits: DataFrame) -> DataFrame:
    """Update each group's shape k with one safeguarded Newton step.

    With intervals weighted by hours ** k, the likelihood is maximized where k * mean_diff = 1. Here
    mean_diff is the weighted mean of the log durations minus their unweighted mean over the uncensored
    intervals. The product increases with k, so each evaluation also narrows a bracket around the root.
    If the Newton step would leave the bracket, the update falls back to bisection.
    """
    state_cols = ["n_failed", "n_open", "longest", "shape", "too_low", "too_high"]
    shape = F.col("shape")
    # Normalize by the longest duration so that the weights cannot overflow.
    log_ratio = F.col("log_hours") - F.col("longest")
    weight = F.exp(shape * log_ratio)
    moments = (
        join_lookup(intervals, fits.select("group_name", *state_cols), ["group_name"])
        .groupBy("group_name")
        .agg(
            *(F.first(name).alias(name) for name in state_cols),
            F.mean(F.when(F.col("ended"), log_ratio)).alias("ended_mean"),
            F.sum(weight).alias("weight"),
            (F.sum(weight * log_ratio) / F.sum(weight)).alias("mean"),
            (F.sum(weight * log_ratio * log_ratio) / F.sum(weight)).alias(
                "mean_square"
            ),
        )
    )
    mean_diff = F.col("mean") - F.col("ended_mean")
    variance = F.greatest(F.col("mean_square") - F.col("mean") ** 2, F.lit(0.0))
    newton_shape = shape - (mean_diff - 1 / shape) / (variance + 1 / shape**2)
    bracketed = moments.withColumns(
        {
            "proposed": newton_shape,
            "settled": F.abs(newton_shape / shape - 1) <= _CONVERGENCE_TOLERANCE,
            "too_low": F.when(newton_shape > shape, shape).otherwise(F.col("too_low")),
            "too_high": F.when(newton_shape < shape, shape).otherwise(
                F.col("too_high")
            ),
        }
    )
    in_bracket = (F.col("proposed") > F.col("too_low")) & (
        F.col("proposed") < F.col("too_high")
    )
    midpoint = (F.col("too_low") + F.col("too_high")) / 2
    new_shape = F.when(F.col("settled") | in_bracket, F.col("proposed")).otherwise(
        midpoint
    )
    log_weight = F.log(F.col("weight") / F.col("n_failed")) + (
        new_shape - shape
    ) * F.col("mean")
    return bracketed.withColumns(
        {
            "shape": new_shape,
            "scale_hours": F.exp(F.col("longest") + log_weight / new_shape),
        }
    )
