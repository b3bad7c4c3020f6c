"""Forecasts of next week's failure risk per machine and of daily failure counts per group.

Both models build their training data by shifting the cutoff back a few weeks, to points where the outcome
is known. One model is shared by the whole fleet, since most machines fail too rarely for a per-machine model.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.analytics.failures import (
    distinct_failures,
    daily_group_failures,
    fill_missing_dates,
)
from faultline.functions.clock import (
    DAY,
    elapsed_micros,
    timestamp_literal,
    floor_periods,
)
from faultline.workspace import materialize

# Number of earlier weekly cutoffs used to generate training data.
_TRAINING_WEEKS = 4

# Lookback windows for the failure activity features: roughly a week, a month and a quarter.
_LOOKBACK_DAYS = (7, 28, 77)

_DAYS_PER_WEEK = 7


def estimate_failure_risk(log_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return next week's failure ``risk`` and the actual outcome for each machine that failed before ``cutoff``.

    Fits a logistic regression on the number of recent days with a failure. It counts days rather than
    failures because a burst of trips is a single incident.
    """
    day_offset = floor_periods(
        elapsed_micros(timestamp_literal(cutoff), "event_timestamp"), DAY
    )
    daily_counts = (
        distinct_failures(log_df)
        .groupBy("equipment_id", day_offset.alias("day"))
        .count()
    )
    counts_by_cutoff = daily_counts.withColumn(
        "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(_TRAINING_WEEKS)))
    )
    days_since_cutoff = F.col("day") + _DAYS_PER_WEEK * F.col("weeks_back")
    activity_features = (
        F.log1p(F.count_if(days_since_cutoff.between(-n_days, -1)))
        for n_days in _LOOKBACK_DAYS
    )
    features_df = materialize(
        counts_by_cutoff.groupBy("equipment_id", "weeks_back")
        .agg(
            F.sum(F.when(days_since_cutoff < 0, F.col("count"))).alias(
                "n_past_failures"
            ),
            F.some(days_since_cutoff.between(0, _DAYS_PER_WEEK - 1)).alias("failed"),
            F.array(*activity_features).alias("features"),
        )
        .dropna(subset="n_past_failures")
    ).withColumn("features", array_to_vector("features"))
    train_df = features_df.filter(F.col("weeks_back") > 0).withColumn(
        "label", F.col("failed").cast("double")
    )
    test_df = features_df.filter(F.col("weeks_back") == 0)

    n_examples, n_failed = train_df.agg(F.count("*"), F.count_if("failed")).first()
    # Without both classes in the training data, fall back to the Laplace-smoothed base rate for every machine.
    risk = F.lit((n_failed + 1) / (n_examples + 2))
    if 0 < n_failed < n_examples:
        test_df = LogisticRegression(regParam=0.01).fit(train_df).transform(test_df)
        risk = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        "equipment_id", "n_past_failures", "failed", risk.alias("risk")
    )


def forecast_daily_group_failures(
    log_df: DataFrame, first_day: date, n_weeks: int = 2
) -> DataFrame:
    """Forecast each group's daily failure count for ``n_weeks`` starting on ``first_day``.

    Returns the ``forecast``, the ``actual`` count and a seasonal ``naive`` baseline, the count on the same
    weekday of the last observed week. Fits a ridge regression on trailing means of ln(1 + count). The log
    scale gives small groups as much weight as large ones and keeps a single outage from dominating.
    """
    horizon = n_weeks * _DAYS_PER_WEEK
    origin_offsets = [
        0,
        *(-horizon - _DAYS_PER_WEEK * week for week in range(_TRAINING_WEEKS)),
    ]
    daily_counts = materialize(daily_group_failures(log_df))
    known_group_counts = daily_counts.join(
        daily_counts.filter(F.col("event_date") < first_day), "group_name", "left_semi"
    )
    start_date = first_day + timedelta(days=min(origin_offsets) - max(_LOOKBACK_DAYS))
    series = fill_missing_dates(
        known_group_counts, start_date, first_day + timedelta(days=horizon - 1)
    )

    group_window = Window.partitionBy("group_name").orderBy("event_date")

    def trailing_log_mean(n_days: int) -> Column:
        return F.mean(F.log1p("n_failures")).over(group_window.rowsBetween(-n_days, -1))

    features_df = materialize(
        series.select(
            "group_name",
            F.col("event_date").alias("origin"),
            F.array(*map(trailing_log_mean, _LOOKBACK_DAYS)).alias("features"),
            F.collect_list("n_failures")
            .over(group_window.rowsBetween(-_DAYS_PER_WEEK, -1))
            .alias("last_week"),
            F.collect_list("n_failures")
            .over(group_window.rowsBetween(0, horizon - 1))
            .alias("ahead"),
        )
        .filter(F.datediff("origin", F.lit(first_day)).isin(origin_offsets))
        .select(
            "group_name",
            "origin",
            "features",
            "last_week",
            F.posexplode("ahead").alias("days_ahead", "actual"),
        )
    ).withColumn("features", array_to_vector("features"))
    train_df = features_df.filter(F.col("origin") < first_day).withColumn(
        "label", F.log1p("actual")
    )
    test_df = features_df.filter(F.col("origin") == first_day)

    # If the training weeks contain no failures, skip fitting and carry last week's mean forward.
    prediction = vector_to_array(F.col("features"))[0]
    if not train_df.filter(F.col("actual") > 0).isEmpty():
        test_df = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
        prediction = F.col("prediction")
    return test_df.select(
        "group_name",
        F.date_add("origin", "days_ahead").alias("event_date"),
        "actual",
        F.get("last_week", F.col("days_ahead") % _DAYS_PER_WEEK).alias("naive"),
        F.expm1(F.greatest(prediction, F.lit(0.0))).alias("forecast"),
    )
