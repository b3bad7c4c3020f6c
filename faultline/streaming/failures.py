"""Incrementally maintained views of the failures in a stream of log lines.

The lines of one failure can span several micro-batches, so each job deduplicates against a ``seen``
table. That table is committed last, so a batch replayed after a crash identifies the same new
failures as the original attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.analytics.episodes import EPISODE_GAP, failure_spans, merge_spans
from faultline.analytics.failures import distinct_failures
from faultline.functions.clock import HOUR, period_start, utc_day
from faultline.functions.fields import SENSOR, TEMPERATURE, TIMESTAMP
from faultline.operators.enrich import Lookups
from faultline.operators.merge import find_new_rows
from faultline.operators.parse import parse_timestamped_readings
from faultline.operators.sizing import reduce_by_key
from faultline.schemas import FAILURE_KEY
from faultline.sources.day_table import DayTable
from faultline.sources.manifests import LoadId
from faultline.sources.table import Table
from faultline.streaming.batches import for_each_load
from faultline.workspace import materialize


class HourlyFailures:
    """Row count, failure count and maximum temperature per group and event hour. Late data updates past hours."""

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = DayTable(spark, f"{folder}/counts", "hour_start")
        self.counts.ensure_columns(
            "group_name string, hour_start timestamp, n_rows bigint, n_failures bigint, max_temperature double"
        )
        self.seen = DayTable(spark, f"{folder}/seen")
        self.seen.ensure_columns(
            "group_name string, equipment_id bigint, event_timestamp timestamp"
        )

    def read(self) -> DataFrame:
        return self.counts.read().drop("event_date")

    def follow(
        self, lines: DataFrame, read_lookups: Callable[[], Lookups], checkpoint: str
    ) -> DataStreamWriter:
        readings = parse_timestamped_readings(lines, [TIMESTAMP, SENSOR, TEMPERATURE])
        return _for_each_enriched(readings, read_lookups, checkpoint, self.add)

    def add(self, log_df: DataFrame, load_id: LoadId) -> None:
        """Merge new equipment log rows into the hourly aggregates. Event timestamps must be non-null."""
        key_cols = ["group_name", *FAILURE_KEY]
        log_df = materialize(log_df.select(*key_cols, "temperature"))
        row_metrics = log_df.select(
            *key_cols,
            F.lit(1).alias("n_rows"),
            F.col("temperature").alias("max_temperature"),
        )
        failures = materialize(
            reduce_by_key(
                row_metrics,
                key_cols,
                log_df.count(),
                n_rows=F.sum,
                max_temperature=F.max,
            )
        )
        days = self.seen.partitions_of(failures)
        n_failures = failures.count()
        new_failures = materialize(
            find_new_rows(failures.select(*key_cols), self.seen.read(days), n_failures)
        )
        increments = failures.unionByName(
            new_failures.withColumn("n_failures", F.lit(1)), allowMissingColumns=True
        )
        updates = increments.withColumn(
            "hour_start", period_start("event_timestamp", HOUR)
        ).drop(*FAILURE_KEY)
        self.counts.rewrite(
            lambda existing: _merge_hourly_counts(
                existing.drop("event_date").unionByName(updates)
            ),
            days,
            load_id,
        )
        self.seen.append(new_failures, load_id)


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    key_cols = ["group_name", "hour_start"]
    return reduce_by_key(
        counts,
        key_cols,
        counts.count(),
        n_rows=F.sum,
        n_failures=F.sum,
        max_temperature=F.max,
    )


class LiveEpisodes:
    """Failure episodes per machine, extended and merged as late data fills the gaps.

    An episode is stored in every date partition it spans. Any episode that a new failure could extend
    is therefore found in the partitions near that failure, regardless of when the episode started.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = EPISODE_GAP):
        self.episodes = Table(spark, f"{folder}/episodes", partition_by="event_date")
        self.episodes.ensure_columns(
            "equipment_id bigint, started_at timestamp, ended_at timestamp, n_failures bigint, event_date date"
        )
        self.seen = DayTable(spark, f"{folder}/seen")
        self.seen.ensure_columns("equipment_id bigint, event_timestamp timestamp")
        self.gap = gap

    def read(self) -> DataFrame:
        return (
            self.episodes.read()
            .filter(F.col("event_date") == utc_day("started_at"))
            .drop("event_date")
        )

    def follow(
        self, lines: DataFrame, read_lookups: Callable[[], Lookups], checkpoint: str
    ) -> DataStreamWriter:
        readings = parse_timestamped_readings(lines, [TIMESTAMP, SENSOR])
        return _for_each_enriched(readings, read_lookups, checkpoint, self.add)

    def add(self, log_df: DataFrame, load_id: LoadId) -> None:
        """Merge new equipment log rows into the stored episodes."""
        failures = materialize(distinct_failures(log_df))
        days = self.seen.days_near(failures, "event_timestamp", self.gap)
        new_failures = materialize(find_new_rows(failures, self.seen.read(days)))
        spans = failure_spans(new_failures, self.gap).drop("cell")

        candidates = (
            self.episodes.read(days)
            .drop("event_date")
            .join(spans, "equipment_id", "left_semi")
            .distinct()
        )
        merged = materialize(
            _explode_by_day(merge_spans(candidates.unionByName(spans), self.gap))
        )
        self.episodes.rewrite(
            lambda existing: existing.join(
                candidates, ["equipment_id", "started_at"], "left_anti"
            ).unionByName(merged),
            self.episodes.partitions_of(merged),
            load_id,
        )
        self.seen.append(new_failures, load_id)


def _explode_by_day(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn(
        "event_date", F.explode(F.sequence(utc_day("started_at"), utc_day("ended_at")))
    )


def _for_each_enriched(
    readings: DataFrame,
    read_lookups: Callable[[], Lookups],
    checkpoint: str,
    handler: Callable[[DataFrame, LoadId], None],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        handler(
            read_lookups().narrowed_to(batch_df).enrich(batch_df, in_portions=True),
            load_id,
        )

    return for_each_load(readings, checkpoint, process_batch)
