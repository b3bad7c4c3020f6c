"""Merge exports into the stored lookups and run point-in-time queries on their history.

An export replaces the entries for the sensors or machines that it lists and leaves the others
unchanged. Exports are ordered by ``uploaded_at``; on a tie, the higher ``file_id`` is newer.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline import limits
from faultline.functions.names import column
from faultline.operators.as_of import join_as_of
from faultline.operators.enrich import Lookups
from faultline.operators.groups import GroupOps, apply_per_group
from faultline.operators.joins import join_lookup, make_lookup_joiner, skew_join
from faultline.operators.sizing import fits_broadcast
from faultline.schemas import MACHINE_COLUMNS
from faultline.sources.exports import LookupExports, RowFilter
from faultline.sources.table import Table
from faultline.workspace import materialize

_EXPORT_ORDER = ("uploaded_at", "file_id")


def merge_sensor_map_exports(
    existing_df: DataFrame, exports: LookupExports
) -> DataFrame:
    """Return the sensor map with the exports applied. ``file_id`` is a row's source export, or null if it has none."""
    return _get_latest_entries(existing_df, exports.sensor_pairs(), "sensor_id").select(
        "equipment_id", "sensor_id", *_EXPORT_ORDER
    )


def merge_equipment_exports(
    existing_df: DataFrame, exports: LookupExports
) -> DataFrame:
    """Return the machine lookup with the exports applied. ``action`` marks rows as kept, replaced or inserted."""
    if "action" not in existing_df.columns:
        existing_df = existing_df.withColumn("action", F.lit("kept"))
    incoming_df = exports.newest_machines().select(
        *MACHINE_COLUMNS, *_EXPORT_ORDER, F.lit("inserted").alias("action")
    )
    latest_df = _get_latest_entries(
        existing_df,
        incoming_df,
        "equipment_id",
        F.every(F.col("action") == "inserted").alias("is_new"),
    )
    action = (
        F.when(F.isnull("file_id"), "kept")
        .when(F.col("is_new"), "inserted")
        .otherwise("replaced")
    )
    return latest_df.select(*MACHINE_COLUMNS, *_EXPORT_ORDER, action.alias("action"))


def merge_lookup_exports(lookups: Lookups, exports: LookupExports) -> Lookups:
    return Lookups(
        equipment=materialize(
            merge_equipment_exports(lookups.equipment, exports).select(*MACHINE_COLUMNS)
        ),
        sensor_map=materialize(
            merge_sensor_map_exports(lookups.sensor_map, exports).select(
                "equipment_id", "sensor_id"
            )
        ),
    )


def merge_sensor_map(table: Table, exports: LookupExports, rejected: Table) -> None:
    exports.set_rejected_aside(rejected)
    table.rewrite(lambda existing_df: merge_sensor_map_exports(existing_df, exports))


def merge_equipment(table: Table, exports: LookupExports, rejected: Table) -> None:
    exports.set_rejected_aside(rejected)
    table.rewrite(lambda existing_df: merge_equipment_exports(existing_df, exports))


def _get_latest_entries(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the rows from each key's latest export, or its existing rows if they are at least as recent.

    Existing rows record their source export, so applying exports is idempotent and order-independent.
    """
    candidates_df = existing_df.withColumn("is_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )
    precedence = F.struct(*_EXPORT_ORDER, "is_stored")
    latest_df = candidates_df.groupBy(key).agg(
        F.max(precedence).alias("best"), *aggregates
    )
    return skew_join(candidates_df, latest_df, [key], "left").filter(
        F.isnull(key) | (precedence == F.col("best"))
    )


def build_assignment_periods(exports: LookupExports) -> DataFrame:
    """Return one row per sensor, machine and run of that sensor's consecutive exports that map it to the machine.

    ``valid_to`` is the time of the sensor's first export after the run, or null if the assignment is current.
    """
    assignment_key = ["sensor_id", "equipment_id"]
    next_export_at = F.when(
        F.col("next.file_id") != F.col("file_id"), F.col("next.uploaded_at")
    )

    def build_periods(pairs_df: DataFrame, group_ops: GroupOps) -> DataFrame:
        sensor_window = group_ops.timeline(
            ["sensor_id"], "uploaded_at", ["file_id", "equipment_id"]
        )
        pairs_df = sensor_window.with_run_numbers(
            pairs_df, F.col("file_id"), operator.eq, "version_no", "n_versions"
        )
        pairs_df = sensor_window.with_neighbours(
            pairs_df, F.struct(*_EXPORT_ORDER), after="next"
        )
        pairs_df = group_ops.with_totals(
            pairs_df, ["sensor_id", "file_id"], superseded_at=F.max(next_export_at)
        )
        runs_df = group_ops.timeline(
            assignment_key, "uploaded_at", ["file_id"]
        ).with_run_numbers(
            pairs_df,
            F.col("version_no"),
            lambda previous, current: current == previous + 1,
            "run_no",
            "n_runs",
        )
        return runs_df.groupBy(*assignment_key, "run_no").agg(
            F.min_by("file_id", "version_no").alias("file_id"),
            F.min("uploaded_at").alias("valid_from"),
            F.max_by("superseded_at", "version_no").alias("valid_to"),
            F.count("*").alias("n_versions"),
        )

    return apply_per_group(exports.sensor_pairs(), ["sensor_id"], build_periods).drop(
        "run_no"
    )


@dataclass(frozen=True)
class LookupHistory:
    """Point-in-time lookups, defined by an initial snapshot and the exports applied to it."""

    initial: Lookups
    exports: LookupExports

    def enrich(self, readings_df: DataFrame) -> DataFrame:
        """Join each reading to the lookups as of its ``uploaded_at``. ``readings_df`` is scanned more than once.

        The history is collapsed into validity periods, so its size scales with the number of changes rather
        than uploads. Lookups and exports are scanned, but only the entries for these sensors and their
        machines are shuffled.
        """
        join_keys = ["sensor_id", "uploaded_at"]
        scope_df = _get_sensors_and_time_range(readings_df)
        time_range = [
            F.timestamp_micros(F.lit(bound or 0))
            for bound in scope_df.agg(F.min("first"), F.max("last")).first()
        ]
        sensor_map_df = self.initial.sensor_map.select("equipment_id", "sensor_id")
        equipment_df = self.initial.equipment.select(*MACHINE_COLUMNS)
        assignments_df = _build_validity_periods(
            scope_df.select("sensor_id").dropna(),
            "sensor_id",
            sensor_map_df,
            self.exports.sensor_pairs,
            *time_range,
        )
        machines_df = _build_validity_periods(
            _materialize_distinct_keys(assignments_df, "equipment_id"),
            "equipment_id",
            equipment_df,
            self.exports.machines,
            *time_range,
        )

        high_churn_sensors_df = materialize(
            _find_high_churn_sensors(assignments_df, machines_df)
        )
        if high_churn_sensors_df.isEmpty():
            enriched_df = _join_on_validity_periods(
                readings_df, assignments_df, machines_df
            )
        else:
            low_churn_assignments_df = join_lookup(
                assignments_df, high_churn_sensors_df, ["sensor_id"], "left_anti"
            )
            high_churn_enriched_df = self._by_upload_time(
                join_lookup(
                    readings_df, high_churn_sensors_df, ["sensor_id"], "left_semi"
                )
            )
            enriched_df = _join_on_validity_periods(
                readings_df, low_churn_assignments_df, machines_df
            ).unionByName(high_churn_enriched_df)
        return enriched_df.select(
            *join_keys,
            *map(column, readings_df.drop(*join_keys).columns),
            *MACHINE_COLUMNS,
        )

    def _by_upload_time(self, readings_df: DataFrame) -> DataFrame:
        """Resolve the history once per sensor and upload time. The cost scales with uploads plus changes."""
        lookup_keys_df = materialize(
            readings_df.select("sensor_id", "uploaded_at").dropna().distinct()
        )
        sensor_map_df = self.initial.sensor_map.select("equipment_id", "sensor_id")
        assignments_df = _join_entries_as_of_upload(
            lookup_keys_df, "sensor_id", sensor_map_df, self.exports.sensor_pairs
        )
        lookup_df = _join_entries_as_of_upload(
            assignments_df,
            "equipment_id",
            self.initial.equipment.select(*MACHINE_COLUMNS),
            self.exports.machines,
        )
        return join_lookup(readings_df, lookup_df, ["sensor_id", "uploaded_at"])


def _get_sensors_and_time_range(readings_df: DataFrame) -> DataFrame:
    """Return one row per ``sensor_id``, plus a null-key row with the ``first`` and ``last`` upload times.

    Uses a single scan. Times are in microseconds and have their own row to avoid shuffling them for every sensor.
    """
    stacked = F.stack(
        F.lit(2), "sensor_id", F.lit(None), F.lit(None), F.unix_micros("uploaded_at")
    )
    by_sensor = readings_df.select(stacked.alias("sensor_id", "at")).groupBy(
        "sensor_id"
    )
    return materialize(
        by_sensor.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )


def _materialize_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return materialize(df.select(key).distinct())


def _get_entries_for_keys(
    keys_df: DataFrame,
    key: str,
    initial_df: DataFrame,
    read_exported: Callable[[RowFilter], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the initial and exported entries whose ``key`` is in ``keys_df``, which must be materialized."""
    filter_by_keys = make_lookup_joiner(keys_df, [key], "left_semi")
    return filter_by_keys(initial_df), read_exported(filter_by_keys)


def _build_validity_periods(
    keys_df: DataFrame,
    key: str,
    initial_df: DataFrame,
    read_exported: Callable[[RowFilter], DataFrame],
    start_time: Column,
    end_time: Column,
) -> DataFrame:
    """Return the entries for ``keys_df`` from ``start_time`` to ``end_time``, each with ``_since`` and ``_until``.

    ``_until`` is exclusive, and null in a key's last period. An export with no changes does not start a new period.
    """
    initial_df, exported_df = _get_entries_for_keys(
        keys_df, key, initial_df, read_exported
    )
    exported_df = exported_df.filter(F.col("uploaded_at") <= end_time).select(
        *initial_df.columns, *_EXPORT_ORDER
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*initial_df.drop(key).columns))
    )

    def collapse_versions(entries_df: DataFrame, group_ops: GroupOps) -> DataFrame:
        versions_df = (
            entries_df.groupBy(key, *_EXPORT_ORDER)
            .agg(sorted_entries.alias("_entries"))
            .groupBy(key, F.greatest("uploaded_at", start_time).alias("_since"))
            .agg(F.max_by("_entries", F.struct(*_EXPORT_ORDER)).alias("_entries"))
        )
        window = group_ops.timeline([key], "_since")
        lagged_df = window.with_neighbours(
            versions_df, F.col("_entries"), before="_earlier"
        )
        changes_df = lagged_df.filter(
            ~F.col("_entries").eqNullSafe(F.col("_earlier"))
        ).drop("_earlier")
        return window.with_neighbours(changes_df, F.col("_since"), after="_until")

    periods_df = apply_per_group(
        materialize(initial_df.unionByName(exported_df, allowMissingColumns=True)),
        [key],
        collapse_versions,
    )
    return materialize(periods_df.select(key, "_since", "_until", F.inline("_entries")))


def _find_high_churn_sensors(
    assignments_df: DataFrame, machines_df: DataFrame
) -> DataFrame:
    """Return the sensors that exceed ``limits.KEY_PERIODS`` periods or are assigned to a machine that does."""
    max_periods = limits.KEY_PERIODS.of(assignments_df.sparkSession)

    def find_high_churn_keys(periods_df: DataFrame, key: str) -> DataFrame:
        return (
            periods_df.groupBy(key)
            .count()
            .filter(F.col("count") > max_periods)
            .select(key)
        )

    high_churn_machine_assignments_df = skew_join(
        assignments_df,
        find_high_churn_keys(machines_df, "equipment_id"),
        ["equipment_id"],
        "left_semi",
    )
    return (
        find_high_churn_keys(assignments_df, "sensor_id")
        .union(high_churn_machine_assignments_df.select("sensor_id"))
        .distinct()
    )


def _join_on_validity_periods(
    readings_df: DataFrame, assignments_df: DataFrame, machines_df: DataFrame
) -> DataFrame:
    """Join readings to the validity periods containing their upload time, shuffling the readings at most once."""
    uploaded_at = F.col("uploaded_at")

    def is_before_period_end(timestamp: Column) -> Column:
        return F.isnull("_until") | (timestamp < F.col("_until"))

    def filter_valid_at_upload(joined_df: DataFrame) -> DataFrame:
        return joined_df.filter(
            (uploaded_at >= F.col("_since")) & is_before_period_end(uploaded_at)
        ).drop("_since", "_until")

    # The lookups are smaller separately: joining them repeats a machine's columns and periods for every sensor.
    if fits_broadcast(assignments_df):
        assigned_readings_df = filter_valid_at_upload(
            readings_df.join(F.broadcast(assignments_df), "sensor_id")
        )
        return filter_valid_at_upload(
            join_lookup(assigned_readings_df, machines_df, ["equipment_id"])
        )
    overlaps_df = (
        skew_join(
            assignments_df,
            machines_df.withColumnsRenamed({"_since": "_from", "_until": "_to"}),
            ["equipment_id"],
        )
        .withColumns(
            {
                "_since": F.greatest("_since", "_from"),
                "_until": F.least("_until", "_to"),
            }
        )
        .filter(is_before_period_end(F.col("_since")))
    )
    return filter_valid_at_upload(
        join_lookup(
            readings_df, materialize(overlaps_df.drop("_from", "_to")), ["sensor_id"]
        )
    )


def _join_entries_as_of_upload(
    lookup_keys_df: DataFrame,
    key: str,
    initial_df: DataFrame,
    read_exported: Callable[[RowFilter], DataFrame],
) -> DataFrame:
    """Join each row of ``lookup_keys_df`` to the entries for its ``key`` as of its ``uploaded_at``."""
    initial_df, exported_df = _get_entries_for_keys(
        _materialize_distinct_keys(lookup_keys_df, key), key, initial_df, read_exported
    )
    exported_df = materialize(exported_df)
    version_id = F.coalesce(F.col("file_id").cast("string"), F.lit("initial"))
    versioned_keys_df = join_as_of(
        lookup_keys_df,
        exported_df,
        [key],
        at="uploaded_at",
        since="uploaded_at",
        version_id="file_id",
    )
    entries_df = initial_df.unionByName(
        exported_df.select(*initial_df.columns, "file_id"), allowMissingColumns=True
    )
    joined_df = skew_join(
        versioned_keys_df.withColumn("file_id", version_id),
        entries_df.withColumn("file_id", version_id),
        [key, "file_id"],
    )
    return materialize(joined_df.drop("file_id"))
