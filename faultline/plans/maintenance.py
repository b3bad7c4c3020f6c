"""Maintenance jobs for the stored equipment log and its summary.

Every job writes only the affected date partitions and commits atomically. All jobs except a plain append
are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.measures import finite
from faultline.operators.joins import join_lookup
from faultline.operators.merge import find_new_rows
from faultline.operators.sizing import (
    collect_sizes,
    measure_partition_sizes,
    size_aggregates,
)
from faultline.schemas import LINE_KEY, MACHINE_COLUMNS, MEASURES, UPLOAD_KEY
from faultline.sources.day_table import DayTable
from faultline.sources.manifests import LoadId, Partitions
from faultline.sources.table import Table
from faultline.workspace import materialize

READING_KEY = ("equipment_id", "sensor_id", "event_timestamp")

# When two lines share a reading key, the one that sorts last by these columns is the later correction.
_CORRECTION_ORDER = ("uploaded_at", "file_name", "line_no")


def append_and_count(table: DayTable, df: DataFrame) -> DataFrame:
    """Append ``df`` and return the previous, added and resulting row counts for each day."""
    table.ensure_columns(df)
    previous_manifest = table.manifest()
    table.append(df)
    is_new = F.col("_is_new")
    rows_by_date = table.read_marked(previous_manifest, "_is_new").groupBy("event_date")
    return rows_by_date.agg(
        F.count_if(~is_new).alias("n_before"),
        F.count_if(is_new).alias("n_added"),
        F.count("*").alias("n_after"),
    )


def insert_missing(
    table: Table,
    df: DataFrame,
    marks: Mapping[str, Column] | None = None,
    load: LoadId | None = None,
) -> None:
    """Append the deduplicated rows that are not yet in the table, adding the extra columns in ``marks``.

    The missing rows are a distinct subset of the input, so the input's partition sizes are reused for the write.
    """
    df, marks = materialize(df), dict(marks or {})
    table.ensure_columns(df)
    partition_sizes = measure_partition_sizes(
        df.withColumns(marks), table.partition_value()
    )
    existing_df = table.read(
        [size.key for size in partition_sizes] if table.partition_by else None
    )
    missing_df = find_new_rows(
        df, existing_df, sum(size.n_rows for size in partition_sizes)
    )
    table.append(
        missing_df.withColumns(marks), load, partition_sizes, unique_by=df.columns
    )


def initialize_current_readings(table: DayTable, history_df: DataFrame) -> None:
    """Initialize a table with the highest reading in ``history_df`` for each machine, sensor and timestamp."""
    max_measures = F.max(F.struct(*MEASURES)).alias("highest")
    readings_df = (
        history_df.dropna(subset="event_timestamp")
        .groupBy(*READING_KEY)
        .agg(max_measures)
    )
    table.append(
        readings_df.select(*READING_KEY, "highest.*", F.lit("history").alias("origin")),
        LoadId("history", 0),
    )


def upsert_readings(table: DayTable, df: DataFrame, undated_table: Table) -> None:
    """Upsert equipment log rows, which must include ``LINE_KEY``, into the current readings.

    Each stored reading records its source line, so uploads can be applied in any order. Rows with a null
    timestamp have no valid key and are written to ``undated_table`` instead.
    """
    df = materialize(df.select(*READING_KEY, *MEASURES, *LINE_KEY))
    insert_missing(undated_table, df.filter(F.col("event_timestamp").isNull()))
    incoming_df = df.dropna(subset="event_timestamp").withColumn(
        "origin", F.lit("inserted")
    )

    def merge_readings(existing_df: DataFrame) -> DataFrame:
        candidates_df = existing_df.select(*incoming_df.columns).union(incoming_df)
        latest_df = candidates_df.groupBy(*READING_KEY).agg(
            F.max(F.struct(*_CORRECTION_ORDER, *MEASURES)).alias("winner"),
            F.every(F.col("origin") == "inserted").alias("is_new"),
        )
        origin = (
            F.when(F.col("is_new"), "inserted")
            .when(F.isnull("winner.line_no"), "history")
            .otherwise("updated")
        )
        return latest_df.select(*READING_KEY, "winner.*", origin.alias("origin"))

    table.ensure_columns(incoming_df)
    table.rewrite(merge_readings, table.partitions_of(incoming_df))


def restate_machine_attributes(table: DayTable, equipment_df: DataFrame) -> None:
    """Update stored rows with their machine's current code and group from ``equipment_df``.

    Machines that are missing or have conflicting values are skipped. Updated rows preserve their originally
    loaded values in the ``original`` column.
    """
    attributes = F.struct("code", "group_name")
    unambiguous_df = materialize(
        equipment_df.groupBy("equipment_id")
        .agg(F.min(attributes).alias("current"), F.max(attributes).alias("highest"))
        .filter(F.col("current") == F.col("highest"))
        .drop("highest")
    )
    is_stale = F.col("current").isNotNull() & (F.col("current") != attributes)

    def update_attributes(existing_df: DataFrame) -> DataFrame:
        updates = {
            name: F.when(is_stale, F.col("current")[name]).otherwise(F.col(name))
            for name in MACHINE_COLUMNS[1:]
        }
        updates["original"] = F.coalesce("original", F.when(is_stale, attributes))
        return (
            join_lookup(existing_df, unambiguous_df, ["equipment_id"], "left")
            .withColumns(updates)
            .drop("current")
        )

    table.ensure_columns(table.read([]).withColumn("original", attributes))
    if partitions := table.partitions_of(
        join_lookup(table.read(), unambiguous_df, ["equipment_id"]).filter(is_stale)
    ):
        table.rewrite(update_attributes, partitions)


def is_restated() -> Column:
    """Return whether a row's code or group differs from its originally loaded value."""
    return F.col("original").isNotNull() & (
        F.col("original") != F.struct("code", "group_name")
    )


def retract_uploads(table: DayTable, uploads_df: DataFrame) -> DataFrame:
    """Delete the given uploads' rows and return each day's row counts before and after, and retracted upload count.

    Rows are matched on their source ``file_name`` and ``uploaded_at``, so identical rows from other sources are kept.
    Only partitions with a retracted row are rewritten. The scan that finds them also measures their remaining size.
    """
    if not set(UPLOAD_KEY) <= set(table.read([]).columns):
        raise ValueError(
            f"No row of {table.path} names its upload; load through an inbox or a stream to record that"
        )
    retracted_df = materialize(
        uploads_df.select(*UPLOAD_KEY)
        .distinct()
        .withColumn("_is_retracted", F.lit(True))
    )
    log_df = table.read()
    upload_sizes_df = materialize(
        log_df.groupBy("event_date", *UPLOAD_KEY).agg(*size_aggregates(log_df))
    )
    remaining_size_aggs = (
        F.sum(F.when(F.isnull("_is_retracted"), F.col(name))).alias(name)
        for name in ("n_rows", "n_bytes")
    )
    daily_stats_df = materialize(
        join_lookup(upload_sizes_df, retracted_df, UPLOAD_KEY, "left")
        .groupBy("event_date")
        .agg(
            F.sum("n_rows").alias("n_before"),
            F.count("_is_retracted").alias("n_uploads"),
            *remaining_size_aggs,
        )
    )
    affected_sizes = collect_sizes(
        daily_stats_df.filter(F.col("n_uploads") > 0), "event_date"
    )
    partitions = [size.key for size in affected_sizes]
    remaining_sizes = [size for size in affected_sizes if size.n_rows]
    if partitions:
        table.rewrite(
            lambda existing_df: join_lookup(
                existing_df, retracted_df, UPLOAD_KEY, "left_anti"
            ),
            partitions,
            sizes=remaining_sizes,
        )
    counts_after_df = (
        table.read(partitions).groupBy(F.col("event_date").alias("day")).count()
    )
    n_after = F.when(F.col("n_uploads") > 0, F.zeroifnull("count")).otherwise(
        F.col("n_before")
    )
    n_removed = F.col("n_before") - n_after
    return daily_stats_df.join(
        counts_after_df, F.col("event_date").eqNullSafe(F.col("day")), "left"
    ).select(
        "event_date",
        "n_before",
        n_removed.alias("n_removed"),
        n_after.alias("n_after"),
        "n_uploads",
    )


def compact(
    table: DayTable,
    partitions: Partitions | None = None,
    keep_duplicates: bool = False,
    expire: bool = False,
) -> DataFrame:
    """Compact some or all partitions into evenly sized files, deduplicating by default, and return daily counts.

    With ``expire``, the replaced files are deleted where ``Table.expire_own_folders`` allows it.
    """
    counts_before_df = materialize(
        table.read(partitions).groupBy("event_date").agg(F.count("*").alias("n_before"))
    )
    table.rewrite(
        lambda existing_df: existing_df if keep_duplicates else existing_df.distinct(),
        partitions,
    )
    if expire:
        table.expire_own_folders()
    rows_per_file_df = (
        table.read(partitions)
        .groupBy("event_date", F.input_file_name().alias("file"))
        .agg(F.count("*").alias("n_after"))
    )
    counts_df = counts_before_df.unionByName(rows_per_file_df, allowMissingColumns=True)
    n_before, n_after = (F.zeroifnull(F.sum(name)) for name in ("n_before", "n_after"))
    return counts_df.groupBy("event_date").agg(
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        (n_before - n_after).alias("n_removed"),
        F.count("n_after").alias("n_files"),
    )


def compute_daily_summary(df: DataFrame) -> DataFrame:
    """Aggregate ``DayTable`` rows into row, failure and sensor counts and peak measurements per machine and day."""
    return (
        df.dropna(subset="event_date")
        .groupBy("equipment_id", "event_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("event_timestamp").alias("n_failures"),
            F.count_distinct("sensor_id").alias("n_sensors"),
            *(F.max(finite(measure)).alias(f"max_{measure}") for measure in MEASURES),
        )
    )


def build_daily_summary(log_table: DayTable, summary_table: Table) -> None:
    summary_table.replace(
        compute_daily_summary(log_table.read()).withColumn("refreshed", F.lit(False))
    )


def refresh_daily_summary(
    log_table: DayTable, summary_table: Table, appended_df: DataFrame
) -> None:
    """Recompute the summary for the days in ``appended_df``, whose rows are already in ``log_table``.

    Distinct counts are not additive, so these days are recomputed from the log. ``refreshed`` flags the
    machines and days that have received rows since the summary was built.
    """
    summary_key = ["equipment_id", "event_date"]
    affected_keys_df = materialize(
        log_table.with_partition(appended_df).select(*summary_key).dropna().distinct()
    )
    partitions = summary_table.partitions_of(affected_keys_df)

    def recompute_summary(existing_df: DataFrame) -> DataFrame:
        refreshed_keys_df = (
            existing_df.filter("refreshed")
            .select(*summary_key)
            .union(affected_keys_df)
            .distinct()
            .withColumn("refreshed", F.lit(True))
        )
        return (
            compute_daily_summary(log_table.read(partitions))
            .join(refreshed_keys_df, summary_key, "left")
            .fillna({"refreshed": False})
        )

    summary_table.rewrite(recompute_summary, partitions)
