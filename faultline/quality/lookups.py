"""Checks for missing and duplicate lookup entries, with suggested fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.fields import SENSOR, TIMESTAMP
from faultline.operators.enrich import UNKNOWN_EQUIPMENT, UNMAPPED_SENSOR, Lookups
from faultline.operators.joins import join_lookup, many_to_many_join
from faultline.operators.merge import count_by_key_per_table
from faultline.operators.parse import parse_timestamped_readings, parse_lines
from faultline.schemas import MACHINE_COLUMNS, UPLOAD_KEY
from faultline.workspace import materialize


def build_catalog_with_fan_out(lookups: Lookups) -> DataFrame:
    """Return the sensor catalog with each sensor's join fan-out: equipment log rows produced per log line."""
    catalog_df = lookups.catalog()
    return lookups.with_fate(catalog_df).select(*catalog_df.columns, "fan_out")


def audit_lookups(lookups: Lookups) -> DataFrame:
    """Report entries that make joins drop or duplicate readings: one row per ``issue`` and ``id``, with its ``n_rows``."""
    has_equipment_id = F.col("equipment_id").isNotNull()
    has_sensor_id = F.col("sensor_id").isNotNull()

    def compute_key_stats(
        df: DataFrame, key: str, *value_columns: str, variant: Column
    ) -> DataFrame:
        return (
            df.groupBy(key, *value_columns)
            .count()
            .groupBy(key)
            .agg(
                F.sum("count").alias("n_rows"),
                F.max("count").alias("n_copies"),
                F.count(variant).alias("n_variants"),
            )
        )

    equipment_stats_df = compute_key_stats(
        lookups.equipment, "equipment_id", "code", "group_name", variant=F.lit(1)
    )
    mapping_stats_df = (
        lookups.sensor_map.filter(has_equipment_id)
        .groupBy("equipment_id")
        .agg(
            F.count("*").alias("n_map_rows"), F.some(has_sensor_id).alias("has_sensors")
        )
    )
    equipment_issues_df = _explode_issues(
        equipment_stats_df.join(mapping_stats_df, "equipment_id", "full"),
        F.col("equipment_id"),
        F.coalesce("n_rows", "n_map_rows"),
        equipment_repeated=has_equipment_id & (F.col("n_copies") > 1),
        equipment_conflict=has_equipment_id & (F.col("n_variants") > 1),
        equipment_without_sensors=has_equipment_id
        & F.isnotnull("n_rows")
        & ~F.col("has_sensors").eqNullSafe(True),
        equipment_unknown=F.isnull("n_rows"),
        equipment_null_id=~has_equipment_id,
    )
    sensor_issues_df = _explode_issues(
        compute_key_stats(
            lookups.sensor_map.filter(has_sensor_id),
            "sensor_id",
            "equipment_id",
            variant=F.col("equipment_id"),
        ),
        F.col("sensor_id"),
        F.col("n_rows"),
        sensor_repeated=F.col("n_copies") > 1,
        sensor_shared=F.col("n_variants") > 1,
    )
    null_key_issues_df = _explode_issues(
        lookups.sensor_map.filter(~(has_equipment_id & has_sensor_id))
        .groupBy()
        .count(),
        F.lit(None).cast("long"),
        F.col("count"),
        map_null_id=F.col("count") > 0,
    )
    return equipment_issues_df.union(sensor_issues_df).union(null_key_issues_df)


def _explode_issues(
    df: DataFrame, key: Column, n_rows: Column, **conditions: Column
) -> DataFrame:
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in conditions.items()))
    )
    return df.select(
        F.explode(issues).alias("issue"), key.alias("id"), n_rows.alias("n_rows")
    )


def find_unresolved_sensors(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Return logged sensors that match no machine, with the reason and the number of dropped lines."""
    return (
        lookups.with_fate(parse_lines(lines, [SENSOR], keep=[*UPLOAD_KEY, "line"]))
        .filter(F.col("reason").isin(UNMAPPED_SENSOR, UNKNOWN_EQUIPMENT))
        .select("sensor_id", "reason", *UPLOAD_KEY, TIMESTAMP.parse())
        .groupBy("sensor_id", "reason")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(*UPLOAD_KEY).alias("n_uploads"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def suggest_sensor_owners(lines: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """For each unmapped sensor, suggest the machine it co-occurs with most often.

    Readings co-occur when they share an upload and a timestamp. A failure logs all of a machine's sensors at once,
    so the true owner matches nearly all of the sensor's events, while other machines match only a few by chance.
    """
    event_key = [*UPLOAD_KEY, "event_timestamp"]
    mappings_df = sensor_map.select("equipment_id", "sensor_id").dropna().distinct()
    events_df = materialize(
        join_lookup(
            parse_timestamped_readings(lines, [TIMESTAMP, SENSOR], keep=UPLOAD_KEY),
            mappings_df,
            ["sensor_id"],
            "left",
        )
        .select(
            *event_key,
            "equipment_id",
            F.when(F.isnull("equipment_id"), F.col("sensor_id")).alias("sensor_id"),
        )
        .distinct()
    )
    unmapped_df, machine_events_df = (
        events_df.select(*event_key, name).dropna()
        for name in ("sensor_id", "equipment_id")
    )
    best_match_df = (
        many_to_many_join(machine_events_df, unmapped_df, event_key)
        .groupBy("sensor_id", "equipment_id")
        .count()
        .groupBy("sensor_id")
        .agg(
            F.min_by("equipment_id", F.struct(-F.col("count"), "equipment_id")).alias(
                "equipment_id"
            ),
            F.max("count").alias("n_shared"),
            F.count("*").alias("n_candidates"),
        )
    )
    event_counts_df = unmapped_df.groupBy("sensor_id").agg(
        F.count("*").alias("n_moments")
    )
    return event_counts_df.join(best_match_df, "sensor_id", "left").fillna(
        0, ["n_shared", "n_candidates"]
    )


def assess_lookup_change_impact(
    lines: DataFrame, before: Lookups, after: Lookups
) -> DataFrame:
    """Report how replacing the lookups would change the output rows for each affected sensor in ``lines``.

    ``effect`` is the first matching case: the sensor's lines are 'gained' or 'lost' entirely, 'moved' to
    other machines, or 'relabelled' with a different code, group or duplicate count.
    """
    entry_counts_df = count_by_key_per_table(
        [*MACHINE_COLUMNS, "sensor_id"],
        n_before=before.catalog(),
        n_after=after.catalog(),
    )
    totals = [F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")]
    changed_sensors_df = (
        entry_counts_df.groupBy("sensor_id", "equipment_id")
        .agg(*totals, F.some(F.col("n_before") != F.col("n_after")).alias("differs"))
        .groupBy("sensor_id")
        .agg(
            *totals,
            F.some("differs").alias("differs"),
            F.some(F.least("n_before", "n_after") == 0).alias("moved"),
        )
        .filter("differs")
    )
    effect = (
        F.when(F.col("n_before") == 0, "gained")
        .when(F.col("n_after") == 0, "lost")
        .when(F.col("moved"), "moved")
        .otherwise("relabelled")
    )
    line_counts_df = (
        parse_lines(lines, [SENSOR])
        .groupBy("sensor_id")
        .agg(F.count("*").alias("n_lines"))
    )
    return line_counts_df.join(changed_sensors_df, "sensor_id").select(
        "sensor_id",
        effect.alias("effect"),
        "n_lines",
        (F.col("n_lines") * F.col("n_before")).alias("n_rows_before"),
        (F.col("n_lines") * F.col("n_after")).alias("n_rows_after"),
    )
