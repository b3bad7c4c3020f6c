"""Recovery of readings lost during a load. Results are suggestions only; nothing is loaded here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.fields import SENSOR, TIMESTAMP
from faultline.operators.enrich import Lookups
from faultline.operators.groups import GroupOps, apply_per_group
from faultline.operators.joins import join_lookup
from faultline.operators.parse import parse_timestamped_readings, parse_lines
from faultline.schemas import LINE_KEY, READING_COLUMNS, UPLOAD_KEY
from faultline.sources.uploads import numbered_lines, salvaged_lines
from faultline.workspace import materialize

# Very large uploads are processed in slices of 2 ** 16 lines.
_LINE_SLICE_BITS = 16


def recover_timestamps(
    lines: DataFrame, lookups: Lookups, max_line_distance: int = 3
) -> DataFrame:
    """Impute the failure timestamp for each line that lacks one, once per machine the line maps to.

    A failure's lines are written together, so the timestamp comes from the machine's nearest timestamped lines
    before and after it in the upload, at most ``max_line_distance`` lines away. ``basis`` is 'enclosed' if both
    are in range and agree, and 'adjacent' if only one is in range. The timestamp stays null if they disagree
    ('ambiguous') or neither is in range ('isolated').
    """
    timestamped_line = F.when(
        F.isnotnull("event_timestamp"), F.struct("line_no", "event_timestamp")
    )

    def find_undated_with_neighbours(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        window = group_ops.window(
            [*UPLOAD_KEY, "equipment_id"],
            ["line_no"],
            F.shiftright("line_no", _LINE_SLICE_BITS),
        )
        return window.with_neighbours(df, timestamped_line, "previous", "next").filter(
            F.isnull("event_timestamp")
        )

    def get_neighbour_timestamp(neighbour: str) -> Column:
        is_in_range = (
            F.abs(F.col(neighbour).line_no - F.col("line_no")) <= max_line_distance
        )
        return F.when(is_in_range, F.col(neighbour).event_timestamp)

    mappings_df = lookups.catalog().select("equipment_id", "sensor_id").distinct()
    mapped_lines_df = join_lookup(
        parse_lines(lines, [TIMESTAMP, SENSOR], keep=LINE_KEY),
        mappings_df,
        ["sensor_id"],
    )
    previous_ts = get_neighbour_timestamp("previous")
    next_ts = get_neighbour_timestamp("next")
    basis = (
        F.when(previous_ts == next_ts, "enclosed")
        .when(previous_ts != next_ts, "ambiguous")
        .when(F.coalesce(previous_ts, next_ts).isNotNull(), "adjacent")
        .otherwise("isolated")
    )
    return apply_per_group(
        materialize(mapped_lines_df), UPLOAD_KEY, find_undated_with_neighbours
    ).select(
        *LINE_KEY,
        "equipment_id",
        "sensor_id",
        F.when(basis != "ambiguous", F.coalesce(previous_ts, next_ts)).alias(
            "event_timestamp"
        ),
        basis.alias("basis"),
    )


def find_undelivered_readings(uploads: DataFrame) -> DataFrame:
    """Return readings salvaged from failed uploads that appear in no readable upload.

    Sites often resend a corrupt file, so loading every salvaged reading would create duplicates. Results are
    deduplicated, keeping the lowest ``upload_id`` for each reading.
    """
    join_keys = ["sensor_id", "event_timestamp"]
    salvaged_df = materialize(
        parse_timestamped_readings(salvaged_lines(uploads), keep=["upload_id"])
    )
    readable_df = parse_timestamped_readings(numbered_lines(uploads, deal_out=True))
    delivered_df = join_lookup(
        readable_df, salvaged_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        salvaged_df.unionByName(delivered_df, allowMissingColumns=True)
        .groupBy(*READING_COLUMNS)
        .agg(
            F.min("upload_id").alias("upload_id"),
            F.some(F.isnull("upload_id")).alias("was_delivered"),
        )
        .filter(~F.col("was_delivered"))
        .select("upload_id", *READING_COLUMNS)
    )
