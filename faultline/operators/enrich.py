"""Enrich readings with equipment data and report why unmatched readings are dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.fields import STANDARD_FIELDS, Field
from faultline.functions.names import column
from faultline.operators.joins import join_lookup, join_lookup_in_portions, skew_join
from faultline.operators.parse import parse_lines
from faultline.operators.sizing import fits_broadcast
from faultline.workspace import materialize

# Reasons why a line produces no equipment log row.
BLANK = "blank"
NO_SENSOR = "no_sensor"
UNMAPPED_SENSOR = "unmapped_sensor"
UNKNOWN_EQUIPMENT = "unknown_equipment"


@dataclass(frozen=True)
class Lookups:
    """The equipment and sensor map lookup tables. Either may have duplicate or missing keys."""

    equipment: DataFrame
    sensor_map: DataFrame

    def catalog(self) -> DataFrame:
        """Return one row per equipment record and sensor, with all equipment columns followed by ``sensor_id``."""
        joined_df = skew_join(
            self.sensor_map.select("equipment_id", "sensor_id"),
            self.equipment,
            ["equipment_id"],
        )
        return joined_df.select(*map(column, self.equipment.columns), "sensor_id")

    def narrowed_to(self, readings: DataFrame) -> Lookups:
        """Prune the lookups to the sensors in ``readings`` if the sensor map is too large to broadcast.

        Join results for these readings are unchanged. A small batch then scans the full lookups without shuffling them.
        """
        if fits_broadcast(self.sensor_map):
            return self

        def prune_lookup(
            lookup_df: DataFrame, df: DataFrame, join_key: str
        ) -> DataFrame:
            return materialize(
                join_lookup(
                    lookup_df,
                    materialize(df.select(join_key).distinct()),
                    [join_key],
                    "left_semi",
                )
            )

        sensor_map = prune_lookup(self.sensor_map, readings, "sensor_id")
        return Lookups(
            prune_lookup(self.equipment, sensor_map, "equipment_id"), sensor_map
        )

    def enrich(self, readings: DataFrame, in_portions: bool = False) -> DataFrame:
        """Inner join ``readings`` to the catalog on ``sensor_id``, with the catalog's columns first.

        Unmatched readings are dropped. Null timestamps and measurements are kept, and duplicate keys fan out.
        ``in_portions`` keeps tasks small for a large catalog, at the cost of staging data in scratch storage.
        """
        catalog = self.catalog().dropna(subset="sensor_id")
        reading_cols = [name for name in readings.columns if name != "sensor_id"]
        join_func = join_lookup_in_portions if in_portions else join_lookup
        return join_func(readings, catalog, ["sensor_id"]).select(
            *map(column, [*catalog.columns, *reading_cols])
        )

    def equipment_log(
        self,
        lines: DataFrame,
        fields: Sequence[Field] = STANDARD_FIELDS,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Parse and enrich raw lines into equipment log rows, with the lines' ``keep`` columns first."""
        enriched_df = self.enrich(parse_lines(lines, fields, keep))
        return enriched_df.select(
            *keep, *(column(name) for name in enriched_df.columns if name not in keep)
        )

    def with_fate(self, readings: DataFrame) -> DataFrame:
        """Add ``fan_out``, the number of rows ``enrich`` produces for a reading, and the drop ``reason`` if it is 0."""
        equipment_counts = self.equipment.groupBy("equipment_id").agg(
            F.count("*").alias("n_entries")
        )
        sensor_fan_out = (
            skew_join(
                self.sensor_map.dropna(subset="sensor_id"),
                equipment_counts,
                ["equipment_id"],
                "left",
            )
            .groupBy("sensor_id")
            .agg(F.coalesce(F.sum("n_entries"), F.lit(0)).alias("fan_out"))
        )
        drop_reason = (
            F.when(F.col("sensor_id").isNull(), NO_SENSOR)
            .when(F.col("fan_out").isNull(), UNMAPPED_SENSOR)
            .when(F.col("fan_out") == 0, UNKNOWN_EQUIPMENT)
        )
        joined_df = join_lookup(readings, sensor_fan_out, ["sensor_id"], "left")
        return joined_df.withColumns(
            {"reason": drop_reason, "fan_out": F.coalesce("fan_out", F.lit(0))}
        )
