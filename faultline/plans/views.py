"""Temporary views that expose the parsed logs and both lookup tables to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faultline.operators.enrich import Lookups
from faultline.operators.joins import find_hot_keys
from faultline.operators.parse import parse_lines
from faultline.operators.sizing import fits_broadcast

_CATALOG_SQL = """
catalog AS (
    SELECT machine.*, mapping.sensor_id
    FROM equipment_sensors AS mapping
    JOIN equipment AS machine ON machine.equipment_id = mapping.equipment_id
)"""

_BROADCAST_JOIN_SQL = f"""
WITH {_CATALOG_SQL}
SELECT /*+ BROADCAST(catalog) */ catalog.*, reading.event_timestamp, reading.temperature, reading.vibration
FROM cleaned_logs AS reading
JOIN catalog ON catalog.sensor_id = reading.sensor_id
"""

_SALTED_JOIN_SQL = f"""
WITH {_CATALOG_SQL}, copied AS (
    SELECT /*+ BROADCAST(hot_sensors) */ catalog.*, explode(sequence(0, coalesce(_n_lanes, 1) - 1)) AS _lane
    FROM catalog LEFT JOIN hot_sensors ON _hot_key = xxhash64(sensor_id)
), reading AS (
    SELECT /*+ BROADCAST(hot_sensors) */ cleaned_logs.*, spark_partition_id() % coalesce(_n_lanes, 1) AS _lane
    FROM cleaned_logs LEFT JOIN hot_sensors ON _hot_key = xxhash64(sensor_id)
    WHERE sensor_id IS NOT NULL
)
SELECT /*+ MERGE(copied) */ copied.* EXCEPT (_lane), reading.event_timestamp, reading.temperature, reading.vibration
FROM reading
JOIN copied ON copied.sensor_id = reading.sensor_id AND copied._lane = reading._lane
"""

VIEW_SIZES_SQL = """
SELECT 'cleaned_logs' AS view_name, count(*) AS n_rows FROM cleaned_logs
UNION ALL SELECT 'equipment_sensors', count(*) FROM equipment_sensors
UNION ALL SELECT 'equipment', count(*) FROM equipment
"""

# Daily report on an equipment log registered in the catalog. Pass its name as the ``table`` parameter.
DAILY_GROUP_REPORT_SQL = """
SELECT event_date, group_name, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
       count(DISTINCT equipment_id, event_timestamp) AS n_failures,
       max(temperature) FILTER (WHERE abs(temperature) < double('inf')) AS max_temperature,
       max(vibration) FILTER (WHERE abs(vibration) < double('inf')) AS max_vibration
FROM IDENTIFIER(:table)
GROUP BY event_date, group_name
"""


def register_views(lines: DataFrame, lookups: Lookups) -> None:
    """Create or replace the views ``cleaned_logs``, ``equipment_sensors`` and ``equipment``."""
    parse_lines(lines).createOrReplaceTempView("cleaned_logs")
    lookups.sensor_map.createOrReplaceTempView("equipment_sensors")
    lookups.equipment.createOrReplaceTempView("equipment")


def build_equipment_log_sql(lookups: Lookups) -> str:
    """Build the SQL statement that joins the three registered views.

    Spark overestimates the size of the joined lookups and would shuffle the logs, so their size is checked here. If
    they are too large to broadcast, the statement salts skewed sensor keys using an extra view, ``hot_sensors``.
    """
    if fits_broadcast(lookups.catalog()):
        return _BROADCAST_JOIN_SQL
    readings_df = lookups.equipment.sparkSession.table("cleaned_logs")
    find_hot_keys(readings_df, ["sensor_id"]).createOrReplaceTempView("hot_sensors")
    return _SALTED_JOIN_SQL


def run_sql(
    lines: DataFrame, lookups: Lookups, statement: str | None = None
) -> DataFrame:
    """Register the three views and run a SQL statement against them. Defaults to the equipment log query."""
    register_views(lines, lookups)
    return lines.sparkSession.sql(statement or build_equipment_log_sql(lookups))
