"""Tests for point-in-time joins between readings and lookup tables."""

import json

import pytest
from pyspark.sql import functions as F

from faultline import limits
from faultline.operators.enrich import Lookups
from faultline.plans.lookups import LookupHistory
from faultline.schemas import EXPORTS_SCHEMA
from faultline.sources.exports import LookupExports
from faultline.workspace import materialize
from tests.comparison import assert_rows
from tests.helpers import counted_work, make_df, lookups, settings, utc


def make_sensor_export(file_id, day, *lines):
    return (
        file_id,
        "map.csv",
        utc(2024, 2, day),
        "\n".join(["equipment_id;sensor_id", *lines]),
    )


def make_machine_export(file_id, day, equipment_id, code):
    return (
        file_id,
        "machines.json",
        utc(2024, 2, day),
        json.dumps([{"equipment_id": equipment_id, "code": code}]),
    )


def test_readings_are_not_shuffled_for_slowly_changing_lookups(spark):
    n_uploads = 3000
    readings = spark.range(n_uploads).select(
        F.lit(7).cast("long").alias("sensor_id"),
        F.timestamp_seconds(F.col("id") * 60 + int(utc(2024, 2, 1).timestamp())).alias(
            "uploaded_at"
        ),
    )
    history = LookupHistory(
        lookups(spark),
        LookupExports(
            make_df(spark, EXPORTS_SCHEMA, [make_sensor_export(1, 2, "2;7")])
        ),
    )
    with counted_work(spark) as metrics:
        assert_rows(
            history.enrich(readings).groupBy("equipment_id").count(),
            [(1, 1440), (2, n_uploads - 1440)],
        )
    assert metrics["shuffled"] < n_uploads / 10


@pytest.mark.parametrize(
    ("n_readings", "n_sensors"),
    [(3000, 10), (10, 3000), (0, 10)],
    ids=["large batch", "large map", "empty batch"],
)
def test_enrich_scans_readings_twice_and_sensor_map_once(spark, n_readings, n_sensors):
    reading_columns = {
        "sensor_id": F.nullif(F.col("id") % 2 * 7, F.lit(0)),
        "uploaded_at": F.lit(utc(2024, 2, 3)),
    }
    readings = materialize(spark.range(n_readings).withColumns(reading_columns))
    sensor_map = materialize(
        spark.range(n_sensors).selectExpr("1L AS equipment_id", "id AS sensor_id")
    )
    exports = LookupExports(
        make_df(spark, EXPORTS_SCHEMA, [make_sensor_export(1, 2, "2;7")])
    )
    with counted_work(spark) as metrics:
        enriched_df = LookupHistory(
            Lookups(lookups(spark).equipment, sensor_map), exports
        ).enrich(readings)
        assert_rows(
            enriched_df.select("sensor_id", "equipment_id"),
            [(7, 2)] * (n_readings // 2),
        )
    assert metrics["read"] < 2 * n_readings + n_sensors + 100


@pytest.mark.parametrize(
    "lowered",
    [
        {},
        {limits.BROADCAST_BYTES.key: "-1", limits.GROUP_ROWS.key: "2"},
        {limits.KEY_PERIODS.key: "2"},
    ],
    ids=["broadcast", "shuffled and sliced", "restless"],
)
def test_enrich_handles_ties_duplicates_and_exports_outside_upload_range(
    spark, lowered
):
    initial = lookups(
        spark,
        [(1, "A", None), (2, "B", None)],
        [(1, 7), (1, 8), (1, 8), (None, 8), (1, None), (1, 9)],
    )
    exports = [
        make_sensor_export(9, 1, "5;9"),
        make_sensor_export(1, 2, "2;9"),
        make_sensor_export(3, 4, "2;7"),
        make_sensor_export(2, 4, "5;7", "1;8"),
        make_sensor_export(4, 5, "2;7", "1;10"),
        make_sensor_export(5, 6, "1;7", "2;7"),
        make_sensor_export(6, 7, "5;7"),
        make_machine_export(7, 5, 2, None),
        make_machine_export(8, 6, 2, "B"),
    ]
    upload_times = [None, *(utc(2024, 2, day) for day in range(3, 7))]
    reading_rows = [
        (sensor, time, time and time.day)
        for sensor in (7, 8, 9, 10, None)
        for time in upload_times
    ]
    readings = make_df(
        spark, "sensor_id bigint, uploaded_at timestamp, day bigint", reading_rows
    )
    expected = {
        7: [(3, "A"), (4, "B"), (5, None), (6, "A"), (6, "B")],
        8: [(3, "A"), (3, "A"), (4, "A"), (5, "A"), (6, "A")],
        9: [(3, "B"), (4, "B"), (5, None), (6, "B")],
        10: [(5, "A"), (6, "A")],
    }
    with settings(spark, lowered):
        enriched_df = LookupHistory(
            initial, LookupExports(make_df(spark, EXPORTS_SCHEMA, exports))
        ).enrich(readings)
    assert_rows(
        enriched_df.select("sensor_id", "day", "code"),
        [(sensor, *row) for sensor, rows in expected.items() for row in rows],
    )
