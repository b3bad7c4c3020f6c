"""Shared test data builders and Spark inspection helpers."""

from __future__ import annotations

import contextlib
import io
import json
from collections import Counter
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from faultline.operators.enrich import Lookups
from faultline.schemas import (
    EQUIPMENT_LOG_SCHEMA,
    EQUIPMENT_SCHEMA,
    LOG_LINES_SCHEMA,
    MACHINE_COLUMNS,
    SENSOR_MAP_SCHEMA,
)
from faultline.sources.folder import Folder
from faultline.workspace import new_scratch_path
from tests.comparison import make_arrow_table

MACHINES = [(1, "0000A001", "NORTH"), (2, "12345678", "SOUTH")]
SENSORS = [(1, 7), (1, 8), (2, 9)]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def log_line(
    sensor: int,
    time: str = "2024-01-02 03:04:05",
    temperature: float = 20.5,
    vibration: float = -1.5,
) -> str:
    return (
        f"{time} ERROR sensor[{sensor}] temperature {temperature} vibration {vibration}"
    )


def upload(
    spark: SparkSession, lines: list[str], file_name: str = "dump.log", day: int = 1
) -> DataFrame:
    """Build the log lines DataFrame for a file uploaded on the given day of February 2024."""
    return make_df(
        spark,
        LOG_LINES_SCHEMA,
        [(file_name, utc(2024, 2, day), *line) for line in enumerate(lines, 1)],
    )


def make_equipment_log(spark: SparkSession, readings: list[tuple]) -> DataFrame:
    """Build an equipment log from (equipment ID, sensor ID, timestamp, temperature, vibration) tuples."""
    return make_df(
        spark,
        EQUIPMENT_LOG_SCHEMA,
        [(equipment_id, "CODE", "GROUP", *rest) for equipment_id, *rest in readings],
    )


def lookups(
    spark: SparkSession,
    machines: list[tuple] = MACHINES,
    sensors: list[tuple] = SENSORS,
) -> Lookups:
    return Lookups(
        make_df(spark, EQUIPMENT_SCHEMA, machines),
        make_df(spark, SENSOR_MAP_SCHEMA, sensors),
    )


def lookup_files(
    folder: Path, machines: list[tuple] = MACHINES, sensors: list[tuple] = SENSORS
) -> tuple[str, str]:
    """Write the sensor map and the equipment file, and return their paths."""
    lines = [
        "equipment_id;sensor_id",
        *(f"{equipment_id};{sensor_id}" for equipment_id, sensor_id in sensors),
    ]
    records = [dict(zip(MACHINE_COLUMNS, machine)) for machine in machines]
    return write_file(folder / "sensors.csv", "\r\n".join(lines)), write_file(
        folder / "machines.json", json.dumps(records, indent=2)
    )


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def read_files(folder: str | Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def stopped_before_commit_to(table_name: str) -> Iterator[None]:
    """Simulate a crash between writing and committing rows to ``table_name``, and assert that the block raises."""
    original_publish = Folder.publish

    def publish_or_crash(folder: Folder, name: str, text: str) -> bool:
        if (
            folder.uri.endswith(f"/{table_name}/_manifests")
            and json.loads(text)["added"]
        ):
            raise SimulatedCrash("stopped for the test")
        return original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish", publish_or_crash), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextlib.contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the block. On exit, the counter holds the total rows ``read`` and ``shuffled``.

    ``task_rows`` is the maximum shuffle records read by any task, and ``task_memory`` is the highest peak
    execution memory of any task, in bytes. Metrics come from a dedicated event log covering only the block.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    folder = Folder(spark, new_scratch_path(spark, "events"))
    folder.create()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.uri),
        log_conf,
        sc.hadoopConfiguration(),
    )
    stats = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield stats
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, folder.read_text("block").strip().split("\n")):
        if metrics := event.get("Task Metrics"):
            stats["read"] += metrics["Input Metrics"]["Records Read"]
            stats["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            stats["task_rows"] = max(
                stats["task_rows"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
            stats["task_memory"] = max(
                stats["task_memory"], metrics["Peak Execution Memory"]
            )
