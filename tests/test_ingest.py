"""Tests for batch ingestion, its readers and the SQL views. The malformed files are synthetic."""

import gzip
import json
from datetime import date

import pytest

from faultline.operators.parse import parse_lines
from faultline.plans import ingest, views
from faultline.schemas import EXPORTS_SCHEMA
from faultline.sources.attributes import column_names
from faultline.sources.day_table import DayTable
from faultline.sources.exports import LookupExports
from faultline.sources.logs import read_log_lines
from faultline.sources.lookups import (
    MalformedLookupError,
    read_lookups,
    read_sensor_map,
)
from tests.comparison import assert_rows, collect_rows
from tests.helpers import (
    MACHINES,
    SENSORS,
    read_files,
    get_executed_plan,
    make_df,
    log_line,
    make_equipment_log,
    lookup_files,
    lookups,
    write_file,
    settings,
    upload,
    utc,
)

EXPECTED_ROW = (
    1,
    "0000A001",
    "NORTH",
    7,
    utc(2024, 1, 2, 3, 4, 5),
    20.5,
    -1.5,
    date(2024, 1, 2),
)


def test_plain_and_gzip_logs_are_joined_to_equipment(spark, tmp_path):
    write_file(
        tmp_path / "logs/a.log",
        "\r\n".join([log_line(7), log_line(7), "", "junk", log_line(99)]),
    )
    write_file(tmp_path / "logs/site/b.log.gz", gzip.compress(b"sensor[009]"))
    table = ingest.ingest_batch(
        spark, str(tmp_path / "logs"), *lookup_files(tmp_path), str(tmp_path / "log")
    )
    assert_rows(
        table.read(),
        [
            EXPECTED_ROW,
            EXPECTED_ROW,
            (2, "12345678", "SOUTH", 9, None, None, None, None),
        ],
    )


def test_reingesting_file_appends_duplicate_rows(spark, tmp_path):
    log_path = write_file(tmp_path / "a.log", log_line(7))
    for _ in range(2):
        table = ingest.ingest_batch(
            spark, log_path, *lookup_files(tmp_path), str(tmp_path / "log")
        )
    assert_rows(table.read(), [EXPECTED_ROW, EXPECTED_ROW])


def test_duplicate_lookup_rows_fan_out_and_null_join_keys_do_not_match(spark):
    equipment_rows = [(1, "A", "G"), (1, "A", "G"), (2, None, None), (None, "B", "G")]
    lookup_tables = lookups(
        spark, equipment_rows, [(1, 7), (2, 7), (None, 7), (3, 7), (1, None)]
    )
    log_df = lookup_tables.equipment_log(upload(spark, [log_line(7), "no sensor"]))
    assert_rows(log_df.select("equipment_id", "code"), [(1, "A"), (1, "A"), (2, None)])


def test_pruning_large_lookups_to_batch_preserves_rows_and_drop_reasons(
    spark, tight_limits
):
    full_lookups = lookups(spark, MACHINES, [*SENSORS, (1, 7), (99, 60)])
    readings_df = parse_lines(
        upload(spark, [log_line(7), log_line(50), log_line(60), "junk"])
    )
    pruned_lookups = full_lookups.narrowed_to(readings_df)
    assert_rows(pruned_lookups.equipment, MACHINES[:1])
    assert_rows(
        pruned_lookups.enrich(readings_df),
        collect_rows(full_lookups.enrich(readings_df)),
    )
    assert_rows(
        pruned_lookups.with_fate(readings_df),
        collect_rows(full_lookups.with_fate(readings_df)),
    )


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("sensors.csv", "equipment_id;sensor_id\n1;7\n3;x"),
        ("sensors.csv", "equipment_id;sensor_id\n1;7;8"),
        ("sensors.csv", "equipment_id,sensor_id\n1,7"),
        ("machines.json", '[{"equipment_id": 1, "code": "A"}, {"equipment_id"'),
        ("machines.json", '[{"equipment_id": "one"}]'),
        ("machines.json", '[{"equipment_id": 1}]\n[{"equipment_id": 2}]'),
        ("machines.json", '{"equipment_id": 1}\n{"equipment_id": 2}'),
        ("machines.json", '[{"equipment_id": 1}], {"equipm'),
        ("machines.json", ""),
        ("machines.json", '[{"equipment_id": 1, "code": 12e3}]'),
        ("machines.json", '[{"equipment_id": 1, "group_name": {"a": 1}}]'),
        ("sensors.csv", "equipment_id;sensor_id;slot\n1;7;a;2;8;b"),
        ("sensors.csv", "equipment_id;sensor_id;slot\n1;7"),
        ("sensors.csv", ""),
        ("sensors.csv", "\r\n"),
    ],
)
def test_malformed_lookup_fails_job_before_any_write(spark, tmp_path, name, content):
    lookup_paths = lookup_files(tmp_path)
    write_file(tmp_path / name, content)
    with pytest.raises(MalformedLookupError, match=name):
        ingest.ingest_batch(
            spark,
            write_file(tmp_path / "a.log", log_line(7)),
            *lookup_paths,
            str(tmp_path / "log"),
        )
    assert not (tmp_path / "log").exists()


def test_sensor_map_columns_are_resolved_by_header_name(spark, tmp_path):
    sensor_map_df = read_sensor_map(
        spark,
        write_file(
            tmp_path / "map.csv", "sensor_id;slot;equipment_id\r\n007;a;1\r\n8;b;\r\n"
        ),
    )
    assert sensor_map_df.columns == ["equipment_id", "sensor_id"]
    assert_rows(sensor_map_df, [(1, 7), (None, 8)])


def test_sensor_maps_with_different_column_orders_load_when_split_across_partitions(
    spark, tmp_path
):
    write_file(
        tmp_path / "a.csv",
        "equipment_id;sensor_id\n" + "".join(f"1;{sensor}\n" for sensor in range(500)),
    )
    write_file(tmp_path / "b.csv", "\nsensor_id;equipment_id\n900;2")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows(
            read_sensor_map(spark, str(tmp_path)),
            [*((1, sensor) for sensor in range(500)), (2, 900)],
        )


def test_rejects_empty_file_in_sensor_map_directory(spark, tmp_path):
    write_file(tmp_path / "a.csv", "equipment_id;sensor_id\n1;7")
    write_file(tmp_path / "b.csv", "")
    with pytest.raises(MalformedLookupError, match="empty"):
        read_sensor_map(spark, str(tmp_path))


def test_hidden_log_files_are_reported(spark, tmp_path, caplog):
    for name in ("a.log", "_SUCCESS", "site/_b.log", ".c.log"):
        write_file(tmp_path / name, "line")
    assert read_log_lines(spark, str(tmp_path)).count() == 1
    assert [name in caplog.text for name in ("_SUCCESS", "_b.log", ".c.log")] == [
        False,
        True,
        True,
    ]


def test_ingests_more_than_1000_attributes(spark, tmp_path):
    equipment_record = {"equipment_id": 1} | {f"extra{i}": str(i) for i in range(1001)}
    exports = LookupExports(
        make_df(
            spark,
            EXPORTS_SCHEMA,
            [(1, "m.json", utc(2024, 1, 1), json.dumps([equipment_record]))],
        )
    )
    table = DayTable(spark, str(tmp_path))
    ingest.ingest_with_attributes(
        upload(spark, [log_line(7)]), lookups(spark).sensor_map, exports, table
    )
    assert_rows(table.read().select("extra0", "extra1000"), [("0", "1000")])


def test_extra_equipment_attributes_are_written_to_table(spark, tmp_path):
    lookup_paths = lookup_files(tmp_path)
    write_file(
        tmp_path / "machines.json",
        '[{"equipment_id": 1, "code": "007", "max.load": 2.5, "vibration": "low"}]',
    )
    log_path = write_file(tmp_path / "a.log", log_line(7))
    table = ingest.ingest_batch(spark, log_path, *lookup_paths, str(tmp_path / "log"))
    renamed_column = column_names(["vibration"])["vibration"]
    stored_df = table.read().select(
        "code", "group_name", "`max.load`", "vibration", renamed_column
    )
    assert_rows(stored_df, [("007", None, 2.5, -1.5, "low")])


def test_exported_attributes_evolve_schema_without_rewriting_files(spark, tmp_path):
    table = DayTable(spark, str(tmp_path))
    table.append(make_equipment_log(spark, [(1, 7, utc(2024, 1, 2), 1.0, 1.0)]))
    files_before = read_files(tmp_path)
    equipment_record = {
        "equipment_id": 1,
        "vendor": "v",
        "Vendor": "V",
        "temperature": "rated",
        "maxRpm": 1500,
    }
    exports = LookupExports(
        make_df(
            spark,
            EXPORTS_SCHEMA,
            [(1, "m.json", utc(2024, 1, 1), json.dumps([equipment_record]))],
        )
    )
    ingest.ingest_with_attributes(
        upload(spark, [log_line(7)]), lookups(spark).sensor_map, exports, table
    )
    columns = list(column_names(["vendor", "Vendor", "temperature", "maxRpm"]).values())
    assert [name for name in columns if name in equipment_record] == [
        "vendor",
        "maxRpm",
    ]
    assert_rows(
        table.read().select("temperature", *columns),
        [(1.0, *[None] * 4), (20.5, "v", "V", "rated", "1500")],
    )
    assert files_before.items() <= read_files(tmp_path).items()


def test_lookup_join_is_broadcast_without_shuffle_or_python_udfs(spark, tmp_path):
    lines_df = read_log_lines(spark, write_file(tmp_path / "a.log", log_line(7)))
    plan = get_executed_plan(
        read_lookups(spark, *lookup_files(tmp_path)).equipment_log(lines_df)
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("ShuffleQueryStage", "Python", "Arrow")
    )


def test_run_sql_replaces_views_and_supports_custom_statements(spark):
    views.register_views(upload(spark, ["sensor[8]"]), lookups(spark))
    lines_df = upload(spark, [log_line(7), "junk"])
    assert_rows(
        views.run_sql(lines_df, lookups(spark)),
        collect_rows(lookups(spark).equipment_log(lines_df)),
    )
    assert_rows(
        views.run_sql(
            lines_df,
            lookups(spark),
            "SELECT count(*), max(sensor_id) FROM cleaned_logs",
        ),
        [(2, 7)],
    )
