import json

import pytest

from faultline import cli
from tests.comparison import assert_rows
from tests.helpers import MACHINES, read_files, log_line, lookup_files, write_file


@pytest.fixture
def command(spark, tmp_path):
    sensor_map_path, equipment_path = lookup_files(tmp_path)
    placeholders = {
        "lookups": f"--sensor-map {sensor_map_path} --equipment {equipment_path}",
        "table": f"--table {tmp_path}/equipment_log_history",
        "here": tmp_path,
    }
    return lambda template, *extra_args: cli.run(
        spark,
        cli.build_parser().parse_args(
            [*template.format(**placeholders).split(), *extra_args]
        ),
    )


def test_ingest_compact_and_query_end_to_end(spark, tmp_path, command):
    write_file(tmp_path / "a.log", "\n".join([log_line(7), log_line(7), log_line(8)]))
    command("ingest {here}/a.log {lookups} {table}")
    command("compact {table}")
    command("query failure_events {here} --save-to {here}/events")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/events").select(
            "equipment_id", "n_rows", "n_sensors"
        ),
        [(1, 2, 2)],
    )


def test_query_accepts_date_range_arguments(tmp_path, command, capsys):
    write_file(tmp_path / "a.log", log_line(7))
    command("ingest {here}/a.log {lookups} {table}")
    command("query group_failure_trend {here} first=2024-01-01 last=2024-01-03")
    assert capsys.readouterr().out.count("NORTH") == 3
    with pytest.raises(SystemExit, match="no date called cutoff"):
        command("query group_failure_trend {here} cutoff=2024-01-01")


def test_ingest_loads_log_format_from_file(tmp_path, command, capsys):
    write_file(tmp_path / "a.log", "2024/01/02T03:04:05 probe=9")
    fields = [
        ("event_timestamp", r"^(\S+)", "timestamp"),
        ("sensor_id", r"probe=(\d+)", "bigint"),
    ]
    write_file(
        tmp_path / "format.json",
        json.dumps(
            [dict(zip(("name", "pattern", "data_type"), field)) for field in fields]
        ),
    )
    command("ingest {here}/a.log {lookups} {table} --fields {here}/format.json")
    command("compact {table} --keep-duplicates")
    command("unused {table}")
    command("read 2024-01-02 2024-01-03 {table}")
    stdout = capsys.readouterr().out
    assert stdout.count("SOUTH") == stdout.count("event_date=2024-01-02") == 1


def test_inbox_is_drained_and_table_is_rebuilt_from_archive(tmp_path, command, capsys):
    write_file(tmp_path / "inbox/a.log", log_line(9))
    command("inbox {here}/inbox {lookups} {table} --archive {here}/archive")
    command("rebuild {here}/archive {lookups} {table}")
    command("read 2024-01-02 2024-01-03 {table}")
    assert read_files(tmp_path / "inbox") == {}
    assert capsys.readouterr().out.count("SOUTH") == 1


def test_backfill_loads_lines_quarantined_by_stream(tmp_path, command, capsys):
    write_file(tmp_path / "arrivals/a.log", log_line(50))
    dir_options = "--archive {here}/archive --checkpoint {here}/progress --quarantine {here}/dropped"
    command("watch {here}/arrivals {lookups} {table} " + dir_options)
    lookup_files(tmp_path, MACHINES, [(2, 50)])
    command("backfill {here}/dropped {lookups} {table}")
    command("read 2024-01-02 2024-01-03 {table}")
    assert capsys.readouterr().out.count("SOUTH") == 1


def test_sql_command_queries_raw_files(tmp_path, command, capsys):
    write_file(tmp_path / "a.log", log_line(7))
    command(
        "sql {here}/a.log {lookups} --statement",
        "SELECT temperature * 2 AS doubled FROM cleaned_logs",
    )
    assert "41.0" in capsys.readouterr().out


def test_retracted_upload_is_excluded_from_registered_table(tmp_path, command, capsys):
    write_file(tmp_path / "inbox/1@0@a.log", log_line(7))
    write_file(tmp_path / "inbox/2@1000000@a.log", log_line(9))
    command("inbox {here}/inbox {lookups} {table} --archive {here}/archive")
    command("retract a.log 1970-01-01 {table}")
    command(
        "register fleet_log {table} --statement", "SELECT group_name FROM fleet_log"
    )
    stdout = capsys.readouterr().out
    assert "SOUTH" in stdout and "NORTH" not in stdout
