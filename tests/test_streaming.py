"""Streaming tests for restarts, batch replays and late uploads. The corrupt upload is synthetic."""

import gzip
from datetime import timedelta

import pytest

from faultline.plans.inbox import archive_inbox, get_outcome_table
from faultline.plans.lookups import LookupHistory
from faultline.plans.quarantine import Quarantine
from faultline.schemas import EXPORTS_SCHEMA, INBOX_FILES_SCHEMA, NOTICES_SCHEMA
from faultline.sources.day_table import DayTable
from faultline.sources.exports import LookupExports
from faultline.sources.inbox import Archive
from faultline.sources.logs import watch_log_files, watch_parquet
from faultline.sources.lookups import read_lookups
from faultline.sources.table import Table
from faultline.streaming import failures, ingest, notices, readings
from faultline.streaming.batches import run_available_now
from faultline.streaming.inbox import watch_inbox
from tests.comparison import assert_rows
from tests.helpers import (
    counted_work,
    read_files,
    make_df,
    log_line,
    make_equipment_log,
    lookup_files,
    lookups,
    write_file,
    settings,
    stopped_before_commit_to,
    upload,
    utc,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends a DataFrame to a source directory and returns a stream over it."""

    def append_to_source(df, folder="arrivals"):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / folder))
        return watch_parquet(spark, str(tmp_path / folder), df.schema.toDDL())

    return append_to_source


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def log(spark, tmp_path):
    return DayTable(spark, str(tmp_path / "log"))


def test_running_stream_picks_up_new_files_and_updated_lookups(
    spark, tmp_path, log, checkpoint
):
    lookup_paths = lookup_files(tmp_path)
    inbox = tmp_path / "in box"
    write_file(inbox / "site/a [1] 50%.log", f"junk\n{log_line(7)}")
    write_file(inbox / "cut.log.gz", gzip.compress(log_line(7).encode())[:-3])
    lines_df = watch_log_files(spark, str(inbox))
    query = ingest.ingest_stream(
        lines_df, lambda: read_lookups(spark, *lookup_paths), log, checkpoint
    ).start()
    try:
        query.processAllAvailable()
        lookup_files(tmp_path, sensors=[(2, 7)])
        write_file(tmp_path / "partial", gzip.compress(log_line(7).encode()))
        (tmp_path / "partial").rename(inbox / "5@0@b.log.gz")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        log.read().select("file_name", "equipment_id"),
        [("site/a [1] 50%.log", 1), ("b.log.gz", 2)],
    )


def test_stream_ingests_files_above_and_below_binary_file_size_limit(
    spark, tmp_path, log, checkpoint
):
    write_file(tmp_path / "logs/large.log", "\n".join([log_line(7)] * 100))
    write_file(tmp_path / "logs/small.log", log_line(9))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        lines_df = watch_log_files(spark, str(tmp_path / "logs"))
        run_available_now(
            ingest.ingest_stream(lines_df, lambda: lookups(spark), log, checkpoint)
        )
    assert_rows(
        log.read().groupBy("file_name").count(), [("large.log", 100), ("small.log", 1)]
    )


def test_watch_inbox_processes_each_file_exactly_once(spark, tmp_path, log, checkpoint):
    inbox = tmp_path / "inbox"
    archive = Archive(spark, str(tmp_path / "archive"))
    paths = str(inbox), *lookup_files(tmp_path), log.path, archive.uri, checkpoint
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))

    def write_and_ingest(**files):
        for name, content in files.items():
            write_file(inbox / name, content)
        run_available_now(
            watch_inbox(spark, *paths, quarantine=quarantine, max_files=2)
        )

    write_and_ingest(
        **{
            "fault.log": log_line(7),
            "_h.log": log_line(9),
            "cut.log.gz": gzip.compress(log_line(7).encode())[:-3],
        }
    )
    with stopped_before_commit_to("quarantine"):
        write_and_ingest(**{"fault.log": f"{log_line(8)}\njunk"})
    write_and_ingest()
    write_and_ingest()
    assert read_files(inbox) == {}
    assert_rows(
        log.read().select("file_name", "sensor_id"),
        [("fault.log", 7), ("_h.log", 9), ("fault.log", 8)],
    )
    assert_rows(
        get_outcome_table(archive).read().groupBy("status").count(),
        [("processed", 3), ("failed", 1)],
    )
    assert_rows(quarantine.table.read().select("line_no", "line"), [(2, "junk")])


def test_archive_stream_ingests_every_upload_of_hidden_file(
    spark, tmp_path, log, checkpoint
):
    for sensor_ids in ([7], [8, 9]):
        write_file(tmp_path / "inbox/_dump.log", "\n".join(map(log_line, sensor_ids)))
        archive = archive_inbox(
            spark, str(tmp_path / "inbox"), str(tmp_path / "archive")
        )
        lines_df = watch_log_files(spark, archive.side("processed"))
        run_available_now(
            ingest.ingest_stream(lines_df, lambda: lookups(spark), log, checkpoint)
        )
    assert_rows(
        log.read().select("file_name", "sensor_id"),
        [("_dump.log", sensor_id) for sensor_id in (7, 8, 9)],
    )


def test_replays_and_restarts_are_idempotent_and_preserve_batch_loads(
    spark, tmp_path, arrive, log, checkpoint
):
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))

    def run_ingest(lines_df, checkpoint_path=checkpoint):
        run_available_now(
            ingest.ingest_stream(
                lines_df, lambda: lookups(spark), log, checkpoint_path, quarantine
            )
        )

    with stopped_before_commit_to("quarantine"):
        run_ingest(arrive(upload(spark, [log_line(7), "junk"])))
    log.append(lookups(spark).equipment_log(upload(spark, [log_line(9)])))
    lines_df = arrive(upload(spark, [log_line(8, "1970-01-01 00:00:00")], day=2))
    run_ingest(lines_df)
    run_ingest(lines_df)
    assert_rows(log.read().select("sensor_id"), [(7,), (8,), (9,)])
    assert_rows(quarantine.table.read().select("line"), [("junk",)])
    run_ingest(lines_df, str(tmp_path / "another stream"))
    assert log.read().count() == 5


def test_uploads_join_lookups_as_of_upload_time_without_restart(
    spark, tmp_path, arrive, log, checkpoint
):
    exports = [(1, "map.csv", utc(2024, 2, 2), "equipment_id;sensor_id\n2;7")]
    parsed_table = Table(spark, str(tmp_path / "parsed"))

    def read_history():
        return LookupHistory(
            lookups(spark),
            LookupExports(make_df(spark, EXPORTS_SCHEMA, exports), store=parsed_table),
        )

    def upload_on_days(*days):
        first_df, second_df = (
            upload(spark, [log_line(7, temperature=float(day))], day=day)
            for day in days
        )
        return arrive(first_df.union(second_df))

    query = ingest.ingest_as_of_upload(
        upload_on_days(1, 2), read_history, log, checkpoint
    ).start()
    try:
        query.processAllAvailable()
        exports.append(
            (2, "map.csv", utc(2024, 2, 3), "equipment_id;sensor_id\n1;7\nbroken")
        )
        exports.append(
            (
                3,
                "machines.json",
                utc(2024, 2, 4),
                '[{"equipment_id": 2, "code": "NEW"}]',
            )
        )
        upload_on_days(4, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    expected_codes = ["0000A001", "12345678", "12345678", "NEW"]
    assert_rows(
        log.read().select("temperature", "code"),
        zip([1.0, 2.0, 3.0, 4.0], expected_codes),
    )


def test_upload_is_processed_once_despite_duplicate_notices(
    spark, tmp_path, arrive, log, checkpoint
):
    content = log_line(7).encode()
    uploads_df = make_df(
        spark,
        INBOX_FILES_SCHEMA,
        [(day, "main", "a.log", utc(2024, 2, day), content) for day in (2, 4)],
    )
    loader = notices.NoticeLoader(log, str(tmp_path / "records"))

    def process_notices(*entries):
        notices_df = make_df(
            spark,
            NOTICES_SCHEMA,
            [
                (notice_id, "main", "a.log", utc(2024, 2, day))
                for notice_id, day in entries
            ],
        )
        run_available_now(
            loader.follow(
                arrive(notices_df),
                lambda: uploads_df,
                lambda: lookups(spark),
                checkpoint,
            )
        )

    with stopped_before_commit_to("outcomes"):
        process_notices((10, 1), (11, 2))
    process_notices((11, 3), (12, 3))
    assert_rows(loader.runs(), [(2, "a.log", 2, "processed", 1)])
    assert_rows(loader.stray_notices().select("notice_id"), [(10,)])


def test_upload_is_reported_until_matching_notice_arrives(
    spark, tmp_path, arrive, checkpoint
):
    before_midnight = utc(2024, 2, 1, 23, 55)
    report = notices.UnnoticedUploads(spark, str(tmp_path / "report"))

    def update_report(names, delays):
        uploads_df = make_df(
            spark,
            INBOX_FILES_SCHEMA,
            [(ord(name), "main", name, before_midnight, b"") for name in names],
        )
        notice_rows = [
            (0, "main", name, before_midnight + timedelta(seconds=delay))
            for name, delay in delays.items()
        ]
        streams = arrive(uploads_df, "uploads"), arrive(
            make_df(spark, NOTICES_SCHEMA, notice_rows), "notices"
        )
        run_available_now(report.follow(*streams, checkpoint))
        return report.read().select("file_name")

    assert_rows(update_report("abc", {"d": 600, "c": -1}), [("a",), ("b",), ("c",)])
    assert_rows(update_report("d", {"a": 600, "b": 601}), [("b",), ("c",)])


def test_readings_are_deduplicated_across_restarts(spark, arrive, log, checkpoint):
    first_batch = [log_line(7), log_line(7), "sensor[7]"]
    second_batch = [
        "vibration -1.50 temperature 20.500 sensor[007] 2024-1-2 3:4:5",
        log_line(7, vibration=None),
    ]
    for lines in (first_batch, second_batch):
        run_available_now(
            readings.append_distinct_readings(
                arrive(upload(spark, lines)), log, checkpoint
            )
        )
    assert_rows(log.read().select("sensor_id", "vibration"), [(7, -1.5), (7, None)])


def test_late_upload_does_not_overwrite_newer_reading(
    spark, tmp_path, arrive, checkpoint
):
    latest = readings.LatestReadings(spark, str(tmp_path / "latest"))
    with stopped_before_commit_to("latest"):
        run_available_now(
            latest.follow(arrive(upload(spark, [log_line(7), log_line(8)])), checkpoint)
        )
    late_df = upload(
        spark,
        [log_line(7, "2023-01-01 00:00:00", 1.0), log_line(8, temperature=None)],
        day=2,
    )
    run_available_now(latest.follow(arrive(late_df), checkpoint))
    assert_rows(
        latest.read().select("sensor_id", "temperature", "n_lines"),
        [(7, 20.5, 2), (8, None, 2)],
    )


def test_alert_is_emitted_once_per_out_of_range_value(
    spark, tmp_path, arrive, checkpoint
):
    history = [
        (1, sensor_id, utc(2023, 9, day), float(day), None)
        for sensor_id in (7, 8)
        for day in range(sensor_id - 6, 21)
    ]
    ranges_df = readings.compute_sensor_ranges(make_equipment_log(spark, history))
    alerts_table = Table(spark, str(tmp_path / "alerts"))
    lines_df = arrive(
        upload(
            spark,
            [
                log_line(8),
                *(log_line(7, temperature=value) for value in (0.5, 1.0, 20.0, 20.5)),
            ],
        )
    )
    with stopped_before_commit_to("alerts"):
        run_available_now(
            readings.append_range_alerts(lines_df, ranges_df, alerts_table, checkpoint)
        )
    for _ in range(2):
        run_available_now(
            readings.append_range_alerts(lines_df, ranges_df, alerts_table, checkpoint)
        )
    alerts_df = alerts_table.read().select("sensor_id", "measured", "side", "bound")
    assert_rows(alerts_df, [(7, 0.5, "below", 1.0), (7, 20.5, "above", 20.0)])


def test_failure_split_across_batches_is_counted_once_after_replay(
    spark, tmp_path, arrive, checkpoint
):
    hourly = failures.HourlyFailures(spark, str(tmp_path / "hourly"))
    with stopped_before_commit_to("seen"):
        run_available_now(
            hourly.follow(
                arrive(upload(spark, [log_line(7)])), lambda: lookups(spark), checkpoint
            )
        )
    late_df = upload(
        spark,
        [log_line(8, temperature=30.0), log_line(8, "2024-01-02 03:59:59")],
        day=20,
    )
    run_available_now(
        hourly.follow(arrive(late_df), lambda: lookups(spark), checkpoint)
    )
    assert_rows(hourly.read(), [("NORTH", utc(2024, 1, 2, 3), 3, 2, 30.0)])


def test_late_failure_merges_two_episodes_after_replay(
    spark, tmp_path, arrive, checkpoint
):
    episodes = failures.LiveEpisodes(spark, str(tmp_path / "live"))

    def ingest_failures(*times):
        lines_df = upload(spark, [log_line(7, f"2024-01-{time}") for time in times])
        run_available_now(
            episodes.follow(arrive(lines_df), lambda: lookups(spark), checkpoint)
        )

    with stopped_before_commit_to("seen"):
        ingest_failures("01 23:20:00", "01 23:40:00", "02 00:40:00", "02 01:10:01")
    assert episodes.read().count() == 3
    ingest_failures("02 00:10:00", "01 23:30:00", "01 23:40:00")
    isolated_ts = utc(2024, 1, 2, 1, 10, 1)
    assert_rows(
        episodes.read(),
        [
            (1, utc(2024, 1, 1, 23, 20), utc(2024, 1, 2, 0, 40), 5),
            (1, isolated_ts, isolated_ts, 1),
        ],
    )


def test_compacting_latest_readings_keeps_one_row_per_sensor(
    spark, tmp_path, arrive, checkpoint
):
    latest = readings.LatestReadings(spark, str(tmp_path / "latest"), fold_every=1)
    for day in (1, 2):
        run_available_now(
            latest.follow(
                arrive(upload(spark, [log_line(7, temperature=float(day))], day=day)),
                checkpoint,
            )
        )
    assert_rows(
        latest.table.read().select("sensor_id", "temperature", "n_lines"), [(7, 2.0, 2)]
    )


class TestSmallBatchAvoidsShufflingFullHistory:
    N_OLD = 2000

    def check(self, spark, run_batch):
        run_batch(range(self.N_OLD))
        with counted_work(spark) as metrics:
            run_batch([7])
        assert 0 < metrics["shuffled"] < self.N_OLD / 10

    def test_latest_readings(self, spark, tmp_path, arrive, checkpoint):
        latest = readings.LatestReadings(spark, str(tmp_path / "latest"))
        self.check(
            spark,
            lambda ids: run_available_now(
                latest.follow(arrive(upload(spark, map(log_line, ids))), checkpoint)
            ),
        )

    def test_notices(self, spark, tmp_path, arrive, log, checkpoint):
        upload_rows = [
            (i, "main", f"{i}.log", utc(2024, 2, 1), b"sensor[7]")
            for i in range(self.N_OLD)
        ]
        uploads_df = make_df(spark, INBOX_FILES_SCHEMA, upload_rows)
        loader = notices.NoticeLoader(log, str(tmp_path / "records"))

        def process_notices(ids):
            notices_df = make_df(
                spark, NOTICES_SCHEMA, [upload_rows[i][:4] for i in ids]
            )
            run_available_now(
                loader.follow(
                    arrive(notices_df),
                    lambda: uploads_df,
                    lambda: lookups(spark),
                    checkpoint,
                )
            )

        self.check(spark, process_notices)

    def test_changing_lookups(self, spark, tmp_path, arrive, log, checkpoint):
        existing_ids = range(self.N_OLD)
        initial_lookups = lookups(
            spark,
            [(i, "C", "G") for i in existing_ids],
            list(zip(existing_ids, existing_ids)),
        )
        export_rows = [
            (i, "m.csv", utc(2024, 1, 1), f"equipment_id;sensor_id\n1;{i}")
            for i in existing_ids
        ]
        exports_df = make_df(spark, EXPORTS_SCHEMA, export_rows)
        parsed_table = Table(spark, str(tmp_path / "parsed"))

        def read_history():
            return LookupHistory(
                initial_lookups, LookupExports(exports_df, store=parsed_table)
            )

        def run_ingest(ids):
            lines_df = arrive(upload(spark, map(log_line, ids)))
            run_available_now(
                ingest.ingest_as_of_upload(lines_df, read_history, log, checkpoint)
            )

        self.check(spark, run_ingest)
