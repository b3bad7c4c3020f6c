"""Tests that maintenance jobs preserve unaffected partitions, recover from interruptions and are idempotent."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from faultline import limits
from faultline.plans import lookups as lookup_jobs
from faultline.plans import maintenance
from faultline.plans.quarantine import Quarantine
from faultline.schemas import (
    EQUIPMENT_SCHEMA,
    LINE_KEY,
    MACHINE_COLUMNS,
    UPLOAD_KEY,
    UPLOAD_SCHEMA,
)
from faultline.sources.dataset import Dataset
from faultline.sources.day_table import DayTable
from faultline.sources.exports import LookupExports
from faultline.sources.table import Table
from faultline.specs import load_sql_spec
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.helpers import (
    MACHINES,
    counted_work,
    make_df,
    log_line,
    make_equipment_log,
    lookups,
    settings,
    stopped_before_commit_to,
    upload,
    utc,
)

FIRST = utc(2024, 1, 1)
SECOND = utc(2024, 1, 2, 3, 4, 5)
STORED_ROWS = [
    (2, 9, FIRST, 1.0, 1.0),
    (1, 7, SECOND, 0.0, None),
    (1, 7, SECOND, 0.0, None),
    (1, 7, None, math.nan, 1.0),
]


@pytest.fixture
def log(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "log"))
    table.append(make_equipment_log(spark, STORED_ROWS))
    return table


def list_first_day_files(table):
    return table.read(["2024-01-01"]).inputFiles()


def test_insert_missing_inserts_each_new_row_once(spark, log):
    new_rows = [(1, 8, SECOND, 5.0, None), (1, 8, None, 5.0, None)]
    incoming_df = make_equipment_log(
        spark, [*new_rows, *new_rows, (1, 7, SECOND, -0.0, None), STORED_ROWS[-1]]
    )
    files_before = list_first_day_files(log)
    with stopped_before_commit_to("log"):
        maintenance.insert_missing(log, incoming_df)
    for _ in range(2):
        maintenance.insert_missing(log, incoming_df)
    assert_rows(
        log.read().drop("event_date"),
        collect_rows(make_equipment_log(spark, STORED_ROWS + new_rows)),
    )
    assert list_first_day_files(log) == files_before


@pytest.mark.parametrize("time", [SECOND, None], ids=["one day", "no time"])
def test_insert_missing_writes_large_partition_in_small_tasks_without_rescanning_new_rows(
    spark, log, time
):
    new_rows = [(1, 8, time, float(n), None) for n in range(3000)] + [
        (None, None, time, None, None)
    ]
    incoming_df = make_equipment_log(
        spark, [*new_rows, *[new_rows[0]] * 1000, *STORED_ROWS]
    )
    with settings(spark, {limits.WRITE_BYTES.key: "50000"}), counted_work(
        spark
    ) as metrics:
        maintenance.insert_missing(log, incoming_df, marks={"inserted": F.lit(True)})
    assert metrics["read"] < 3.1 * 4000
    assert_rows(
        log.read().drop("event_date", "inserted"),
        collect_rows(make_equipment_log(spark, STORED_ROWS + new_rows)),
    )
    rows_per_file = [
        n
        for _, n in collect_rows(
            log.read().filter("inserted").groupBy(F.input_file_name()).count()
        )
    ]
    assert sum(rows_per_file) == len(new_rows) and max(rows_per_file) <= 600


def test_upsert_keeps_latest_upload_regardless_of_processing_order(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "current"))
    undated_table = Table(spark, str(tmp_path / "undated"))
    maintenance.initialize_current_readings(
        table, make_equipment_log(spark, [*STORED_ROWS, (2, 9, FIRST, None, 9.0)])
    )
    files_before = list_first_day_files(table)
    earlier = upload(
        spark,
        [log_line(7, temperature=1.0), log_line(8, temperature=1.0), "sensor[7]"],
        day=1,
    )
    later = upload(
        spark,
        [log_line(7, temperature=2.0), log_line(7, temperature=None), log_line(8)],
        day=2,
    )
    for lines in (later, earlier, earlier):
        maintenance.upsert_readings(
            table, lookups(spark).equipment_log(lines, keep=LINE_KEY), undated_table
        )
    assert_rows(
        table.read().select("sensor_id", "temperature", "origin"),
        [(7, None, "updated"), (8, 20.5, "inserted"), (9, 1.0, "history")],
    )
    assert_rows(undated_table.read().select("sensor_id", "line_no"), [(7, 3)])
    assert list_first_day_files(table) == files_before


def test_restate_rewrites_only_changed_partitions_and_is_reversible(spark, log):
    def restate_group_name(group_name):
        maintenance.restate_machine_attributes(
            log,
            make_df(
                spark,
                EQUIPMENT_SCHEMA,
                [(1, "CODE", group_name), (2, "A", "X"), (2, "A", "Y")],
            ),
        )
        return log.read().select(
            "equipment_id", "group_name", maintenance.is_restated()
        )

    files_before = list_first_day_files(log)
    assert_rows(restate_group_name(None), [(2, "GROUP", False), *[(1, None, True)] * 3])
    manifest_before_rerun = log.manifest()
    assert_rows(restate_group_name(None), [(2, "GROUP", False), *[(1, None, True)] * 3])
    assert log.manifest() == manifest_before_rerun
    assert_rows(
        restate_group_name("GROUP"), [(2, "GROUP", False), *[(1, "GROUP", False)] * 3]
    )
    assert list_first_day_files(log) == files_before


def test_compaction_deduplicates_and_writes_one_file_per_partition(spark, log):
    log.append(make_equipment_log(spark, STORED_ROWS[1:]))
    with stopped_before_commit_to("log"):
        maintenance.compact(log)
    days = [date(2024, 1, 1), date(2024, 1, 2), None]
    assert_rows(
        maintenance.compact(log),
        [(day, n, 1, n - 1, 1) for day, n in zip(days, [1, 4, 2])],
    )
    assert_rows(maintenance.compact(log, ["2024-01-02"]), [(days[1], 1, 1, 0, 1)])


def test_summary_refresh_counts_each_failure_once_across_loads(spark, log, tmp_path):
    summary = Table(spark, str(tmp_path / "summary"), partition_by="event_date")
    maintenance.build_daily_summary(log, summary)
    files_before = list_first_day_files(summary)
    late_arriving_df = make_equipment_log(spark, [(1, 8, SECOND, math.inf, 2.0)])
    log.append(late_arriving_df)
    for _ in range(2):
        maintenance.refresh_daily_summary(log, summary, late_arriving_df)
    assert_rows(
        summary.read(),
        [
            (2, date(2024, 1, 1), 1, 1, 1, 1.0, 1.0, False),
            (1, date(2024, 1, 2), 3, 1, 2, 0.0, 2.0, True),
        ],
    )
    assert list_first_day_files(summary) == files_before


def test_backfill_loads_resolved_lines_once_and_keeps_others_quarantined(
    spark, log, tmp_path
):
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    quarantine.admit(
        upload(spark, [log_line(7), log_line(50), log_line(50), log_line(60), " "]),
        lookups(spark),
    )
    updated_lookups = lookups(spark, MACHINES, [(2, 7), (2, 50), (99, 60)])
    with stopped_before_commit_to("quarantine"):
        quarantine.backfill(updated_lookups, log)
    for _ in range(2):
        quarantine.backfill(updated_lookups, log)
    assert_rows(log.read().select("line_no", "equipment_id").dropna(), [(2, 2), (3, 2)])
    assert_rows(
        quarantine.table.read().select("line_no", "reason"),
        [(4, "unknown_equipment"), (5, "blank")],
    )


@pytest.mark.parametrize(
    ("merge", "lookup", "columns"),
    [
        (
            lookup_jobs.merge_sensor_map,
            "sensor_map",
            ["equipment_id", "sensor_id", "file_id"],
        ),
        (
            lookup_jobs.merge_equipment,
            "equipment",
            [*MACHINE_COLUMNS, "file_id", "action"],
        ),
    ],
)
def test_export_merge_is_order_independent_and_idempotent(
    spark, odd_fleet, tmp_path, merge, lookup, columns
):
    dataset = Dataset(spark, odd_fleet)
    table = Table(spark, str(tmp_path / "lookup"))
    rejected_table = Table(spark, str(tmp_path / "rejected"))
    table.append(getattr(dataset, lookup))
    later, earlier = (
        LookupExports(dataset.exports.filter(predicate))
        for predicate in ("file_id % 3 != 0", "file_id % 3 != 1")
    )
    with stopped_before_commit_to("lookup"):
        merge(table, later, rejected_table)
    assert_rows(table.read(), collect_rows(getattr(dataset, lookup)))
    for exports in (later, earlier):
        merge(table, exports, rejected_table)
    assert_matches_sql(
        table.read().select(*columns), odd_fleet, load_sql_spec(merge.__name__)
    )
    invalid_sql = (
        f"SELECT file_id FROM ({load_sql_spec('export_verdicts')}) WHERE NOT valid"
    )
    assert_matches_sql(
        rejected_table.read().filter(F.isnotnull("content")).select("file_id"),
        odd_fleet,
        invalid_sql,
    )


def test_retract_removes_target_upload_and_keeps_identical_rows_from_other_uploads(
    spark, log
):
    lines = [log_line(7, temperature=0.0, vibration=None), "sensor[7]"]
    for day in (1, 2):
        log.append(
            lookups(spark).equipment_log(upload(spark, lines, day=day), keep=UPLOAD_KEY)
        )
    bad_upload = upload(spark, lines, day=2)
    files_before = list_first_day_files(log)
    with stopped_before_commit_to("log"):
        maintenance.retract_uploads(log, bad_upload)
    assert_rows(
        maintenance.retract_uploads(log, bad_upload),
        [
            (date(2024, 1, 1), 1, 0, 1, 0),
            (date(2024, 1, 2), 4, 1, 3, 1),
            (None, 3, 1, 2, 1),
        ],
    )
    assert list_first_day_files(log) == files_before and log.read().count() == 6
    assert (
        maintenance.retract_uploads(log, bad_upload).filter("n_removed > 0").isEmpty()
    )


def test_retract_scans_large_partition_at_most_three_times_in_small_tasks(spark, log):
    bad_upload = upload(spark, [log_line(7)], day=2)
    log.append(
        lookups(spark).equipment_log(
            upload(spark, [log_line(7)] * 3000).union(bad_upload), keep=UPLOAD_KEY
        )
    )
    with settings(spark, {limits.WRITE_BYTES.key: "50000"}), counted_work(
        spark
    ) as metrics:
        report = maintenance.retract_uploads(log, bad_upload)
        assert_rows(
            report.filter("n_uploads > 0"), [(date(2024, 1, 2), 3003, 1, 3002, 1)]
        )
    assert metrics["read"] < 3.1 * 3000  # One scan each to count, rewrite and recount.
    assert metrics["task_rows"] <= 600


@pytest.mark.parametrize(
    "broadcast_bytes",
    [limits.BROADCAST_BYTES.default, -1],
    ids=["broadcast", "shuffled"],
)
def test_retract_can_empty_partitions_and_keeps_rows_with_nulls_in_upload_key(
    spark, tmp_path, broadcast_bytes
):
    bad_upload = ("a.log", FIRST)
    unnamed = (None, FIRST)
    undated = ("a.log", None)
    other = ("a.log", SECOND)
    rows = [
        (*bad_upload, FIRST),
        (*bad_upload, None),
        (*unnamed, None),
        (*undated, None),
        (*other, SECOND),
    ] * 2
    table = DayTable(spark, str(tmp_path))
    table.append(make_df(spark, f"{UPLOAD_SCHEMA}, event_timestamp timestamp", rows))
    with settings(
        spark,
        {
            limits.WRITE_BYTES.key: "100",
            limits.BROADCAST_BYTES.key: str(broadcast_bytes),
        },
    ):
        report = maintenance.retract_uploads(
            table,
            make_df(spark, UPLOAD_SCHEMA, [bad_upload, bad_upload, unnamed, undated]),
        )
    assert_rows(
        report,
        [
            (date(2024, 1, 1), 2, 2, 0, 1),
            (date(2024, 1, 2), 2, 0, 2, 0),
            (None, 6, 2, 4, 1),
        ],
    )
    assert_rows(
        table.read().drop("event_date"), [row for row in rows if row[:2] != bad_upload]
    )
