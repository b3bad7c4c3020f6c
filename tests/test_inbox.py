"""Tests for inbox ingestion, archiving and crash recovery. The corrupt uploads are synthetic."""

import gzip
import hashlib
import os
from datetime import date
from unittest import mock

import pytest

from faultline.plans import inbox as inbox_jobs
from faultline.plans.inbox import (
    archive_inbox,
    ingest_inbox,
    get_outcome_table,
    rebuild_from_archive,
)
from faultline.sources.day_table import DayTable
from faultline.sources.folder import Folder
from faultline.sources.inbox import Archive, list_uploads
from tests.comparison import assert_rows, collect_rows
from tests.helpers import (
    SimulatedCrash,
    read_files,
    log_line,
    lookup_files,
    lookups,
    write_file,
    stopped_before_commit_to,
    utc,
)


def make_reading_line(temperature):
    return log_line(7, temperature=float(temperature)).encode() + b"\r\n"


UPLOADS = {
    "plain.log": make_reading_line(1) + b"\xff not UTF-8",
    "site a/dump[1] 50%.log.gz": gzip.compress(make_reading_line(2)),
    "_retry.log": make_reading_line(3),
    ".spool/kühl+*.log": make_reading_line(4),
    "empty.log.gz": b"",
    "junk.log": b"nothing to see",
    "cut.log.gz": gzip.compress(make_reading_line(99) * 50)[:-4],
}


class Site:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.inbox = folder / "inbox"
        self.lookup_paths = lookup_files(folder)
        self.archive = Archive(spark, str(folder / "archive"))
        self.table = DayTable(spark, str(folder / "log"))

    def upload(self, name, content, hour=0):
        mtime = utc(2024, 2, 1, hour).timestamp()
        os.utime(write_file(self.inbox / name, content), (mtime, mtime))

    def ingest(self):
        ingest_inbox(
            self.spark,
            str(self.inbox),
            *self.lookup_paths,
            self.table.path,
            self.archive.uri,
        )

    def temperatures(self):
        return sorted(
            value for (value,) in collect_rows(self.table.read().select("temperature"))
        )


@pytest.fixture
def site(spark, tmp_path):
    site = Site(spark, tmp_path)
    for name, content in UPLOADS.items():
        site.upload(name, content)
    return site


def test_uploads_are_ingested_or_marked_failed_and_archived_unchanged(site):
    site.ingest()
    expected_status = {
        name: "failed" if name == "cut.log.gz" else "processed" for name in UPLOADS
    }
    assert site.temperatures() == [1, 2, 3, 4]
    assert read_files(site.inbox) == {}
    assert_rows(
        get_outcome_table(site.archive)
        .read()
        .select("file_name", "status", "run_date"),
        [(name, expected_status[name], date(2024, 2, 1)) for name in UPLOADS],
    )
    assert_rows(
        site.archive.inventory().select("archive_path", "sha256"),
        [
            (
                f"{expected_status[name]}/2024-02-01/{name}",
                hashlib.sha256(UPLOADS[name]).hexdigest(),
            )
            for name in UPLOADS
        ],
    )


def test_reused_file_name_is_new_upload_and_rebuild_can_restore_both_versions(
    spark, site
):
    site.ingest()
    site.upload("plain.log", make_reading_line(5), hour=1)
    site.ingest()
    site.ingest()
    assert site.temperatures() == [1, 2, 3, 4, 5]

    assert_rows(
        rebuild_from_archive(site.archive, lookups(spark), site.table),
        [(date(2024, 1, 2), 4, 1)],
    )
    assert site.temperatures() == [2, 3, 4, 5]
    rebuild_from_archive(
        site.archive, lookups(spark), site.table, include_replaced=True
    )
    assert site.temperatures() == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("table_name", ["claim", "log", "outcomes"])
def test_next_run_recovers_from_crash_before_any_commit(site, table_name):
    with stopped_before_commit_to(table_name):
        site.ingest()
    assert read_files(site.inbox) == ({} if table_name == "outcomes" else UPLOADS)
    site.upload("later.log", make_reading_line(5))
    site.ingest()
    assert site.temperatures() == [1, 2, 3, 4, 5]
    assert get_outcome_table(site.archive).read().count() == len(UPLOADS) + 1


def test_retry_after_crash_during_archiving_does_not_duplicate_rows(site):
    original_store = Archive.store

    def store_subset_then_crash(archive, outcomes):
        original_store(archive, outcomes.filter("file_name < 'k'"))
        raise SimulatedCrash

    with mock.patch.object(Archive, "store", store_subset_then_crash), pytest.raises(
        SimulatedCrash
    ):
        site.ingest()
    assert 0 < len(read_files(site.inbox)) < len(UPLOADS)
    site.ingest()
    assert site.temperatures() == [1, 2, 3, 4]
    assert read_files(site.inbox) == {}


def test_malformed_lookup_leaves_inbox_unchanged(site):
    write_file(site.folder / "sensors.csv", "no header")
    with pytest.raises(ValueError, match="does not name equipment_id"):
        site.ingest()
    assert read_files(site.inbox) == UPLOADS


@pytest.mark.parametrize("name", ["plain.log", "cut.log.gz"])
def test_file_overwritten_mid_run_is_deferred_without_blocking_others(site, name):
    def list_then_overwrite(*args):
        uploads_df = list_uploads(*args)
        site.upload(
            name,
            (
                gzip.compress(make_reading_line(5))
                if name.endswith(".gz")
                else make_reading_line(5)
            ),
            hour=1,
        )
        return uploads_df

    other_temperatures = [2, 3, 4] if name == "plain.log" else [1, 2, 3, 4]
    with mock.patch.object(inbox_jobs, "list_uploads", list_then_overwrite):
        site.ingest()
    assert (site.temperatures(), list(read_files(site.inbox))) == (
        other_temperatures,
        [name],
    )
    site.ingest()
    assert site.temperatures() == [*other_temperatures, 5]
    assert get_outcome_table(site.archive).read().count() == len(UPLOADS)


def test_upload_overwritten_before_archiving_is_reported(site, caplog):
    original_store = Archive.store

    def overwrite_then_store(archive, outcomes):
        site.upload("plain.log", make_reading_line(5), hour=1)
        return original_store(archive, outcomes)

    with mock.patch.object(Archive, "store", overwrite_then_store):
        site.ingest()
    assert "plain.log" in caplog.text
    site.ingest()
    assert site.temperatures() == [1, 2, 3, 4, 5]
    assert_rows(
        get_outcome_table(site.archive)
        .read()
        .filter("NOT archived")
        .select("file_name"),
        [("plain.log",)],
    )


def test_flat_inbox_listing_is_paginated(spark, tmp_path):
    names = [f"dump 12:{i:02}.log" for i in range(25)]
    for name in names:
        write_file(tmp_path / name, "")
    assert list(map(len, Folder(spark, str(tmp_path)).pages_of_names(10))) == [
        10,
        10,
        5,
    ]
    with mock.patch("faultline.sources.inbox._NAMES_PER_PAGE", 10):
        assert_rows(list_uploads(spark, str(tmp_path)).select("file_name"), zip(names))


def test_list_uploads_skips_in_progress_copies(spark, tmp_path):
    write_file(tmp_path / "a.log._COPYING_", make_reading_line(1))
    assert list_uploads(spark, str(tmp_path)).isEmpty()


def test_archive_never_overwrites_file_with_different_content(spark, tmp_path):
    for content in (b"first", b"second", b"second"):
        write_file(tmp_path / "inbox/1@0@same.log", content)
        archive_inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "archive"))
    assert sorted(read_files(tmp_path).values()) == [b"first", b"second"]


def test_rejects_archive_path_inside_inbox(spark, site):
    with pytest.raises(ValueError, match="inside the inbox"):
        archive_inbox(spark, str(site.inbox), str(site.inbox / "done"))


def test_rebuild_from_missing_archive_raises_instead_of_truncating_table(spark, site):
    with pytest.raises(FileNotFoundError, match="no archive"):
        rebuild_from_archive(
            Archive(spark, str(site.folder / "elsewhere")), lookups(spark), site.table
        )
