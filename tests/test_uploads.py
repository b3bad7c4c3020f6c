"""Tests for reading plain-text and gzip uploads. The corrupt files are synthetic."""

import gzip
import random

import pytest
from hypothesis import strategies as st

from faultline.plans.inbox import record_outcomes
from faultline.plans.queries import file_outcomes
from faultline.sources import queries
from faultline.sources.dataset import Dataset
from faultline.sources.table import Table
from tests import brute_force
from tests.comparison import assert_rows, collect_rows
from tests.helpers import settings

EDGE_CASE_BYTES = [
    b"a",
    b"\r",
    b"\n",
    b"\x0b",
    b"\xef\xbb\xbf",
    b"\xff",
    b"\xe2\x82",
    "\N{LINE SEPARATOR}".encode(),
]
contents = st.lists(st.sampled_from(EDGE_CASE_BYTES), max_size=30).map(b"".join)
chunk_sizes = st.integers(1, 40)


def split_into_chunks(content, chunk_size):
    return [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]


def test_file_outcomes_returns_one_row_per_upload(spark, fleet):
    expected = []
    for upload in brute_force.read_uploads(fleet):
        text = brute_force.decompress_upload(upload)
        sizes = len(upload.content), None if text is None else len(text.splitlines())
        outcome = brute_force.get_upload_status(upload), upload.uploaded_at.date()
        expected.append((upload.upload_id, upload.file_name, *outcome, *sizes))
    assert_rows(file_outcomes(spark, fleet), expected)


def test_record_outcomes_is_idempotent(spark, odd_fleet, tmp_path):
    uploads_df = Dataset(spark, odd_fleet).uploads
    outcomes_table = Table(spark, str(tmp_path), partition_by="status")
    record_outcomes(uploads_df.filter("upload_id < 10"), outcomes_table)
    record_outcomes(uploads_df, outcomes_table)
    assert_rows(
        outcomes_table.read().select("upload_id"),
        collect_rows(uploads_df.select("upload_id")),
    )
