"""Python reference implementations of the jobs that SQL cannot express. They share no code with the library."""

from __future__ import annotations

import gzip
import re
import zlib
from collections import namedtuple
from pathlib import Path

from faultline.specs import load_sql_spec
from tests.comparison import make_arrow_table, collect_rows, run_sql

Upload = namedtuple("Upload", "upload_id bucket_name file_name uploaded_at content")


def read_uploads(data_dir: str | Path) -> list[Upload]:
    return [Upload(*row) for row in collect_rows(run_sql(data_dir, "FROM inbox_files"))]


def decompress_upload(upload: Upload) -> bytes | None:
    """Return the decompressed content, or None if the upload is corrupt."""
    try:
        return (
            gzip.decompress(upload.content)
            if upload.file_name.endswith(".gz")
            else upload.content
        )
    except (OSError, EOFError, zlib.error):
        return None


def get_upload_status(upload: Upload) -> str:
    return "failed" if decompress_upload(upload) is None else "processed"


def split_lines(content: bytes, keep_unfinished: bool = True) -> list[str]:
    *lines, remainder = re.split(
        "\r\n|\r|\n",
        content.decode(errors="replace").removeprefix("\N{BYTE ORDER MARK}"),
    )
    return [*lines, remainder] if remainder and keep_unfinished else lines


def read_numbered_lines(uploads: list[Upload]) -> list[tuple]:
    return [
        (upload.upload_id, line_no, line)
        for upload in uploads
        for line_no, line in enumerate(split_lines(decompress_upload(upload) or b""), 1)
    ]


def decompress_readable_prefix(compressed: bytes) -> bytes:
    """Decompress gzip data one byte at a time and return the output produced before the first error."""
    decompressor, chunks = zlib.decompressobj(31), []
    try:
        for offset in range(len(compressed)):
            chunks.append(decompressor.decompress(compressed[offset : offset + 1]))
            decompressor = zlib.decompressobj(31) if decompressor.eof else decompressor
    except zlib.error:
        pass
    return b"".join(chunks)


def salvage_lines(uploads: list[Upload]) -> list[tuple]:
    salvaged = []
    for upload in uploads:
        if get_upload_status(upload) == "failed":
            error_type, content = "not_gzip", upload.content
            if content.startswith(b"\x1f\x8b"):
                error_type, content = "broken_gzip", decompress_readable_prefix(content)
            lines = split_lines(content, keep_unfinished=False)
            salvaged += [
                (upload.upload_id, line_no, error_type, line)
                for line_no, line in enumerate(lines, 1)
            ]
    return salvaged


def run_sql_on_lines(
    data_dir: str | Path, query: str, lines: list[tuple]
) -> list[tuple]:
    """Run ``query`` with ``lines`` as the ``log_lines`` table. The ``file_name`` column holds the upload ID."""
    rows = [(upload_id, None, line_no, line) for upload_id, line_no, *_, line in lines]
    log_lines = make_arrow_table(
        "file_name bigint, uploaded_at timestamp, line_no bigint, line string", rows
    )
    return collect_rows(run_sql(data_dir, query, log_lines=log_lines))


def equipment_log(data_dir: str | Path, uploads: list[Upload]) -> list[tuple]:
    """Return the expected rows for ``uploads``: upload ID, equipment log columns and event date."""
    query = f"SELECT * EXCLUDE (uploaded_at, line_no), event_timestamp::DATE FROM ({load_sql_spec('enrich_readings')})"
    return run_sql_on_lines(data_dir, query, read_numbered_lines(uploads))
