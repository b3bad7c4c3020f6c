"""Batch and streaming readers for log files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schemas import UPLOAD_KEY
from faultline.sources.folder import Folder, escape_glob
from faultline.sources.inbox import with_upload_identity
from faultline.sources.uploads import numbered_lines

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, a file stream ignores files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def read_log_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the given files, folders or glob patterns into a ``line`` column, one row per line.

    Spark skips names that start with '_' or '.'. A warning is logged for each such entry in a given folder.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for hidden_path in (
        entry for path in paths for entry in Folder(spark, path).hidden_entries()
    ):
        logger.warning(
            "%s is not read, because its name is hidden; an inbox job would load it",
            hidden_path,
        )
    return spark.read.text(paths, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def watch_log_files(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream numbered lines from the plain and gzip files that arrive in ``folder``.

    Intended for folders with unique file names, such as an archive's ``processed`` folder, because
    Spark processes each path only once and skips hidden files. To load an inbox, use ``watch_inbox``.

    Only paths pass through Spark's file source, so files can be of any size. Corrupt files yield no lines.
    """
    files = _watch(spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, max_files)
    uploads = with_upload_identity(
        files, Folder(spark, folder).uri, F.col("modificationTime"), F.col("length")
    )
    return numbered_lines(
        uploads.select(*UPLOAD_KEY, "path"), keep=UPLOAD_KEY, deal_out=True
    )


def watch_parquet(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the rows (lines, uploads or notifications) that a collector writes to ``folder`` as Parquet."""
    return _watch(spark, folder, "parquet", schema, max_files)


def _watch(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    max_files: int | None,
) -> DataFrame:
    """Open a file stream, creating the folder if needed so the stream can start before any file arrives."""
    Folder(spark, folder).create()
    batch_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **batch_limit
    )
    return reader.load(escape_glob(folder), file_format, schema)
