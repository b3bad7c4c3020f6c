"""Folders of uploaded files: the inbox and the archive.

Every file in these folders is an upload. Its name is its relative path, its upload time is its
modification time, and its id is a hash of both and its size. Overwriting a file therefore creates
a new upload. Files must appear atomically, as they do in an object store or through a rename.

A file can also be *stamped*: named ``<upload id>@<upload time in microseconds>@<percent-encoded name>``.
This lets a folder hold several uploads with the same name. The archive stamps every file, so it needs no
index and can be copied or loaded like any inbox.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day
from faultline.operators.expand import flat_map_rows
from faultline.operators.joins import with_group_aggregates
from faultline.operators.sizing import file_task_count, repartition_for_parallelism
from faultline.sources.folder import Folder, escape_glob
from faultline.sources.objects import list_files, move_if_unchanged
from faultline.sources.uploads import FAILED, PROCESSED, with_checksums
from faultline.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

_STAMPED_NAME_PATTERN = r"(?:^|/)(-?\d{1,19})@(-?\d{1,18})@([\w.%+/~-]*)\z"

# File systems limit name length, so longer encoded names are split across subfolders.
_NAME_PART_LENGTH = 200
_CONTINUATION = "/~"

# The suffix Hadoop adds to a file while it is being copied.
_IN_FLIGHT_SUFFIX = "._COPYING_"

_NAMES_PER_PAGE = 10_000


def stamped_name() -> Column:
    """Build the stamped file name for each upload row."""
    encoded = F.url_encode("file_name")
    for special, escaped in (("*", "%2A"), ("._", ".%5F")):
        encoded = F.replace(encoded, F.lit(special), F.lit(escaped))
    segmented_name = F.regexp_replace(
        encoded, f"(.{{{_NAME_PART_LENGTH}}})(?=.)", f"$1{_CONTINUATION}"
    )
    return F.concat_ws("@", "upload_id", F.unix_micros("uploaded_at"), segmented_name)


def with_upload_identity(
    files: DataFrame, folder_uri: str, modified_at: Column, n_bytes: Column
) -> DataFrame:
    """Add ``upload_id``, ``file_name`` and ``uploaded_at`` to rows whose ``path`` is a file under ``folder_uri``."""
    name = F.substr("path", F.lit(len(folder_uri.rstrip("/")) + 2))
    stamp_id, stamp_time, stamp_name = (
        F.regexp_extract(name, _STAMPED_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    stamped = {
        "upload_id": F.nullif(stamp_id, F.lit("")).try_cast("long"),
        "file_name": F.try_url_decode(F.replace(stamp_name, F.lit(_CONTINUATION))),
        "uploaded_at": F.timestamp_micros(stamp_time.try_cast("long")),
    }
    fallback = {
        "upload_id": F.shiftrightunsigned(F.xxhash64(name, modified_at, n_bytes), 1),
        "file_name": name,
        "uploaded_at": modified_at,
    }
    is_stamped = stamped["upload_id"].isNotNull() & stamped["file_name"].isNotNull()
    return files.withColumns(
        {
            key: F.when(is_stamped, stamped[key]).otherwise(fallback[key])
            for key in fallback
        }
    )


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the uploads in ``folder``.

    Top-level names are written to scratch space page by page, so no process holds a flat inbox's full listing.
    They are then distributed across tasks, which fetch file metadata and list subfolders.
    """
    root = Folder(spark, folder)
    listing_folder = Folder(spark, new_scratch_path(spark, "listing"))
    uri = root.uri
    listing_folder.create()
    for page_index, names in enumerate(root.pages_of_names(_NAMES_PER_PAGE)):
        listing_folder.publish(
            f"{page_index}.json",
            "\n".join(json.dumps({"path": f"{uri}/{name}"}) for name in names),
        )
    entries = repartition_for_parallelism(
        spark.read.json(escape_glob(listing_folder.uri), "path string"), "path"
    )
    schema = "path string, n_bytes bigint, modified_ns bigint"
    all_files = flat_map_rows(entries, lambda entry: list_files(entry["path"]), schema)
    files = all_files.filter(~F.col("path").endswith(_IN_FLIGHT_SUFFIX))
    modified_at = F.timestamp_micros(F.call_function("div", "modified_ns", F.lit(1000)))
    return materialize(with_upload_identity(files, uri, modified_at, F.col("n_bytes")))


class Archive:
    """Uploads stored byte for byte under ``<folder>/<status>/<run date>/``.

    The archive must use the same storage type as the inbox, because uploads are moved into it. An upload
    therefore leaves the inbox exactly when it is archived, and is never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self.uri = self._folder.uri

    def exists(self) -> bool:
        return self._folder.exists()

    def side(self, status: str) -> str:
        """Return the folder URI for uploads with the given status."""
        return f"{self.uri}/{status}"

    def prepare_for(self, inbox: str) -> None:
        """Create the archive, after validating that it shares the inbox's file system and is not inside the inbox."""
        inbox_uri = Folder(self.spark, inbox).uri
        if inbox_uri.partition(":")[0] != self.uri.partition(":")[0]:
            raise ValueError(
                f"The inbox {inbox_uri} and the archive {self.uri} are on different file systems"
            )
        if f"{self.uri}/".startswith(f"{inbox_uri.rstrip('/')}/"):
            raise ValueError(f"The archive {self.uri} lies inside the inbox")
        self._folder.create()

    def store(self, outcomes: DataFrame) -> DataFrame:
        """Move the listed uploads into the archive by status, and return them with an ``archived`` flag.

        The flag is false if the file was overwritten or removed before the move.
        """

        def move_upload(upload: dict) -> Iterator[dict]:
            yield {
                "archived": move_if_unchanged(upload, upload["folder"], upload["name"])
            }

        targets = {
            "folder": F.concat_ws("/", F.lit(self.uri), "status", "run_date"),
            "name": stamped_name(),
        }
        moves = outcomes.withColumns(targets).repartition(
            file_task_count(outcomes), "path"
        )
        results = materialize(
            flat_map_rows(moves, move_upload, "archived boolean", outcomes.columns)
        )
        n_skipped, example_path = (
            results.filter(~F.col("archived")).agg(F.count("*"), F.min("path")).first()
        )
        if n_skipped:
            logger.warning(
                "%d uploads changed before they could be archived, such as %s",
                n_skipped,
                example_path,
            )
        return results

    def uploads(self, status: str) -> DataFrame:
        """List archived uploads with the given status, adding ``archive_path`` (status, run date and name).

        ``n_versions`` counts the uploads that share an archive path, and ``is_current`` flags the latest one.
        """
        uploads = list_uploads(self.spark, self.side(status)).withColumns(
            {"status": F.lit(status), "run_date": utc_day("uploaded_at")}
        )
        version = F.struct("uploaded_at", "upload_id", "path")
        versions = with_group_aggregates(
            uploads.withColumn(
                "archive_path", F.concat_ws("/", "status", "run_date", "file_name")
            ),
            ["archive_path"],
            n_versions=F.count("*"),
            latest=F.max(version),
        )
        return versions.withColumn("is_current", version == F.col("latest")).drop(
            "latest"
        )

    def inventory(self) -> DataFrame:
        """Return the current upload per archive path, with its size and checksum computed from the stored bytes."""
        current = materialize(
            self.uploads(PROCESSED)
            .unionByName(self.uploads(FAILED))
            .filter("is_current")
        )
        n_replaced = (F.col("n_versions") - 1).alias("n_replaced")
        return with_checksums(current).select(
            "archive_path",
            "status",
            "run_date",
            "upload_id",
            n_replaced,
            "n_bytes",
            "sha256",
        )
