"""Jobs driven by file arrival notices, which may be duplicated, late, unmatched or missing."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.clock import period_index, shift_timestamp
from faultline.functions.fields import SENSOR
from faultline.operators.as_of import join_as_of
from faultline.operators.enrich import Lookups
from faultline.operators.joins import join_lookup, skew_join
from faultline.operators.merge import count_by_key_per_table
from faultline.operators.parse import parse_lines
from faultline.schemas import EQUIPMENT_LOG_SCHEMA, NOTICES_SCHEMA
from faultline.sources.day_table import DayTable
from faultline.sources.manifests import LoadId
from faultline.sources.table import Table
from faultline.sources.uploads import OUTCOME, OUTCOME_SCHEMA, unpack_once
from faultline.streaming.batches import for_each_load
from faultline.workspace import materialize

NOTICE_DEADLINE = timedelta(minutes=10)

_FILE = ("bucket_name", "file_name")
_UPLOAD = ("upload_id", *_FILE, "uploaded_at")
_NOTICE = (*_FILE, "received_at")


class NoticeLoader:
    """Loads each upload referenced by a notice exactly once.

    Maintains two tables under ``records``: ``notices`` holds each notice with its upload ID (null if
    unmatched), and ``outcomes`` holds the result of each processed upload.
    """

    def __init__(self, log: DayTable, records: str):
        self.log = log
        self.log.ensure_columns(f"upload_id bigint, {EQUIPMENT_LOG_SCHEMA}")
        self.notices = Table(log.spark, f"{records}/notices")
        self.notices.ensure_columns(f"{NOTICES_SCHEMA}, upload_id bigint")
        self.outcomes = Table(log.spark, f"{records}/outcomes")
        self.outcomes.ensure_columns(OUTCOME_SCHEMA)

    def follow(
        self,
        notices: DataFrame,
        read_uploads: Callable[[], DataFrame],
        read_lookups: Callable[[], Lookups],
        checkpoint: str,
    ) -> DataStreamWriter:
        """For each notice, load the latest upload of its file as of ``received_at``.

        Stored uploads and outcomes are filtered by the batch's file names and IDs, so only relevant rows are shuffled.
        """

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            uploads = read_uploads()
            file_keys = materialize(batch_df.select(*_FILE).distinct())
            candidates = materialize(
                join_lookup(uploads.select(*_UPLOAD), file_keys, _FILE, "left_semi")
            )
            resolved_notices = materialize(
                join_as_of(
                    batch_df,
                    candidates,
                    _FILE,
                    "received_at",
                    "uploaded_at",
                    "upload_id",
                )
            )
            self.notices.append(resolved_notices, load_id)
            outcomes, lines = unpack_once(self._due(uploads, resolved_notices))
            lookups = read_lookups().narrowed_to(parse_lines(lines, [SENSOR]))
            self.log.append(lookups.equipment_log(lines, keep=["upload_id"]), load_id)
            # Commit outcomes last: until they are stored, a replayed batch finds the same pending uploads.
            self.outcomes.append(outcomes.select(*OUTCOME), load_id)

        return for_each_load(notices, checkpoint, process_batch)

    def stray_notices(self) -> DataFrame:
        """Return the notices that match no upload."""
        return self.notices.read().filter(F.isnull("upload_id")).drop("upload_id")

    def runs(self) -> DataFrame:
        """Return each processed upload with its distinct notice count, status and stored row count."""
        notices = (
            self.notices.read().select("upload_id", "notice_id").dropna().distinct()
        )
        counts = count_by_key_per_table(
            ["upload_id"], n_notices=notices, n_rows=self.log.read()
        )
        runs = self.outcomes.read().join(counts, "upload_id")
        return runs.select("upload_id", "file_name", "n_notices", "status", "n_rows")

    def _due(self, uploads: DataFrame, resolved_notices: DataFrame) -> DataFrame:
        upload_ids = resolved_notices.select("upload_id").dropna()
        processed_ids = join_lookup(
            self.outcomes.read().select("upload_id"),
            upload_ids,
            ["upload_id"],
            "left_semi",
        )
        upload_ids = materialize(upload_ids.subtract(processed_ids))
        # The ID range predicate is pushed down to the scan, which skips the content of most older uploads.
        min_id, max_id = upload_ids.agg(F.min("upload_id"), F.max("upload_id")).first()
        uploads_in_range = uploads.filter(F.col("upload_id").between(min_id, max_id))
        return join_lookup(uploads_in_range, upload_ids, ["upload_id"], "left_semi")


class UnnoticedUploads:
    """A report of the uploads for which no notice was received within ``deadline``.

    An upload is added on arrival and removed when its notice arrives. A watermarked stream-stream join
    would drop rows when one stream runs far ahead and leave the most recent uploads unresolved.
    """

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = NOTICE_DEADLINE
    ):
        self.report = DayTable(spark, f"{folder}/report", "uploaded_at")
        self.report.ensure_columns(
            "upload_id bigint, bucket_name string, file_name string, uploaded_at timestamp"
        )
        self.notices = DayTable(spark, f"{folder}/notices", "received_at")
        self.deadline = deadline

    def read(self) -> DataFrame:
        return self.report.read().select(*_UPLOAD)

    def follow(
        self, uploads: DataFrame, notices: DataFrame, checkpoint: str
    ) -> DataStreamWriter:
        events = uploads.select(*_UPLOAD).unionByName(
            notices.select(*_NOTICE).dropna(), allowMissingColumns=True
        )
        return for_each_load(events, checkpoint, self._update)

    def _update(self, events: DataFrame, load_id: LoadId) -> None:
        events = materialize(
            events.withColumn("time", F.coalesce("uploaded_at", "received_at"))
        )
        new_uploads = events.dropna(subset="uploaded_at").select(*_UPLOAD)
        days = self.report.days_near(events, "time", self.deadline)

        def find_unmatched_uploads(existing: DataFrame) -> DataFrame:
            return find_uploads_without_notice(
                existing.select(*_UPLOAD).union(new_uploads),
                self.notices.read(days),
                self.deadline,
            )

        self.notices.append(events.select(*_NOTICE).dropna(), load_id)
        self.report.rewrite(find_unmatched_uploads, days, load_id)


def find_uploads_without_notice(
    uploads: DataFrame, notices: DataFrame, deadline: timedelta = NOTICE_DEADLINE
) -> DataFrame:
    """Return uploads with no notice for their file between ``uploaded_at`` and ``uploaded_at + deadline``, inclusive.

    Timestamps are grouped into bins of width ``deadline``. Only the last notice in an upload's bin and the
    first in the next bin need checking, which avoids a many-to-many join on frequently reused file names.
    """
    notice_bin = period_index("received_at", deadline)
    notice_bounds = (
        notices.withColumn("cell", F.explode(F.array(notice_bin, notice_bin - 1)))
        .groupBy(*_FILE, "cell")
        .agg(
            F.max(F.when(F.col("cell") == notice_bin, F.col("received_at"))).alias(
                "last_in_cell"
            ),
            F.min(F.when(F.col("cell") < notice_bin, F.col("received_at"))).alias(
                "first_in_next"
            ),
        )
    )
    has_notice = (F.col("last_in_cell") >= F.col("uploaded_at")) | (
        F.col("first_in_next") <= shift_timestamp("uploaded_at", deadline)
    )
    binned_uploads = uploads.withColumn("cell", period_index("uploaded_at", deadline))
    return (
        skew_join(binned_uploads, notice_bounds, [*_FILE, "cell"], "left")
        .filter(~has_notice.eqNullSafe(True))
        .select(*uploads.columns)
    )
