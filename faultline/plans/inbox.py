"""Inbox ingestion: validate, load and archive each upload, and record its outcome."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day
from faultline.functions.fields import STANDARD_FIELDS, Field
from faultline.operators.enrich import Lookups
from faultline.operators.joins import join_lookup
from faultline.operators.merge import count_by_key_per_table
from faultline.operators.parse import parse_lines
from faultline.plans.quarantine import Quarantine
from faultline.schemas import ARRIVAL_KEY
from faultline.sources.day_table import DayTable
from faultline.sources.inbox import Archive, list_uploads
from faultline.sources.lookups import read_lookups
from faultline.sources.manifests import LoadId
from faultline.sources.table import Table
from faultline.sources.uploads import (
    OUTCOME,
    PROCESSED,
    processed_lines,
    unpack_once,
    with_outcomes,
)
from faultline.workspace import materialize, temporary_scratch


def get_outcome_table(archive: Archive) -> Table:
    """Return this archive's outcome table, which records each upload's outcome and whether it was ``archived``."""
    return Table(archive.spark, f"{archive.uri}/outcomes", partition_by="status")


class InboxLoader:
    """Loads the readable uploads in ``inbox`` and moves all uploads to ``archive``, grouped by outcome.

    Each batch first persists a claim listing its uploads. Appending their rows is the commit point. A batch that
    fails before the commit has no effect, and the next one writes a new claim. A batch that fails after it is
    completed from its claim by the next one, so no upload is loaded twice. A file that is overwritten while being
    read is deferred to the next batch. Only one loader may use an inbox or archive at a time.
    """

    def __init__(
        self,
        inbox: str,
        read_lookups: Callable[[], Lookups],
        table: DayTable,
        archive: Archive,
        fields: Sequence[Field] = STANDARD_FIELDS,
        quarantine: Quarantine | None = None,
    ):
        self._inbox = inbox
        self._read_lookups = read_lookups
        self._fields = fields
        self._table = table
        self._archive = archive
        self._quarantine = quarantine
        self._outcomes = get_outcome_table(archive)
        self._claim = Table(table.spark, f"{archive.uri}/claim")
        self._claimed_drops = Table(table.spark, f"{archive.uri}/claimed_drops")

    def drain(self, max_files: int | None = None) -> None:
        """Load pending uploads, oldest first, in batches of at most ``max_files``."""
        last_load = next(
            map(LoadId._make, self._claim.manifest().loads.items()),
            LoadId(f"inbox-{uuid.uuid4()}", 0),
        )
        if self._table.manifest().has(last_load) and not self._outcomes.manifest().has(
            last_load
        ):
            self._complete(last_load)
        pending_df = list_uploads(self._table.spark, self._inbox)
        if pending_df.isEmpty() and self._table.exists() and self._outcomes.exists():
            return
        for batch_number, batch_df in enumerate(
            _iter_batches(pending_df, max_files), last_load.number + 1
        ):
            with temporary_scratch(self._table.spark):
                self._load(batch_df, LoadId(last_load.source, batch_number))

    def _load(self, uploads_df: DataFrame, load: LoadId) -> None:
        lookups = self._read_lookups()
        self._archive.prepare_for(self._inbox)
        outcomes_df, lines_df = unpack_once(uploads_df)
        lookups = lookups.narrowed_to(parse_lines(lines_df, self._fields))
        self._claim.replace(outcomes_df, load=load)
        if self._quarantine:
            self._claimed_drops.replace(
                self._quarantine.dropped_lines(lines_df, lookups), load=load
            )
        self._table.append(
            lookups.equipment_log(lines_df, self._fields, keep=ARRIVAL_KEY), load
        )
        self._complete(load)

    def _complete(self, load: LoadId) -> None:
        if self._quarantine and self._claimed_drops.manifest().has(load):
            self._quarantine.table.append(self._claimed_drops.read(), load)
        self._outcomes.append(
            self._archive.store(self._claim.read()).select(*OUTCOME, "archived"), load
        )
        self._claim.expire_own_folders()
        self._claimed_drops.expire_own_folders()


def _iter_batches(pending_df: DataFrame, max_files: int | None) -> Iterator[DataFrame]:
    """Yield batches of pending uploads, oldest first. At least one batch is always yielded."""
    sort_key = F.struct(F.unix_micros("uploaded_at").alias("time"), "path")
    remaining_df = pending_df
    for _ in range((pending_df.count() - 1) // max_files if max_files else 0):
        batch_df = materialize(remaining_df.orderBy(sort_key).limit(max_files))
        yield batch_df
        last_time, last_path = batch_df.agg(F.max(sort_key)).first()[0]
        remaining_df = pending_df.filter(
            sort_key
            > F.struct(
                F.lit(last_time).cast("long").alias("time"),
                F.lit(last_path).alias("path"),
            )
        )
    yield remaining_df


def ingest_inbox(
    spark: SparkSession,
    inbox: str,
    sensor_map: str,
    equipment: str,
    output: str,
    archive: str,
    *,
    fields: Sequence[Field] = STANDARD_FIELDS,
    further_attributes: bool = True,
) -> DayTable:
    """Read the lookups from files and run an ``InboxLoader`` once, writing to the table at ``output``."""
    table = DayTable(spark, output)
    lookups = read_lookups(spark, sensor_map, equipment, further_attributes)
    InboxLoader(inbox, lambda: lookups, table, Archive(spark, archive), fields).drain()
    return table


def build_arrival_report(archive: Archive, table: DayTable) -> DataFrame:
    """Return each recorded upload with its row count in ``table`` and its first and last event timestamps."""
    rows_by_upload = table.read().groupBy("upload_id")
    upload_stats_df = rows_by_upload.agg(
        F.count("*").alias("n_rows"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    outcomes_df = (
        get_outcome_table(archive)
        .read()
        .select("upload_id", "file_name", "status", "run_date", "n_lines")
    )
    return outcomes_df.join(upload_stats_df, "upload_id", "left").fillna({"n_rows": 0})


def archive_inbox(spark: SparkSession, inbox: str, archive: str) -> Archive:
    """Move all uploads to the archive, grouped by outcome, without loading them. A rerun moves any that remain."""
    target_archive = Archive(spark, archive)
    target_archive.prepare_for(inbox)
    # Materialize the outcomes first, because they cannot be recomputed once the files have moved.
    target_archive.store(materialize(with_outcomes(list_uploads(spark, inbox))))
    return target_archive


def record_outcomes(uploads_df: DataFrame, outcome_table: Table) -> None:
    """Validate the uploads not yet recorded in ``outcome_table`` and append their outcomes."""
    if outcome_table.exists():
        uploads_df = join_lookup(
            uploads_df,
            outcome_table.read().select("upload_id"),
            ["upload_id"],
            "left_anti",
        )
    outcome_table.append(with_outcomes(uploads_df).select(*OUTCOME))


def rebuild_from_archive(
    archive: Archive,
    lookups: Lookups,
    table: DayTable,
    *,
    fields: Sequence[Field] = STANDARD_FIELDS,
    include_replaced: bool = False,
) -> DataFrame:
    """Overwrite ``table`` from the processed uploads and return daily counts of rebuilt and lost rows.

    Only the current upload for each archive path is loaded. ``n_lost`` counts the rows of uploads superseded
    by another with the same name and day; set ``include_replaced`` to load those as well.
    """
    if not archive.exists():
        raise FileNotFoundError(f"There is no archive at {archive.uri}")
    uploads_df = materialize(archive.uploads(PROCESSED))
    should_load = F.col("is_current") | F.lit(include_replaced)
    table.replace(
        lookups.equipment_log(
            processed_lines(uploads_df.filter(should_load), ARRIVAL_KEY),
            fields,
            keep=ARRIVAL_KEY,
        )
    )
    lost_df = lookups.equipment_log(
        processed_lines(uploads_df.filter(~should_load)), fields
    )
    lost_dates_df = lost_df.select(utc_day("event_timestamp").alias("event_date"))
    return count_by_key_per_table(
        ["event_date"], n_rebuilt=table.read(), n_lost=lost_dates_df
    )
