"""Incrementally maintained token totals for a changing corpus.

Each change is recorded in a journal as signed entries: positive for a document's new counts and negative for its
previous counts. Totals by source, language and tokenizer version are additive, so each batch only applies its own
deltas. Only inserted and revised texts are tokenized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.corpus import sanitize_text
from faultline.llm.tasks import Converter, map_slices
from faultline.llm.vocabularies import Vocabulary
from faultline.operators.joins import skew_join
from faultline.operators.sizing import fits_broadcast
from faultline.sources.manifests import LoadId
from faultline.sources.table import Table
from faultline.workspace import materialize, temporary_scratch

DIMENSIONS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"
_JOURNAL_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}, batch long"
_BATCHES_DIR = "batches"


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id``, the ``DIMENSIONS``, ``n_tokens`` and ``n_bytes`` for each input row and vocabulary.

    Texts are counted without truncation, and null or empty texts have zero tokens. Extra columns are ignored.
    """

    def create_counter() -> Converter:
        encoders = [
            (vocabulary.version, vocabulary.encoder().encode)
            for vocabulary in vocabularies
        ]

        def count(texts: pa.Array) -> list:
            by_version = (
                [(version, len(ids)) for ids in encode(texts.to_pylist())]
                for version, encode in encoders
            )
            return list(zip(*by_version))

        return count

    counts = map_slices(
        sanitize_text(),
        create_counter,
        "array<struct<tokenizer_version string, n_tokens long>>",
    )
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.inline_outer(counts),
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


class TokenLedger:
    """Manages the journal and totals tables under ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = Table(spark, f"{path}/journal", partition_by="batch")
        self._totals = Table(spark, f"{path}/totals")
        self._journal.ensure_columns(_JOURNAL_SCHEMA)
        self._totals.ensure_columns(_TOTALS_SCHEMA)

    def totals(self) -> DataFrame:
        """Return the ``MEASURES`` for each non-empty combination of ``DIMENSIONS``. Null is a valid grouping value."""
        return self._totals.read()

    def commit(
        self,
        batch_id: int,
        *,
        inserted: DataFrame | None = None,
        revised: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Apply a batch of changes. Batch ids increase from 0, as in Structured Streaming.

        ``inserted`` and ``revised`` are outputs of ``count_tokens``. Inserted rows are appended without deduplication.
        Revised rows are upserted, replacing entries from earlier batches with the same id and tokenizer version.
        ``deleted`` retracts all entries from earlier batches for each ``doc_id``; unknown ids are ignored. Rows with
        a null id are revised and deleted as one group. An empty batch only advances the batch id.

        Commits are idempotent: a batch whose id is not greater than the last committed id is ignored. A job that fails
        at any point can therefore retry its batch, which is applied to the totals exactly once.
        """
        if batch_id < 0:
            raise ValueError("Batch numbers start at 0")
        load_id = LoadId(_BATCHES_DIR, batch_id)
        if not self._journal.manifest().has(load_id):
            with temporary_scratch(self._spark):
                entries = self._signed_entries(inserted, revised, deleted)
                self._journal.append(
                    entries.withColumn("batch", F.lit(batch_id).cast("long")), load_id
                )
        self._roll_up()

    def _signed_entries(
        self,
        inserted: DataFrame | None,
        revised: DataFrame | None,
        deleted: DataFrame | None,
    ) -> DataFrame:
        empty_df = self._journal.read([]).drop("batch")
        inserted, revised, deleted = (
            empty_df if df is None else df for df in (inserted, revised, deleted)
        )
        superseded = empty_df
        if revised is not empty_df or deleted is not empty_df:
            revised = materialize(revised)
            superseded = _superseded_entries(self._journal.read(), revised, deleted)
        retractions = superseded.withColumns({name: -F.col(name) for name in MEASURES})
        additions = (
            counts.withColumn("n_docs", F.lit(1)) for counts in (inserted, revised)
        )
        entries = reduce(
            DataFrame.unionByName,
            (df.select(*empty_df.columns) for df in (retractions, *additions)),
        )
        return _net_totals(entries, ["doc_id", *DIMENSIONS])

    def _roll_up(self) -> None:
        """Apply pending journal batches to the totals. If a job fails before this step, the next commit catches up."""
        last_applied_id, latest_id = (
            table.manifest().loads.get(_BATCHES_DIR, -1)
            for table in (self._totals, self._journal)
        )
        entries = self._journal.read(
            [
                batch_id
                for batch_id in self._journal.partitions()
                if int(batch_id) > last_applied_id
            ]
        )
        deltas = entries.select(*DIMENSIONS, *MEASURES)
        self._totals.rewrite(
            lambda totals: _net_totals(totals.unionByName(deltas), DIMENSIONS),
            load=LoadId(_BATCHES_DIR, latest_id),
        )


def _superseded_entries(
    journal: DataFrame, revised: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return the journal entries retracted by a batch's revisions and deletions.

    For small batches, a broadcast semi join on the key hash prefilters the journal to reduce the shuffle.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    changes = revised.select(join_key.alias("key"), "tokenizer_version").unionByName(
        deleted.select(join_key.alias("key"), F.lit(True).alias("is_deleted")),
        allowMissingColumns=True,
    )
    versions = F.collect_set("tokenizer_version").alias("versions")
    changed_keys = materialize(
        changes.groupBy("key").agg(F.max("is_deleted").alias("is_deleted"), versions)
    )
    entries = journal.withColumn("key", join_key)
    key_hashes = changed_keys.select(F.xxhash64("key").alias("hash"))
    if fits_broadcast(key_hashes):
        entries = entries.join(
            F.broadcast(key_hashes), F.xxhash64("key") == F.col("hash"), "left_semi"
        )
    is_revised = F.array_contains("versions", F.col("tokenizer_version"))
    return skew_join(entries, changed_keys, ["key"]).filter(
        F.col("is_deleted") | is_revised
    )


def _net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``MEASURES`` by ``keys``, dropping groups in which every measure nets to zero."""
    sums = entries.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(F.greatest(*map(F.abs, MEASURES)) > 0)
