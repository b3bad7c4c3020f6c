"""Corpus tables and Spark helpers shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline import limits
from faultline.functions.names import column
from faultline.operators.joins import join_lookup
from faultline.operators.sizing import repartition_for_parallelism
from faultline.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """The pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
        return self._read("labels")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key(docs: DataFrame) -> Column:
    """Build a compact, non-null key from ``doc_id`` and a row hash. Only exact duplicates share a key."""
    hash_inputs = [
        expr
        for name in docs.columns
        for expr in (column(name).isNull(), column(name).cast("string"))
    ]
    # Match the nullable fields of stored keys. Otherwise a join would cast the keys and lose their partitioning.
    key_schema = (
        StructType()
        .add("doc_id", docs.schema["doc_id"].dataType)
        .add("content", "long")
    )
    return F.struct("doc_id", F.xxhash64(*hash_inputs)).cast(key_schema)


def fetch_documents(docs: DataFrame, keys: DataFrame, picks: DataFrame) -> DataFrame:
    """Join ``picks``, whose rows must be distinct, to ``docs`` on ``key``, adding each match as ``document``.

    Operators work on keys and sizes, so text is only shuffled here. ``keys`` holds the ``key`` of every row in
    ``docs`` and is used to detect duplicates without reading any text. Skewed keys, which occur more than
    ``limits.GROUP_ROWS`` times, are salted to spread their ``picks`` across tasks.
    """
    duplicate_keys = materialize(keys.groupBy("key").count().filter(F.col("count") > 1))
    if duplicate_keys.isEmpty():
        return picks.join(_pack_documents(docs), "key")
    n_salts = F.ceil(F.col("count") / limits.GROUP_ROWS.of(docs.sparkSession))
    skewed_keys = duplicate_keys.filter(n_salts > 1).select(
        "key", n_salts.alias("_n_copies")
    )
    distinct_docs = _pack_documents(docs).dropDuplicates(["key"])
    if skewed_keys.isEmpty():
        return picks.join(distinct_docs, "key")

    salt = F.pmod(F.xxhash64(*picks.columns), "_n_copies")
    all_salts = F.sequence(F.lit(0), F.col("_n_copies") - 1)
    salted_picks = (
        join_lookup(picks, skewed_keys, ["key"])
        .withColumn("_lane", salt)
        .drop("_n_copies")
    )
    replicated_docs = join_distinct_documents(docs, skewed_keys).select(
        "key", "document", F.explode(all_salts).alias("_lane")
    )
    salted_join = (
        repartition_for_parallelism(salted_picks, "key", "_lane")
        .join(
            repartition_for_parallelism(replicated_docs, "key", "_lane"),
            ["key", "_lane"],
        )
        .drop("_lane")
    )
    return (
        join_lookup(picks, skewed_keys, ["key"], "left_anti")
        .join(distinct_docs, "key")
        .unionByName(salted_join)
    )


def join_distinct_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each row of ``keys`` to its ``document`` and deduplicate on ``key``."""
    return join_lookup(_pack_documents(docs), keys, ["key"]).dropDuplicates(["key"])


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``keys``. Text is not shuffled if ``keys`` is small."""
    return join_lookup(_pack_documents(docs), keys, ["key"], "left_anti").select(
        "document.*"
    )


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, seed: int = 0
) -> DataFrame:
    """Take a deterministic, hash-based sample of at most ``max_rows`` rows, one per sampled value of ``key``."""
    fraction = min(2 * max_rows / max(df.count(), 1), 1.0)
    draw = hash_to_unit_interval(F.xxhash64(F.lit(seed), key))
    sampled = (
        df.filter(draw < fraction)
        .groupBy(draw.alias("draw"))
        .agg(F.min(F.struct("*")).alias("row"))
    )
    return sampled.orderBy("draw").limit(max_rows).select("row.*")


def hash_to_unit_interval(hashed: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def _pack_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key(docs).alias("key"),
        F.struct(*map(column, docs.columns)).alias("document"),
    )
