"""Queries that run the corpus operators on a data directory with default settings and return one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import recipe
from faultline.llm.bpe import round_trip_documents
from faultline.llm.corpus import Corpus
from faultline.llm.cotraining import classify_documents
from faultline.llm.fertility import apply_quality_rules
from faultline.llm.main_text import extract_main_text
from faultline.llm.personal_data import PATTERNS, find_personal_data
from faultline.llm.sharding import assign_shards
from faultline.llm.simhash import near_duplicate_groups


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return recipe.training_mix(Corpus(spark, data_dir).documents).usage()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    return round_trip_documents(
        Corpus(spark, data_dir).documents, recipe.training_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fertility_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and per-language fertility bounds."""
    results = apply_quality_rules(
        Corpus(spark, data_dir).documents, recipe.measuring_vocabularies(tokenizer_dir)
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(Corpus(spark, data_dir).pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one requires a full reshard."""
    return assign_shards(Corpus(spark, data_dir).documents, n_shards=n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the classifier accepts each document, with its quality and civility probabilities."""
    corpus = Corpus(spark, data_dir)
    return classify_documents(corpus.documents, recipe.acceptance_labels(corpus.labels))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents)
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a hash of the regex matches, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
