"""Pipeline that converts raw documents into token IDs in training order.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including any extra ones. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import recipe
from faultline.llm.bpe import round_trip_documents
from faultline.llm.corpus import Corpus, sanitize_text
from faultline.llm.cotraining import drop_rejected
from faultline.llm.personal_data import mask_personal_data
from faultline.llm.simhash import drop_near_duplicates
from faultline.sources.folder import escape_glob
from faultline.workspace import new_scratch_path, temporary_scratch


def keep_acceptable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or blank text, and those classified as low quality or toxic using the corpus labels."""
    return drop_rejected(docs, recipe.acceptance_labels(Corpus(spark, sf_dir).labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange documents in training order, sampling each zero, one or two times according to its source weight.

    Null is treated as a regular source. Documents with no words contribute nothing to the mix and are dropped.
    """
    return recipe.training_mix(docs).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and whether decoding is lossless. Null text yields no tokens."""
    return round_trip_documents(docs, recipe.training_tokenizer()).select(
        "doc_id",
        "source",
        "lang",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == sanitize_text()).alias("is_lossless"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_acceptable),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii_masking", mask),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in PIPELINE_STAGES:
        path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs
