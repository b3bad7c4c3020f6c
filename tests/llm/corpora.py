"""Small test corpora. All text, including any personal data, is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "key document row size shard slot position fingerprint kept spans token_ids prints text_hash content "
    "n_words _lane origin point a.b"
).split()

_VOCABULARY = (
    "the of and to in is that it was for on are as with they at be this from have or by one had not but what all "
    "were when there can an your which their said if do will each about how up out them then she many some so these "
    "would other into has more her two like him see time could make than first been its who now people made over "
    "river mountain evening garden letter window journey morning village teacher harvest kitchen question history"
).split()


def generate_prose(n_words: int, seed: int) -> str:
    words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )
    return "".join(
        sentence + " \n"[i % 3 == 2] for i, sentence in enumerate(sentences)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a b c a b c\na b c\n\n \na b c\n \n",
    "no\xa0break space\x1c\x85 İstanbul ÉCOLE straße",
    "漢字かな交じり文 😀👩‍👩‍👧 \U0001d7d8\U00011db0\U000323b0 \x00 é",
    "it's <|endoftext|> we'll  pay $5 & 10% #1 <b>|*",
    "x" * 70_000,
    generate_prose(30_000, seed=1),
    "write to a.b@example.com or +1 (555) 010-9999",
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, nulls in every column, extreme IDs, and duplicate IDs, texts and rows."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + i, generate_prose(60 + 7 * i, i), "en", ("web", "é", "Web")[i % 3])
        for i in range(30)
    ]
    rows += [
        (None, generate_prose(80, 50), "en", "web"),
        (None, generate_prose(81, 51), None, None),
        (None, None, None, None),
        (2**63 - 1, generate_prose(90, 52), None, "web"),
        (-(2**63), generate_prose(90, 52), "en", None),
        (100, generate_prose(70, 53), "en", ""),
        *[(200, generate_prose(75, 54), "de", "web")] * 3,
    ]
    return [
        (*row, None if row[1] is None or row[2] is None else len(row[1]))
        for row in rows
    ]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(table(spark, make_edge_case_rows()).repartition(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))
