"""Default settings shared by the reports and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.bpe import ByteLevelBpe
from faultline.llm.mixing import Mix, cycled_weights, mix_sources
from faultline.llm.vocabularies import Vocabulary


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, cycled_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def acceptance_labels(labels: DataFrame) -> DataFrame:
    """Derive boolean labels for the two criteria a training document must meet: high quality and non-toxic."""
    return labels.select(
        "doc_id",
        (F.col("quality") == 1).alias("quality"),
        (F.col("toxic") == 0).alias("civility"),
    )


def training_tokenizer(tokenizer_dir: str | None = None) -> ByteLevelBpe:
    return ByteLevelBpe.parse(Vocabulary.read("byte_bpe_50k.json", tokenizer_dir))


def measuring_vocabularies(tokenizer_dir: str | None = None) -> list[Vocabulary]:
    """Load two multilingual vocabularies from different tokenizer families."""
    return [
        Vocabulary.read(name, tokenizer_dir)
        for name in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    ]


def counting_vocabularies(tokenizer_dir: str | None = None) -> list[Vocabulary]:
    """Load the vocabularies of the training tokenizer and its multilingual variant."""
    return [
        Vocabulary.read(name, tokenizer_dir)
        for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
    ]
