"""Two independent feature views of a document, each a set of hashed features.

The content view uses words and their stems, so a model generalizes to inflected forms that are absent from the
labelled data. The metadata view uses crawl attributes that do not depend on the words: the page's source,
language, size and layout.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.names import column
from faultline.llm.corpus import document_key, sanitize_text
from faultline.llm.tasks import map_elements, with_struct_fields

VIEWS = ("content", "metadata")

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "symbols": _PUNCTUATION.translate(None, b".,;:'\"()-"),
}

# Maps stem length in bytes to thresholds on the number of distinct words sharing a stem.
# Each threshold reached emits one feature.
_FAMILY_SIZES = {4: (1, 2, 4), 6: (2, 4)}

# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def document_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``key``, ``text_hash``, ``has_words``, and the feature arrays ``content`` and ``metadata``.

    Each distinct value in ``metadata_cols``, including null, is hashed as a separate feature.
    """
    metadata_hashes = F.array(
        *(F.hash(F.lit(name), column(name).cast("string")) for name in metadata_cols)
    ).cast("array<int>")
    prepared_df = docs.select(
        document_key(docs).alias("key"),
        sanitize_text().alias("text"),
        metadata_hashes.alias("facts"),
    )
    features = map_elements(
        F.col("text"),
        _extract_features,
        "has_words boolean, content array<int>, layout array<int>",
    )
    return with_struct_fields(prepared_df, features).select(
        "key",
        F.xxhash64("text").alias("text_hash"),
        "has_words",
        "content",
        F.concat("facts", "layout").alias("metadata"),
    )


def _extract_features(text: str) -> tuple[bool, np.ndarray, np.ndarray]:
    text_bytes = text.encode()
    return (
        bool(text_bytes.strip()),
        _content_features(text, text_bytes),
        _layout_features(text_bytes),
    )


def _content_features(text: str, text_bytes: bytes) -> np.ndarray:
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_bytes = max(len(text_bytes), 1)
    ratios = {
        kind: 1 - len(text_bytes.translate(None, chars)) / n_bytes
        for kind, chars in _CHARACTER_KINDS.items()
    }
    ratios["commonest word"] = (max(word_counts.values(), default=1) - 1) / n_words
    ratios["repeated pairs"] = (n_words - 1 - len(set(zip(words, words[1:])))) / n_words
    ratios["short words"] = (
        np.count_nonzero(np.fromiter(map(len, words), np.int64) <= 3) / n_words
    )
    scaled_ratios = {name: 12 * math.sqrt(ratio) for name, ratio in ratios.items()}
    word_hashes = np.fromiter(map(zlib.crc32, word_counts), np.uint32).view(np.int32)
    return np.concatenate(
        [word_hashes, _family_features(word_counts), _thermometer_encode(scaled_ratios)]
    )


def _family_features(distinct_words: Iterable[bytes]) -> np.ndarray:
    """Hash each stem with each word-count threshold it reaches, packed into an integer's low bytes and top byte."""
    prefixes = np.array(list(distinct_words), "S8").view("<u8")
    packed_stems = []
    for n_bytes, thresholds in _FAMILY_SIZES.items():
        eligible_prefixes = prefixes[prefixes >= 256 ** (n_bytes - 1)]
        stems, n_words = np.unique(eligible_prefixes % 256**n_bytes, return_counts=True)
        packed_stems += [
            stems[n_words >= threshold] | threshold << 56 for threshold in thresholds
        ]
    return (
        (np.concatenate(packed_stems) * _HASH_FACTOR >> 32)
        .astype(np.uint32)
        .view(np.int32)
    )


def _layout_features(text_bytes: bytes) -> np.ndarray:
    line_lengths = list(map(len, text_bytes.split(b"\n")))
    n_bytes = len(text_bytes) + 1
    metrics = {
        "size": math.log2(n_bytes),
        "lines": math.log2(len(line_lengths)),
        "mean line": math.log2(n_bytes / len(line_lengths)),
        "longest line": math.log2(max(line_lengths) + 1),
        "spacing": 50 * text_bytes.count(b" ") / n_bytes,
        "packed size": 20 * min(len(zlib.compress(text_bytes, 1)) / n_bytes, 1),
    }
    return _thermometer_encode(metrics)


def _thermometer_encode(metrics: Mapping[str, float]) -> np.ndarray:
    """Emit one feature per integer step that a metric reaches, so a linear model can learn any threshold."""
    hashes = [
        zlib.crc32(name.encode(), step)
        for name, value in metrics.items()
        for step in range(1, int(value) + 1)
    ]
    return np.array(hashes, np.uint32).view(np.int32)
