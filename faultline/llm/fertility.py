"""Quality rules based on tokenization metrics from public tokenizers.

Tokenizer vocabularies are trained on ordinary prose, so prose documents in the same language have similar
metrics. Markup, encoding errors and noise need more tokens or trigger byte fallback, while generated filler
repeats a small set of tokens.

Two token entropies are computed. Shannon entropy grows with text length, which loosens its bounds. The collision
entropy (Rényi entropy of order 2) estimate is independent of length and drops sharply when one token, such as a
menu separator, dominates.
"""

from __future__ import annotations

import math
import string
import sys
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.corpus import sanitize_text
from faultline.llm.tasks import (
    map_slices,
    list_offsets,
    unpack_int32_lists,
    with_struct_fields,
)
from faultline.llm.vocabularies import Vocabulary
from faultline.operators.joins import join_lookup
from faultline.workspace import materialize

SYMBOLS = b"#*$%&|<>"

# Hard limits for prose in each script: (minimum characters per token, maximum byte-fallback share).
SCRIPT_LIMITS = {
    "Latin": (1.3, 0.25),
    "Cyrillic": (1.0, 0.25),
    "Greek": (0.7, 0.4),
    "Arabic": (0.6, 0.5),
    "Hebrew": (0.6, 0.5),
    "Devanagari": (0.4, 0.8),
    "Thai": (0.4, 0.8),
    "Hangul": (0.4, 0.8),
    "Hiragana": (0.4, 0.8),
    "Katakana": (0.4, 0.8),
    "Han": (0.4, 0.8),
    "Other": (0.2, 1.0),
}
MAX_CHARS_PER_TOKEN = 8.0
MIN_ENTROPY_RATIO = 0.4

# Entropy grows with text length up to about this many tokens, then levels off.
_ENTROPY_TOKENS = 512

_MAX_CACHED_CHARS = 4 << 20

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens double, chars_per_token double, fallback_share double, token_entropy double, collision_entropy double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and settings for the per-language bounds.

    Each bound is ``deviations`` robust standard deviations from the language's median, or ``min_*_margin`` if that
    is larger. Estimates from small samples are unreliable, so the margin for n documents is multiplied by
    1 + ``prior_documents`` / n. The per-script limits always apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 3.5
    prior_documents: int = 10
    min_fertility_margin: float = 0.1
    min_fallback_margin: float = 0.05
    min_entropy_margin: float = 0.05
    min_collision_margin: float = 1.0


def apply_quality_rules(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the ``compute_document_metrics`` metrics, ``base_failed``, ``kept`` and ``reason`` for each input row.

    Bounds are estimated from the corpus itself, so most documents in each language should be prose. To validate
    against a trusted reference corpus, pass its ``compute_language_bounds`` result to ``apply_quality_bounds``.
    Text is read once and never shuffled.

    Null or empty text fails the base rules, and a null language forms its own group. Bounds are inclusive.
    Duplicate rows get the same result, extra columns are ignored, and empty input gives empty output.
    """
    metrics = materialize(compute_document_metrics(docs, vocabularies))
    return apply_quality_bounds(metrics, compute_language_bounds(metrics, rules), rules)


def compute_document_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``text_hash`` and metrics computed over each document's full text.

    ``n_words`` counts words delimited by ASCII whitespace, ``word_chars`` their code points, and ``n_symbols``
    occurrences of ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated trigram. ``script`` is the script with the most letters.

    ``n_tokens``, ``chars_per_token``, ``fallback_share``, ``token_entropy`` and ``collision_entropy`` are averaged
    over the vocabularies. They cover only the words, so formatting has no effect, and are null if there are none.
    Entropies are in bits: a collision entropy of b means two random tokens from the text match with probability 2^-b.
    """
    script_table = _script_table()
    metrics_struct = map_slices(
        sanitize_text(),
        lambda: _TextMetricsCalculator(vocabularies, script_table).measure,
        _METRICS_SCHEMA,
    )
    hashed_docs = docs.select(
        "doc_id",
        F.col("lang").cast("string"),
        "text",
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    return with_struct_fields(hashed_docs, metrics_struct).drop("text")


def compute_language_bounds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute metric bounds per ``lang`` and ``script`` from all distinct texts that pass the base rules.

    Texts are deduplicated so that duplicates cannot skew the bounds. Values are rounded to three decimals, which
    lets Spark compute exact quartiles from a histogram of bounded size.
    """
    valid_metrics = metrics.filter(~_fails_base_rules(rules)).select(
        "lang",
        "script",
        "text_hash",
        *(F.round(value, 3).alias(name) for name, value in _bounded_metrics().items()),
    )
    groups = valid_metrics.distinct().groupBy("lang", "script")
    quartiles = groups.agg(
        F.count("*").alias("n_texts"),
        *(
            F.percentile(name, [0.25, 0.5, 0.75]).alias(name)
            for name in _bounded_metrics()
        ),
    )

    def compute_bound(name: str, direction: int, min_margin: float) -> Column:
        q1, median, q3 = (F.col(name)[index] for index in range(3))
        margin = F.greatest(rules.deviations * (q3 - q1) / 1.349, F.lit(min_margin))
        return median + direction * margin * (
            1 + rules.prior_documents / F.col("n_texts")
        )

    return quartiles.select(
        "lang",
        "script",
        F.exp(compute_bound("log_fertility", -1, rules.min_fertility_margin)).alias(
            "min_chars_per_token"
        ),
        F.exp(compute_bound("log_fertility", +1, rules.min_fertility_margin)).alias(
            "max_chars_per_token"
        ),
        compute_bound("fallback", +1, rules.min_fallback_margin).alias(
            "max_fallback_share"
        ),
        compute_bound("entropy_ratio", -1, rules.min_entropy_margin).alias(
            "min_entropy_ratio"
        ),
        compute_bound("collision", -1, rules.min_collision_margin).alias(
            "min_collision_entropy"
        ),
    )


def apply_quality_bounds(
    metrics: DataFrame, bounds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``reason``. Languages not in ``bounds`` fall back to the script limits."""
    join_key = F.struct("lang", "script")
    keyed_bounds = materialize(
        bounds.withColumn("group", join_key).drop("lang", "script")
    )
    with_bounds = join_lookup(
        metrics.withColumn("group", join_key), keyed_bounds, ["group"], "left"
    )
    limits_by_script = F.create_map(
        *(
            F.lit(item)
            for name, pair in SCRIPT_LIMITS.items()
            for item in (name, list(pair))
        )
    )
    limits = limits_by_script[F.col("script")]
    chars_per_token = F.col("chars_per_token")
    entropy_ratio = _bounded_metrics()["entropy_ratio"]
    reason = (
        F.when(_fails_base_rules(rules), "base_rules")
        .when(F.col("script").isNull(), "no_letters")
        .when(
            F.col("fallback_share") > F.least("max_fallback_share", limits[1]),
            "byte_fallback",
        )
        .when(
            chars_per_token < F.greatest("min_chars_per_token", limits[0]),
            "short_tokens",
        )
        .when(
            chars_per_token
            > F.least("max_chars_per_token", F.lit(MAX_CHARS_PER_TOKEN)),
            "long_tokens",
        )
        .when(
            entropy_ratio < F.greatest("min_entropy_ratio", F.lit(MIN_ENTROPY_RATIO)),
            "low_entropy",
        )
        .when(
            F.col("collision_entropy") < F.col("min_collision_entropy"),
            "dominant_tokens",
        )
    )
    return with_bounds.select(
        *metrics.drop("text_hash").columns,
        _fails_base_rules(rules).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _bounded_metrics() -> dict[str, Column]:
    max_entropy = F.log2(F.least("n_tokens", F.lit(_ENTROPY_TOKENS)))
    return {
        "log_fertility": F.log("chars_per_token"),
        "fallback": F.col("fallback_share"),
        "entropy_ratio": F.try_divide("token_entropy", max_entropy),
        "collision": F.col("collision_entropy"),
    }


class _TextMetricsCalculator:
    """Computes text metrics. Most words recur, so token ids are cached per word and only misses are tokenized."""

    def __init__(self, vocabularies: Sequence[Vocabulary], script_table: np.ndarray):
        self._encoders = [vocabulary.encoder() for vocabulary in vocabularies]
        self._packed_ids: dict[str, tuple[bytes, ...]] = {}
        self._remembered_chars = 0
        self._scripts = script_table

    def measure(self, texts: pa.Array) -> list[tuple]:
        words_by_text = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        words = words_by_text.flatten().dictionary_encode()
        token_ids_by_vocab = self._encode(words.dictionary.to_pylist())
        word_ids_by_text = np.split(
            words.indices.to_numpy().astype(np.int64), list_offsets(words_by_text)[1:-1]
        )
        return [
            self._measure_text(text, word_ids, token_ids_by_vocab)
            for text, word_ids in zip(texts.to_pylist(), word_ids_by_text)
        ]

    def _encode(self, words: list[str]) -> list[pa.Array]:
        """Return the token ids of each word, as one array per vocabulary."""
        if self._remembered_chars > _MAX_CACHED_CHARS:
            self._packed_ids, self._remembered_chars = {}, 0
        uncached = list(filterfalse(self._packed_ids.__contains__, words))
        encoded = (
            encoder.encode([encoder.word_prefix + word for word in uncached])
            for encoder in self._encoders
        )
        self._packed_ids.update(
            zip(
                uncached,
                zip(
                    *(
                        [array("i", ids).tobytes() for ids in id_lists]
                        for id_lists in encoded
                    )
                ),
            )
        )
        self._remembered_chars += sum(map(len, uncached))
        return [
            unpack_int32_lists(packed)
            for packed in zip(*map(self._packed_ids.get, words))
        ]

    def _measure_text(
        self, text: str, word_ids: np.ndarray, token_ids_by_vocab: list[pa.Array]
    ) -> tuple:
        data = text.encode()
        lines = [line for line in data.split(b"\n") if line.strip()]
        if not lines:
            return 0, 0, 0, 0, 0, None, None, None, None, None, None
        word_chars = len(text) - (
            len(data) - len(data.translate(None, string.whitespace.encode()))
        )
        n_symbols = len(data) - len(data.translate(None, SYMBOLS))
        base_metrics = (
            len(word_ids),
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            _count_repeat_words(word_ids),
        )

        token_metrics = []
        for encoder, token_ids_by_word in zip(self._encoders, token_ids_by_vocab):
            token_ids, counts = np.unique(
                token_ids_by_word.take(word_ids).flatten(), return_counts=True
            )
            n_tokens = counts.sum()
            probs = counts / n_tokens
            entropy = probs @ np.log2(1 / probs)
            # Add-one smoothing keeps the estimate finite when no token repeats.
            collision_entropy = math.log2(
                (n_tokens * (n_tokens - 1) + 1) / (counts @ counts - n_tokens + 1)
            )
            token_metrics.append(
                (
                    n_tokens,
                    word_chars / n_tokens,
                    probs @ encoder.is_fallback[token_ids],
                    entropy,
                    collision_entropy,
                )
            )
        return *base_metrics, self._main_script(text), *np.mean(token_metrics, axis=0)

    def _main_script(self, text: str) -> str | None:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        n_letters = np.bincount(self._scripts[code_points])[1:]
        return list(SCRIPT_LIMITS)[n_letters.argmax()] if n_letters.any() else None


def _count_repeat_words(word_ids: np.ndarray) -> int:
    """Count words covered by a repeated trigram. Bigrams are assigned ids first so a trigram fits in one int64."""
    if len(word_ids) < 3:
        return 0
    _, bigram_ids = np.unique(word_ids[:-2] << 32 | word_ids[1:-1], return_inverse=True)
    _, trigram_ids, counts = np.unique(
        bigram_ids << 32 | word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [1, 1, 1])))


@cache
def _script_table() -> np.ndarray:
    """Map each code point to its script's 1-based index in ``SCRIPT_LIMITS``, or to 0 for non-letters."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    table = np.zeros(len(characters), np.uint8)
    for index, script in reversed(list(enumerate(SCRIPT_LIMITS, 1))):
        pattern = (
            r"\p{L}+" if script == "Other" else rf"(?V1)[\p{{{script}}}&&\p{{L}}]+"
        )
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = index
    return table
