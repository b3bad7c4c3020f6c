"""Detection and masking of personally identifiable information (PII).

Regexes detect e-mail addresses, IP addresses, card numbers and phone numbers. A skip-chain conditional random field
detects names, street addresses, secrets and account numbers, and labels repeated mentions in a document consistently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.names import column
from faultline.llm.corpus import bounded_sample, sanitize_text
from faultline.llm.entity_examples import generate_synthetic_examples
from faultline.llm.skip_chain import (
    LABELS,
    Example,
    SkipChainCrf,
    Span,
    create_kind_cache,
)
from faultline.llm.tasks import map_slices, with_struct_fields

# (*SKIP) and ++ do not affect the matches. They keep the search linear on long runs of letters or digits.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = (*PATTERNS, *LABELS[1:])

_SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"


def find_personal_data(docs: DataFrame, model: SkipChainCrf | None = None) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start`` and ``end`` (in code points) of each PII span in the full text.

    Spans are sorted by kind, in ``KINDS`` order, and then by start. Each regex yields leftmost, non-overlapping
    matches, and those that fail validation are dropped. Matches of different regexes may overlap. Spans predicted by
    ``model``, which defaults to ``default_model()``, are dropped if regex matches already cover them.

    Null or empty text has no spans. Each input row produces one output row, without a shuffle, in time linear in the
    text length. An existing ``spans`` column is overwritten.
    """
    model = model or default_model()
    return with_struct_fields(
        docs,
        F.struct(
            map_slices(
                sanitize_text(), lambda: _PiiDetector(model).find, _SPANS_SCHEMA
            ).alias("spans")
        ),
    )


def mask_personal_data(docs: DataFrame, model: SkipChainCrf | None = None) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged before masking. If an ``n_chars`` column exists, it is recomputed for modified texts.
    All other values, including null texts, are unchanged.
    """
    model = model or default_model()
    masked = map_slices(sanitize_text(), lambda: _PiiDetector(model).mask, "string")
    updated_cols = {
        "text": F.coalesce(masked, F.col("text").cast("string")),
        "n_chars": F.coalesce(F.length(masked), "n_chars"),
    }
    return docs.select(
        *(updated_cols.get(name, column(name)).alias(name) for name in docs.columns)
    )


def fit_entity_model(annotated: DataFrame, max_examples: int = 5000) -> SkipChainCrf:
    """Fit a model on a sample of up to ``max_examples`` passages with ``text`` and ground-truth ``spans``."""
    passages = annotated.select(
        sanitize_text().alias("text"),
        F.coalesce(F.col("spans").cast(_SPANS_SCHEMA), F.array()),
    )
    sample = bounded_sample(passages, F.col("text"), max_examples).collect()
    examples = [
        Example(text, [Span(*span) for span in spans if span.kind in LABELS])
        for text, spans in sample
    ]
    return SkipChainCrf.fit(examples)


@cache
def default_model() -> SkipChainCrf:
    """Return a model fitted on synthetic sentences. Fitting is deterministic and takes a few seconds."""
    return SkipChainCrf.fit(generate_synthetic_examples())


def find_pattern_spans(text: str) -> list[Span]:
    kinds = ["email"] * ("@" in text) + ["ip", "card", "phone"] * any(
        digit in text for digit in "0123456789"
    )
    matches = (
        (kind, match) for kind in kinds for match in PATTERNS[kind].finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_plausible(kind, match[0])
    ]


def _is_plausible(kind: str, match: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in match.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(digit) for digit in match if digit.isdigit()]
    if kind == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _passes_luhn(digits: Sequence[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


class _PiiDetector:
    def __init__(self, model: SkipChainCrf):
        self._model = model
        self._kind_numbers = create_kind_cache()

    def find(self, batch: pa.Array) -> list[list[Span]]:
        texts = batch.to_pylist()
        return list(
            map(
                _find_all_spans,
                texts,
                self._model.find_spans(texts, self._kind_numbers),
            )
        )

    def mask(self, batch: pa.Array) -> list[str | None]:
        """Return the masked texts, with None for texts in which no PII was detected."""
        return [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(batch, self.find(batch))
        ]


def _find_all_spans(text: str, entities: list[Span]) -> list[Span]:
    spans = find_pattern_spans(text)
    if spans and entities:
        uncovered = bytearray(not character.isspace() for character in text)
        for _, start, end in spans:
            uncovered[start:end] = bytes(end - start)
        entities = [
            entity for entity in entities if any(uncovered[entity.start : entity.end])
        ]
    return spans + sorted(entities, key=lambda entity: KINDS.index(entity.kind))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
