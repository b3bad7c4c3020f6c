"""Vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
import sentencepiece
import tiktoken

# Pre-tokenization regex for byte-level vocabularies, with placeholders for the three character classes.
PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
PRETOKENIZER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}

_LONG_TEXT_CHARS = 100_000
_AFTER_LONG_SPACE = regex.compile(r"(?=\s\S)(?<=\s{1000})")


class Encoder(NamedTuple):
    """A loaded tokenizer. ``encode`` returns each text's token ids, and ``is_fallback`` flags byte-fallback tokens.

    Prepending ``word_prefix`` to a single word gives it the same token ids it has in running text.
    """

    encode: Callable[[list[str]], Iterable[list[int]]]
    is_fallback: np.ndarray
    word_prefix: str


@dataclass(frozen=True)
class Vocabulary:
    """The content of a vocabulary file. It is serialized with the tasks, so only the submitting host needs the file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read the file ``name`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )

    @property
    def version(self) -> str:
        """A version identifier made of the file stem and a content hash."""
        return f"{Path(self.name).stem}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def encoder(self) -> Encoder:
        """Load a SentencePiece ``.model`` or a ``.tiktoken`` rank file. Special tokens are encoded as plain text."""
        if self.name.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            is_byte = model.is_byte(list(range(model.vocab_size())))
            return Encoder(
                partial(model.encode, num_threads=1), np.array(is_byte), word_prefix=""
            )
        if self.name.endswith(".tiktoken"):
            return _rank_encoder(self)
        raise ValueError(f"{self.name} is neither a .model nor a .tiktoken file")


def _rank_encoder(vocabulary: Vocabulary) -> Encoder:
    """Build an encoder from a tiktoken rank file.

    tiktoken's regex engine overflows its stack on a million spaces. Long texts are therefore split at the end of
    each long whitespace run, so the run can be matched without backtracking.
    """
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    pattern = PRETOKENIZER_PATTERN.replace(
        "|[{space}]+(?!", "|[{space}]++$|[{space}]+(?!"
    ).format(**PRETOKENIZER_CLASSES)
    encoding = tiktoken.Encoding(
        vocabulary.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if len(text) < _LONG_TEXT_CHARS:
            return encoding.encode_ordinary(text)
        return list(
            chain.from_iterable(
                map(encoding.encode_ordinary, _AFTER_LONG_SPACE.split(text))
            )
        )

    is_partial_utf8 = np.zeros(encoding.n_vocab, bool)
    for token, rank in ranks.items():
        is_partial_utf8[rank] = token.decode(errors="ignore").encode() != token
    return Encoder(partial(map, encode), is_partial_utf8, word_prefix=" ")
