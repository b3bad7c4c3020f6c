"""Linear-time byte-level BPE encoding, and decoding.

A token sequence equals the output of rank-ordered merging if and only if every adjacent pair is compatible:
encoding just the pair's bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). The encoder therefore never applies merges. It takes the longest Aho-Corasick match at
the current position, falls back to shorter tokens until one is compatible with the previous token, and
backtracks if none is. Encoding and decoding both run row by row, without a shuffle.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.corpus import sanitize_text
from faultline.llm.tasks import (
    Converter,
    BoundedCache,
    map_slices,
    list_offsets,
    unpack_int32_lists,
    with_struct_fields,
)
from faultline.llm.vocabularies import (
    PRETOKENIZER_CLASSES,
    PRETOKENIZER_PATTERN,
    Vocabulary,
)

_N_BYTES = 256
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(f"[^\\x00-{chr(_MAX_BMP_CODE_POINT)}]")


@dataclass(frozen=True)
class ByteLevelBpe:
    """Tokenizer lookup tables. Tokens are numbered by rank: the 256 bytes first, then the merges in order."""

    merges: list[tuple[int, int]]
    ids: list[int]
    special_ids: dict[str, int]
    spellings: dict[int, bytes]

    @classmethod
    def parse(cls, vocabulary: Vocabulary) -> ByteLevelBpe:
        """Parse a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(vocabulary.content)
        _validate_byte_level_config(config, vocabulary.name)
        char_to_byte = _byte_alphabet()
        ids = config["model"]["vocab"]
        ranks, merges = dict(char_to_byte), []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"In {vocabulary.name}, {left!r} + {right!r} is no new token made of earlier ones"
                )
            merges.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            ids[token]: bytes(map(char_to_byte.get, token))
            for token in ids.keys() - special_ids.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            merges,
            [ids[token] for token in sorted(ranks, key=ranks.get)],
            special_ids,
            id_to_bytes,
        )


def encode_documents(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Tokenize each document's full text into ``token_ids``, replacing any existing column of that name.

    Special tokens in the text map to their IDs, but none are inserted. Null or empty text yields an empty list.
    Each input row yields one output row. Time and memory are linear in text length, regardless of word length.
    """
    token_ids = map_slices(sanitize_text(), _encoder_factory(bpe), "array<int>")
    return with_struct_fields(docs, F.struct(token_ids.alias("token_ids")))


def decode_documents(encoded_docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Decode ``token_ids`` into the text column ``decoded``, replacing any existing column of that name.

    Special tokens are kept in the output. Null and unknown IDs are skipped, and a null list yields an empty string.
    Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    token_ids = F.coalesce(
        F.col("token_ids").cast("array<int>"), F.array().cast("array<int>")
    )
    return with_struct_fields(
        encoded_docs,
        F.struct(
            map_slices(token_ids, lambda: _Decoder(bpe).decode, "string").alias(
                "decoded"
            )
        ),
    )


def round_trip_documents(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python process per task instead of two."""
    create_encoder = _encoder_factory(bpe)

    def create_converter() -> Converter:
        encode = create_encoder()
        decode = _Decoder(bpe).decode

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = encode(texts)
            return pa.StructArray.from_arrays(
                [token_ids, decode(token_ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    return with_struct_fields(
        docs,
        map_slices(
            sanitize_text(), create_converter, "token_ids array<int>, decoded string"
        ),
    )


class BacktrackingEncoder:
    """Encodes one pre-tokenized piece. Bytes are stored as Latin-1 strings because the automaton requires strings."""

    def __init__(self, bpe: ByteLevelBpe):
        self._ids = bpe.ids
        self._parts = [None] * _N_BYTES + bpe.merges
        self._merged: dict[tuple[int, int], int] = {}
        token_texts = [chr(byte) for byte in range(_N_BYTES)]
        reachable = dict(zip(token_texts, range(_N_BYTES)))
        for token, pair in enumerate(bpe.merges, _N_BYTES):
            left, right = (token_texts[part] for part in pair)
            token_texts.append(left + right)
            # A token is unreachable if an earlier merge crosses the boundary between its two parts.
            if left in reachable and right in reachable and self._is_compatible(pair):
                reachable[left + right] = self._merged[pair] = token

        self._automaton = ahocorasick.Automaton()
        for token_text, token in reachable.items():
            self._automaton.add_word(token_text, (token, len(token_text) - 1))
        self._automaton.make_automaton()
        self._lengths = list(map(len, token_texts))
        self._next_shorter = [
            next(
                (
                    reachable[text[:end]]
                    for end in range(len(text) - 1, 0, -1)
                    if text[:end] in reachable
                ),
                None,
            )
            for text in token_texts
        ]
        self._compatible = BoundedCache(self._is_compatible)

    def encode(self, piece: str) -> list[int]:
        """Return token IDs. Each position is entered at most once, as only one compatible sequence ends there."""
        data = piece.encode().decode("latin-1")
        longest_match: list[int | None] = [None] * (len(data) + 1)
        for match_end, (token, offset) in self._automaton.iter(data):
            longest_match[match_end - offset] = token

        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        tokens, position, end, token = [], 0, len(data), longest_match[0]
        while position < end:
            if token is None:
                rejected_token = tokens.pop()
                position -= lengths[rejected_token]
                token = next_shorter[rejected_token]
            elif not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = next_shorter[token]
        return [self._ids[token] for token in tokens]

    def _is_compatible(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        left, right = pair
        rank_limit = sys.maxsize
        while self._merged.get((left, right), sys.maxsize) >= rank_limit:
            if left < _N_BYTES and right < _N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class _TextEncoder:
    def __init__(self, bpe: ByteLevelBpe, bmp_pattern: str, full_pattern: str):
        encode_piece = BacktrackingEncoder(bpe).encode
        self._packed_ids = BoundedCache(
            lambda piece: array("i", encode_piece(piece)).tobytes()
        )
        self._basic = re.compile(bmp_pattern)
        self._full = re.compile(full_pattern)
        self._special_ids = bpe.special_ids
        specials_by_length = sorted(bpe.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return unpack_int32_lists(list(map(self._encode_text, texts.to_pylist())))

    def _encode_text(self, text: str) -> bytes:
        # BMP-only character classes compile to bitmaps, which match several times faster.
        pattern = self._full if _NON_BMP_PATTERN.search(text) else self._basic
        parts = self._specials.split(text)
        parts[0::2] = [
            b"".join(map(self._packed_ids.__getitem__, pattern.findall(segment)))
            for segment in parts[0::2]
        ]
        parts[1::2] = [
            array("i", [self._special_ids[special]]) for special in parts[1::2]
        ]
        return b"".join(parts)


class _Decoder:
    """Decodes IDs using one buffer of token bytes and per-ID offsets. Unknown IDs map to an empty sentinel entry."""

    def __init__(self, bpe: ByteLevelBpe):
        self._unknown = max(bpe.spellings) + 1
        token_bytes = [
            bpe.spellings.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = np.cumsum([0, *map(len, token_bytes)])

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        src_offsets = self._offsets[ids]
        lengths = self._offsets[ids + 1] - src_offsets
        dst_offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self._bytes[
            np.repeat(src_offsets - dst_offsets[:-1], lengths)
            + np.arange(dst_offsets[-1])
        ].tobytes()
        row_offsets = dst_offsets[list_offsets(id_lists)]
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(row_offsets, row_offsets[1:])
        ]


def _encoder_factory(bpe: ByteLevelBpe) -> Callable[[], Converter]:
    patterns = _pretokenizer_pattern(_MAX_BMP_CODE_POINT), _pretokenizer_pattern(
        sys.maxunicode
    )
    return lambda: _TextEncoder(bpe, *patterns).encode


def _pretokenizer_pattern(max_code_point: int) -> str:
    char_classes = {}
    for name, unicode_class in PRETOKENIZER_CLASSES.items():
        code_points = _code_points(unicode_class)
        code_points = code_points[code_points <= max_code_point]
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        char_classes[name] = "".join(
            f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs
        )
    return PRETOKENIZER_PATTERN.format(**char_classes)


@cache
def _code_points(unicode_class: str) -> np.ndarray:
    """Return the class's code points according to ``tokenizers``, as regex engines differ in Unicode version."""
    candidates = "".join(
        regex.findall(unicode_class, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    class_filter = tokenizers.normalizers.Replace(
        tokenizers.Regex(f"[^{unicode_class}]+"), ""
    )
    return np.array([ord(char) for char in class_filter.normalize_str(candidates)])


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code points; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, _N_BYTES)]
    non_printable = sorted(set(range(_N_BYTES)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(code): byte for code, byte in enumerate(non_printable, _N_BYTES)
    }


def _validate_byte_level_config(config: dict, name: str) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
