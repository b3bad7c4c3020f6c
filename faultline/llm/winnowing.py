"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

Every k-gram of tokens is hashed, and the minimum of each sliding window of ``window`` hashes is kept with its
position. The selection depends only on the window's content, so two texts that share a passage of
``k + window - 1`` tokens are guaranteed to share a hash, and passages shorter than ``k`` tokens never match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.corpus import sanitize_text

# Thai, Lao, Burmese, Khmer, kana and Han, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"

WORDS = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
CHARACTERS = r"\S"

# Appending to an array copies it, so the rolling hash restarts after this many tokens.
_ROLL_LENGTH = 16

_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Winnowing:
    """A winnowing fingerprinter. The regex ``unit`` tokenizes the lower-cased text, e.g. ``WORDS`` or ``CHARACTERS``."""

    k: int = 5
    window: int = 8
    unit: str = WORDS

    def __post_init__(self):
        if not 1 <= self.k <= 64 or self.window < 1:
            raise ValueError("k must be from 1 to 64, and the window at least 1")

    def prints(self, text: Column) -> Column:
        """Return the fingerprint as an array of ``position`` (0-based token offset) and ``hash``, in text order.

        A text with fewer than ``k`` tokens is hashed whole, and one with too few hashes to fill a window yields
        their minimum. Null, empty or blank text yields an empty array. Runtime is linear in the text's length.
        """
        return _bind_once(self.gram_hashes(text), self._window_minima)

    def gram_hashes(self, text: Column) -> Column:
        """Return the hash of each k-gram of tokens."""
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(self.unit), 0
        )
        return _bind_once(
            F.transform(tokens, lambda token: F.xxhash64(token)), self._rolled
        )

    def _rolled(self, token_hashes: Column) -> Column:
        """Compute cyclic polynomial rolling hashes: rotate the previous hash, then XOR the outgoing and incoming tokens."""
        last_start = F.greatest(F.size(token_hashes) - self.k, F.lit(0))

        def append_next_hash(hashes: Column, position: Column) -> Column:
            overlap_hash = _rotate_left(F.element_at(hashes, -1), 1).bitwiseXOR(
                _rotate_left(token_hashes[position - 1], self.k)
            )
            return F.array_append(
                hashes, overlap_hash.bitwiseXOR(token_hashes[position + (self.k - 1)])
            )

        def hash_chunk(start: Column) -> Column:
            gram = F.slice(token_hashes, start + 1, self.k)
            first_hash = F.aggregate(
                gram,
                F.lit(0).cast("long"),
                lambda acc, x: _rotate_left(acc, 1).bitwiseXOR(x),
            )
            positions = F.sequence(
                start, F.least(start + (_ROLL_LENGTH - 1), last_start)
            )
            return F.aggregate(
                F.slice(positions, 2, _ROLL_LENGTH),
                F.array(first_hash),
                append_next_hash,
            )

        chunks = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_ROLL_LENGTH)), hash_chunk
        )
        return F.when(F.size(token_hashes) > 0, F.flatten(chunks)).otherwise(F.array())

    def _window_minima(self, hashes: Column) -> Column:
        """Select the minimum hash of each window, comparing the upper bits.

        The lower bits of the sort key hold the inverted position, so ties resolve to the rightmost hash.
        """

        def encode_sort_key(gram_hash: Column, position: Column) -> Column:
            return gram_hash.bitwiseOR(_POSITION_MASK) - position

        def decode_sort_key(sort_key: Column) -> Column:
            position = F.bitwise_not(sort_key).bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(position.alias("position"), hashes[position].alias("hash"))

        window_starts = F.sequence(
            F.lit(1), F.greatest(F.size(hashes) - (self.window - 1), F.lit(1))
        )
        minima = _bind_once(
            F.transform(hashes, encode_sort_key),
            lambda sort_keys: F.transform(
                window_starts,
                lambda start: F.array_min(F.slice(sort_keys, start, self.window)),
            ),
        )
        return F.when(
            F.size(hashes) > 0, F.transform(F.array_distinct(minima), decode_sort_key)
        ).otherwise(F.array())


def fingerprint_documents(
    docs: DataFrame,
    winnowing: Winnowing = Winnowing(),
    text_col: str = "text",
    output_col: str = "prints",
) -> DataFrame:
    """Add the fingerprint of the full text in ``text_col`` as ``output_col``, replacing any column of that name.

    Preserves the row count and needs no shuffle. Identical texts get identical fingerprints, and null or empty
    texts get an empty array.
    """
    return docs.withColumn(output_col, winnowing.prints(sanitize_text(text_col)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, from 0 to 1, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(left_hashes, right_hashes)),
        F.size(F.array_union(left_hashes, right_hashes)),
    )
    return F.coalesce(similarity, F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    pairs = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(
            ":", entry["position"].cast("string"), F.hex(entry["hash"])
        ),
    )
    return F.array_join(pairs, ",")


def build_fingerprint_index(fingerprinted_df: DataFrame) -> DataFrame:
    """Explode fingerprints into ``doc_id``, ``position`` and ``hash`` rows, for locating a passage by its hashes."""
    return fingerprinted_df.select("doc_id", F.inline("prints"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in ``func``."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
