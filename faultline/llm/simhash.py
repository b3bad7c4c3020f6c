"""Near-duplicate detection using SimHash fingerprints and anchor points.

Anchors are the codewords of a covering code, so every fingerprint has a home anchor within the covering radius.
Each fingerprint is replicated to all anchors within that radius plus the distance threshold. By the triangle
inequality, these include the home anchors of all its neighbours (Afrati et al., "Fuzzy joins using MapReduce", 2012).

Over all 64 bits this would need about 100,000 replicas per fingerprint. However, two fingerprints with a small
Hamming distance have an even smaller distance in at least one segment. Each segment therefore gets its own code and
a share of the threshold, which needs only a few dozen replicas and still finds every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.corpus import (
    document_key,
    join_distinct_documents,
    sanitize_text,
    exclude_documents,
)
from faultline.llm.tasks import map_elements, list_offsets
from faultline.operators.expand import pickle_by_value
from faultline.operators.graph import connected_components
from faultline.operators.joins import join_lookup, skew_join, with_group_aggregates
from faultline.operators.sizing import repartition_for_parallelism
from faultline.workspace import materialize

_BITS = 64
_HASH_SEED = 42
_MAX_SEGMENTS = 8

# Replicating a fingerprint to an anchor costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 250

# Number of fingerprint pairs a task holds in memory at once.
_PAIRS_PER_STEP = 1 << 19


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    tile_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``keeper`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    lowest id in the connected component, and is null only if none of its documents has an id. ``keeper`` is the key
    of the component's canonical document. Null and empty texts have fingerprint 0 and are matched like any other.
    Extra columns are ignored, and empty input gives empty output.

    Fingerprints are deduplicated before the search. See ``spanning_edges`` for ``segments`` and ``tile_size``,
    which do not affect the result.
    """
    fingerprint = map_elements(
        sanitize_text(), partial(simhash, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select(document_key(docs).alias("key"), fingerprint.alias("fingerprint"))
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        spanning_edges(distinct_fingerprints, max_distance, segments, tile_size)
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = with_group_aggregates(
        labelled, ["component"], keeper=F.min("first")["key"]
    ).select("fingerprint", "keeper")
    return skew_join(doc_fingerprints, canonical_keys, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "key",
        "keeper",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id, unchanged, from each of the ``near_duplicate_groups``.

    Ties on id are broken by content hash, and identical rows are reduced to one. Texts are not shuffled if the keys
    of the dropped rows are small enough to broadcast.
    """
    groups = near_duplicate_groups(docs, **options)
    key_counts = groups.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    duplicates = materialize(key_counts.filter(~F.col("stays") | (F.col("count") > 1)))
    unique_docs = exclude_documents(docs, duplicates.select("key"))
    repeated_keys = duplicates.filter("stays").select("key")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(
            join_distinct_documents(docs, repeated_keys).select("document.*")
        )
    )


def simhash(text: str, shingle_words: int = 4) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer: the bits set in more than half of its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    hashed as a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@dataclass(frozen=True)
class SegmentCode:
    """Covering code for finding pairs within distance ``threshold`` in the ``length`` bits starting at ``start``.

    The anchors form a Hamming code, lengthened by repeating columns of its parity-check matrix. Every nonzero
    syndrome corresponds to a single-bit flip, so the covering radius is 1.
    """

    start: int
    length: int
    threshold: int

    @property
    def n_anchors(self) -> int:
        return 1 << (self.length - self._n_checks)

    @property
    def mean_copies(self) -> float:
        return sum(
            math.comb(self.length, n_bits) for n_bits in range(self.threshold + 2)
        ) / (1 << self._n_checks)

    def anchors(self, fingerprint: Column) -> Column:
        """Return all anchors within distance ``threshold`` + 1 of the fingerprint's segment, home anchor first."""
        segment_bits = fingerprint.bitwiseAND(self._mask(range(self.length)))
        syndrome = F.lit(0)
        for check in range(self._n_checks):
            parity_mask = self._mask(
                bit for bit in range(self.length) if self._syndrome(bit) >> check & 1
            )
            syndrome += F.shiftleft(
                F.bit_count(fingerprint.bitwiseAND(parity_mask)) % 2, check
            )
        flip_masks = F.from_json(
            F.lit(str(self._flips_by_syndrome())), "array<array<long>>"
        )[syndrome]
        return F.transform(flip_masks, lambda mask: segment_bits.bitwiseXOR(mask))

    def _flips_by_syndrome(self) -> list[list[int]]:
        """Group bit-flip masks by syndrome. A mask maps a segment to an anchor if and only if their syndromes match."""
        flip_masks: list[list[int]] = [[] for _ in range(1 << self._n_checks)]
        for n_bits in range(self.threshold + 2):
            for bits in combinations(range(self.length), n_bits):
                flip_masks[reduce(xor, map(self._syndrome, bits), 0)].append(
                    self._mask(bits)
                )
        return flip_masks

    @property
    def _n_checks(self) -> int:
        return (self.length + 1).bit_length() - 1

    def _syndrome(self, bit: int) -> int:
        return bit % ((1 << self._n_checks) - 1) + 1

    def _mask(self, bits) -> int:
        unsigned = sum(1 << (self.start + bit) for bit in bits)
        return int.from_bytes(unsigned.to_bytes(8), signed=True)


def segment_codes(max_distance: int, segments: int) -> list[SegmentCode]:
    """Build segment codes such that any pair within ``max_distance`` is within the threshold of at least one segment.

    Segments with a higher threshold get more bits, which keeps the load per anchor similar across segments.
    """
    if max_distance < 0 or not 1 <= segments <= _MAX_SEGMENTS:
        raise ValueError(
            f"The distance must not be negative, and there must be 1 to {_MAX_SEGMENTS} segments"
        )
    segments = min(segments, max_distance + 1)
    thresholds = [(max_distance - index) // segments for index in range(segments)]
    cumulative_weights = np.cumsum([0, *(threshold + 4 for threshold in thresholds)])
    bounds = (_BITS * cumulative_weights // cumulative_weights[-1]).tolist()
    return [
        SegmentCode(start, end - start, threshold)
        for (start, end), threshold in zip(pairwise(bounds), thresholds)
    ]


def cheapest_codes(max_distance: int, n_fingerprints: int) -> list[SegmentCode]:
    """Return the segment codes with the lowest estimated cost.

    The number of segments is capped so that splitting never lowers the first segment's threshold below 1.
    """

    def estimate_cost(codes: list[SegmentCode]) -> float:
        return sum(
            code.mean_copies * (_COMPARISONS_PER_COPY + n_fingerprints / code.n_anchors)
            for code in codes
        )

    max_segments = min(max_distance // 2 + 1, _MAX_SEGMENTS)
    return min(
        (
            segment_codes(max_distance, segments)
            for segments in range(1, max_segments + 1)
        ),
        key=estimate_cost,
    )


def spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    tile_size: int = 4096,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint pairs within ``max_distance``.

    Tasks emit a spanning forest of the pairs they find, so large clusters of near-duplicates produce few edges. An
    anchor with more than ``tile_size`` members is split into tiles of about that size, which are compared separately.

    Fewer ``segments`` means more replication but fewer comparisons. At distance 4, three segments replicate each
    fingerprint 34 times and compare it with 1 in 7,600 of the others; two replicate it 235 times and compare it with
    1 in 1.2 million. The default is the cheapest option, which is two above about 400 million distinct fingerprints.
    """
    codes = (
        segment_codes(max_distance, segments)
        if segments
        else cheapest_codes(max_distance, distinct_fingerprints.count())
    )
    anchors = F.array(*(code.anchors(F.col("fingerprint")) for code in codes))
    replicas = (
        repartition_for_parallelism(
            distinct_fingerprints.select("fingerprint"), "fingerprint"
        )
        .select("fingerprint", F.posexplode(anchors).alias("segment", "anchors"))
        .select(
            "fingerprint", "segment", F.posexplode("anchors").alias("rank", "anchor")
        )
        .select(
            "fingerprint", "segment", "anchor", (F.col("rank") == 0).alias("is_home")
        )
    )
    tile_keys = ["segment", "anchor", "row", "column"]
    tiles = (
        repartition_for_parallelism(_assign_tiles(replicas, tile_size), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.collect_list(F.when(F.col("is_resident"), F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(F.col("is_visitor"), F.col("fingerprint"))).alias(
                "visitors"
            ),
        )
        .filter(
            (F.size("residents") > 0)
            & (F.array_min("residents") < F.array_max("visitors"))
        )
    )
    find_edges = pickle_by_value(partial(_spanning_forests, max_distance))
    return tiles.select("residents", "visitors").mapInArrow(
        find_edges, "a long, b long"
    )


def _assign_tiles(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Partition each anchor's comparisons into a grid of tiles to limit skew.

    Each fingerprint at its home anchor is replicated across one grid row as the left side (``is_resident``). Every
    member of the anchor is replicated across one grid column as the right side (``is_visitor``).
    """
    n_rows, n_columns = (
        F.ceil(n / tile_size) for n in (F.count_if("is_home"), F.count("*"))
    )
    grids = replicas.groupBy("segment", "anchor").agg(
        n_rows.alias("n_rows"), n_columns.alias("n_columns")
    )
    skewed_anchors = materialize(grids.filter(F.col("n_columns") > 1))
    n_rows, n_columns = (F.greatest(name, F.lit(1)) for name in ("n_rows", "n_columns"))
    assigned_row, assigned_column = (
        F.pmod(F.xxhash64("fingerprint"), n) for n in (n_rows, n_columns)
    )
    is_left_side = F.col("is_home") & (F.col("row") == assigned_row)
    grid_columns = F.when(is_left_side, F.sequence(F.lit(0), n_columns - 1)).otherwise(
        F.array(assigned_column)
    )
    return (
        join_lookup(replicas, skewed_anchors, ["segment", "anchor"], "left")
        .withColumn("row", F.explode(F.sequence(F.lit(0), n_rows - 1)))
        .withColumn("column", F.explode(grid_columns))
        .withColumns(
            {
                "is_resident": is_left_side,
                "is_visitor": F.col("column") == assigned_column,
            }
        )
    )


def _spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        nodes = np.union1d(*(members.flatten().to_numpy() for members in tiles.columns))
        parents = np.arange(len(nodes))
        for left, right in _close_pairs(*tiles.columns, max_distance):
            _union(parents, np.searchsorted(nodes, left), np.searchsorted(nodes, right))
        has_parent = parents != np.arange(len(nodes))
        yield pa.record_batch(
            {
                "a": nodes[_find_roots(parents, parents[has_parent])],
                "b": nodes[has_parent],
            }
        )


def _close_pairs(
    left_lists: pa.Array, right_lists: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's left-right fingerprint pairs within ``max_distance``, comparing in chunks to bound memory."""
    left_values = left_lists.flatten().to_numpy()
    right_values = right_lists.flatten().to_numpy()
    left_sizes = np.diff(list_offsets(left_lists))
    right_offsets = list_offsets(right_lists)
    starts = np.repeat(right_offsets[:-1], left_sizes)
    counts = np.repeat(np.diff(right_offsets), left_sizes)
    chunk_ids = np.cumsum(counts, dtype=np.int64) // _PAIRS_PER_STEP
    for chunk in np.split(
        np.arange(len(left_values)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        n_pairs = counts[chunk]
        left = np.repeat(left_values[chunk], n_pairs)
        right = right_values[
            np.repeat(starts[chunk] - (np.cumsum(n_pairs) - n_pairs), n_pairs)
            + np.arange(len(left))
        ]
        matches = np.flatnonzero(
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        yield left[matches], right[matches]


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path compression to ``parents`` in place."""
    while not np.array_equal(
        node_parents := parents[nodes], grandparents := parents[node_parents]
    ):
        parents[nodes] = grandparents
    return node_parents
