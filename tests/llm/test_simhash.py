import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from faultline.llm.simhash import (
    cheapest_codes,
    spanning_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    add_conflicting_columns,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(rng, bits, n_flips, bit_positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(bit_positions, n_flips))


@pytest.mark.parametrize(
    ("distance", "segments"), [(4, 3), (4, 2), (3, 4), (1, 1), (0, 3)]
)
def test_spanning_edge_components_match_brute_force(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = {
        to_signed_int64(flip_random_bits(rng, centre, n_flips))
        for centre in centres
        for n_flips in (0, distance, distance + 1)
    }
    edges = collect_rows(
        spanning_edges(
            make_df(spark, "fingerprint bigint", list(zip(fingerprints))),
            distance,
            segments,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_tiled_comparison_of_large_bucket_preserves_components(spark):
    rng = random.Random(0)
    fingerprints = {
        to_signed_int64(flip_random_bits(rng, 2**63, 6, range(22))) for _ in range(300)
    }
    edges = collect_rows(
        spanning_edges(
            make_df(spark, "fingerprint bigint", list(zip(fingerprints))),
            2,
            tile_size=40,
        )
    )
    components = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 2)
    )
    assert (
        find_connected_components(fingerprints, edges) == components
        and 100 < len(set(components.values())) < 280
    )


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    edges = collect_rows(spanning_edges(spark.range(1024).toDF("fingerprint"), 4))
    assert len(set(find_connected_components(range(1024), edges).values())) == 1
    assert len(edges) < len(find_pairs_within_hamming_distance(range(1024), 4)) / 20


@pytest.mark.parametrize(
    ("n_fingerprints", "n_copies"), [(300_000_000, 34), (500_000_000, 235)]
)
def test_replication_factor_increases_with_corpus_size(spark, n_fingerprints, n_copies):
    codes = cheapest_codes(4, n_fingerprints)
    measured_copies = (
        spark.range(5000)
        .agg(F.avg(sum(F.size(code.anchors(F.xxhash64("id"))) for code in codes)))
        .first()[0]
    )
    assert [measured_copies, sum(code.mean_copies for code in codes)] == pytest.approx(
        [n_copies] * 2, abs=1
    )


@pytest.fixture
def rows_with_near_copies():
    original = generate_prose(3000, 77)
    return [
        *make_edge_case_rows(),
        *(
            (300 - n, f"{original} {'postscript ' * n}", "en", "web", 0)
            for n in range(5)
        ),
    ]


def test_near_duplicate_groups_match_brute_force_on_edge_case_rows(
    spark, rows_with_near_copies
):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text))
        for doc_id, text, *_ in rows_with_near_copies
    ]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    docs_df = add_conflicting_columns(table(spark, rows_with_near_copies))
    assert_rows(
        near_duplicate_groups(docs_df).drop("key", "keeper"),
        [(*row, get_min_doc_id(row[1])) for row in doc_fingerprints],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(get_min_doc_id(min(component)),) for component in set(components.values())],
    )
    assert {get_min_doc_id(fingerprint) for fingerprint in fingerprints[-5:]} == {
        296
    } and len(set(fingerprints[-5:])) > 1


def test_deduplicates_heavily_repeated_texts_and_rows_without_broadcast(
    spark, tight_limits
):
    first, second, third = (
        (doc_id, generate_prose(40, seed), "en", None, 0)
        for seed, doc_id in enumerate((1, None, 2))
    )
    duplicates = [(doc_id, *first[1:]) for doc_id in range(10, 300)]
    docs_df = table(
        spark, [first, *duplicates * 2, *[second] * 500, third]
    ).repartition(3)
    assert_rows(drop_near_duplicates(docs_df), [first, second, third])


def test_empty_input_returns_empty_output(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
