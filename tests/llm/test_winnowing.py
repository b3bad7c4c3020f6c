import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from faultline.llm.winnowing import (
    CHARACTERS,
    Winnowing,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    build_fingerprint_index,
)
from tests.comparison import assert_rows, collect_rows
from tests.helpers import get_executed_plan, make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)


def compute_reference_fingerprints(units, k, window_size):
    def update_hash(acc, unit):
        return ((acc << 1 | acc >> 63) & 2**64 - 1) ^ xxhash.xxh64_intdigest(
            unit.encode(), 42
        )

    kgram_hashes = [
        reduce(update_hash, units[start : start + k], 0)
        for start in range(max(len(units) - k + 1, bool(units)))
    ]
    signed_hashes = [
        hash_value - (hash_value >> 63 << 64) for hash_value in kgram_hashes
    ]
    windows = (
        range(len(kgram_hashes))[start : start + window_size]
        for start in range(max(len(kgram_hashes) - window_size + 1, bool(kgram_hashes)))
    )
    return [
        (position, signed_hashes[position])
        for position in sorted(
            {min(w, key=lambda p: (signed_hashes[p] >> 31, -p)) for w in windows}
        )
    ]


@pytest.mark.parametrize(
    ("winnowing", "units_of"),
    [
        (Winnowing(), str.split),
        (Winnowing(k=1, window=1), str.split),
        (
            Winnowing(k=25, window=30, unit=CHARACTERS),
            lambda text: "".join(text.split()),
        ),
    ],
)
def test_rolling_hash_fingerprints_match_reference(spark, winnowing, units_of):
    texts = [
        None,
        "",
        " \n",
        "same " * 60,
        "a b " * 40,
        *(generate_prose(n, n) for n in (*range(1, 40), 500)),
    ]
    expected = [
        (doc_id, *fingerprint)
        for doc_id, text in enumerate(texts)
        for fingerprint in compute_reference_fingerprints(
            units_of((text or "").lower()), winnowing.k, winnowing.window
        )
    ]
    assert_rows(
        build_fingerprint_index(
            fingerprint_documents(documents(spark, texts), winnowing)
        ),
        expected,
    )


def test_ties_resolve_to_rightmost_position(spark):
    index_df = build_fingerprint_index(
        fingerprint_documents(documents(spark, ["x " * 6]), Winnowing(k=2, window=3))
    )
    assert_rows(index_df.select("position"), [(2,), (3,), (4,)])


def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(spark):
    passage = " ".join(f"rare{i}" for i in range(12))
    offsets = random.Random(0).choices(range(90), k=40)
    texts = [
        f"{generate_prose(offset, doc_id)} {passage} {generate_prose(30, -doc_id)}"
        for doc_id, offset in enumerate(offsets)
    ]
    fingerprints_by_doc = [set() for _ in texts]
    for doc_id, position, hash_value in collect_rows(
        build_fingerprint_index(fingerprint_documents(documents(spark, texts)))
    ):
        fingerprints_by_doc[doc_id].add((position - offsets[doc_id], hash_value))
    assert set.intersection(*fingerprints_by_doc)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_prose(2000, 1)
    other_text = generate_prose(2000, 2)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    half_overlap_text = " ".join(
        split_words(text)[:1000] + split_words(other_text)[:1000]
    )
    pairs = [
        (text, text.upper()),
        (text, half_overlap_text),
        (text, other_text),
        (None, ""),
        (text, ""),
        (cjk_text, cjk_text[1:]),
    ]
    fingerprint_cols = (Winnowing().prints(F.col(name)) for name in "ab")
    scores = [
        score
        for (score,) in collect_rows(
            make_df(spark, "a string, b string", pairs).select(
                jaccard_similarity(*fingerprint_cols)
            )
        )
    ]
    assert scores == pytest.approx([1, 1 / 3, 0, 1, 0, 1], abs=0.04)


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    fingerprints_df = fingerprint_documents(make_edge_case_documents(spark)).select(
        "text", format_fingerprint(F.col("prints"))
    )
    rows = collect_rows(fingerprints_df)
    assert len(rows) == len(make_edge_case_rows()) and len(set(rows)) == len(
        {text for text, _ in rows}
    )
    assert all(
        bool(fingerprint) == bool(split_words(text)) for text, fingerprint in rows
    )
    assert "Python" not in get_executed_plan(fingerprints_df)
    assert fingerprint_documents(documents(spark, [])).isEmpty()
