import hashlib
import json
import sys
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultline.llm.bpe import (
    BacktrackingEncoder,
    ByteLevelBpe,
    decode_documents,
    encode_documents,
)
from faultline.llm.corpus import Corpus
from faultline.llm.queries import bpe_round_trip
from faultline.llm.recipe import training_tokenizer
from faultline.llm.vocabularies import Vocabulary
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_documents


@pytest.fixture(scope="module")
def bpe():
    return training_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(Vocabulary.read("byte_bpe_50k.json").content)


def assert_matches_reference_tokenizer(docs_df, bpe, reference_tokenizer):
    rows = collect_rows(
        decode_documents(encode_documents(docs_df, bpe), bpe).select(
            "text", "token_ids", "decoded"
        )
    )
    assert len(rows) == docs_df.count()
    for text, token_ids, decoded in rows:
        assert (
            token_ids
            == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == (text or "")


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(spark, bpe, library):
    assert_matches_reference_tokenizer(make_edge_case_documents(spark), bpe, library)


def test_sample_document_digests_match_reference_tokenizer(spark, data_root, library):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in collect_rows(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    ):
        token_ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows(bpe_round_trip(spark, data_dir), expected)


def test_unicode_pretokenization_matches_reference_tokenizer(spark, bpe, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points[start::8])
        for start in range(8)
    ]
    assert_matches_reference_tokenizer(
        documents(spark, [*texts, "=" * 5000 + "-" * 333, " " * 999 + "\n\n x"]),
        bpe,
        library,
    )


def test_empty_input_returns_empty_output(spark, bpe, library):
    assert_matches_reference_tokenizer(documents(spark, []), bpe, library)


def test_decoding_invalid_token_sequences_matches_reference_tokenizer(
    spark, bpe, library
):
    sequences = [[127], [47249, 64], [222, 222, 50256], [64, 99_999, 65], []]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "token_ids array<int>"
    )
    decoded = [
        text
        for (text,) in collect_rows(decode_documents(encoded_df, bpe).select("decoded"))
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]


def apply_merges_by_rank(text, merges):
    tokens = list(text.encode())
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        rank, index = min(candidates)
        tokens[index : index + 2] = [256 + rank]
    return tokens


@settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=5),
)
def test_backtracking_matches_rank_order_merging_for_random_merges(rng, texts):
    id_to_token = {ord("a"): "a", ord("b"): "b"}
    merges = []
    for _ in range(15):
        left, right = (rng.choice(list(id_to_token)) for _ in range(2))
        if id_to_token[left] + id_to_token[right] not in id_to_token.values():
            id_to_token[256 + len(merges)] = id_to_token[left] + id_to_token[right]
            merges.append((left, right))
    encoder = BacktrackingEncoder(
        ByteLevelBpe(merges, list(range(256 + len(merges))), {}, {})
    )
    for text in texts:
        assert encoder.encode(text) == apply_merges_by_rank(text, merges)


def test_parse_ignores_truncation_and_rejects_unsupported_tokenizers(bpe):
    config = json.loads(Vocabulary.read("byte_bpe_50k.json").content) | {
        "truncation": {"max_length": 4}
    }
    assert (
        ByteLevelBpe.parse(Vocabulary("short.json", json.dumps(config).encode())) == bpe
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelBpe.parse(Vocabulary.read("word_bpe_49k.json"))
