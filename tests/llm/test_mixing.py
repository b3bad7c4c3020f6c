from collections import Counter

import pyarrow.parquet as pq
import pytest

from faultline.llm.mixing import cycled_weights, mix_sources
from faultline.llm.recipe import training_mix
from tests.comparison import assert_rows, collect_rows
from tests.helpers import make_df, settings
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    table,
    split_words,
)


def compute_redistributed_targets(sizes, weights, budget, max_epochs):
    capped_sources = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped_sources
        )
        uncapped_sources = sizes.keys() - capped_sources
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        if not (
            sources_over_cap := {
                source
                for source in targets
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets | {
                source: float(max_epochs * sizes[source]) for source in capped_sources
            }
        capped_sources |= sources_over_cap


def make_weights_df(spark, **weights):
    return make_df(spark, "source string, weight double", list(weights.items()))


@pytest.fixture
def even_corpus(spark):
    return table(
        spark,
        [
            (doc_id, "w " * (5 + doc_id % 9), "en", "abc"[doc_id % 3], 0)
            for doc_id in range(900)
        ],
    )


def test_each_source_meets_token_target_on_edge_case_corpus(spark):
    sizes = Counter()
    for _, text, _, source, _ in make_edge_case_rows():
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(
        sizes, {"": 3, "Web": 1, "web": 2, "é": 3, None: 1}, 1.5, 2
    )
    usage = collect_rows(training_mix(make_edge_case_documents(spark)).usage())
    assert_rows(
        [row[:4] for row in usage],
        [
            (doc_id, len(split_words(text)), sizes[source], targets[source])
            for doc_id, text, _, source, _ in make_edge_case_rows()
        ],
    )
    assert all(
        0 <= sampled_tokens <= 2 * size for _, size, _, _, sampled_tokens, *_ in usage
    )
    for source, target in targets.items():
        assert sum(row[4] for row in usage if row[5] == source) == pytest.approx(
            target, abs=0.5
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert_rows(
            training_mix(table(spark, make_edge_case_rows()[::-1])).usage(), usage
        )


def test_blocks_are_full_and_schedule_prefixes_match_source_weights(spark, even_corpus):
    mix = mix_sources(
        even_corpus, make_weights_df(spark, a=5.0, b=2.0, c=1.0), block_tokens=16
    )
    tokens_by_slot, source_by_slot = Counter(), {}
    chunks = collect_rows(mix.pieces.select("slot", "position", "n_tokens", "source"))
    for slot, position, n_tokens, source in sorted(chunks):
        assert (
            position == tokens_by_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        tokens_by_slot[slot] += n_tokens
    assert sum(n_tokens != 16 for n_tokens in tokens_by_slot.values()) <= 3

    blocks_per_source = Counter()
    for n_slots, source in enumerate(source_by_slot.values(), 1):
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[name] - n_slots * weight / 8) < 4
            for name, weight in zip("abc", (5, 2, 1))
        )


def test_arrange_shuffles_documents_and_excludes_unweighted_sources(spark, even_corpus):
    mix = mix_sources(
        even_corpus,
        make_weights_df(spark, a=1.0, b=0.0),
        budget=5,
        max_epochs=2,
        block_tokens=64,
    )
    doc_ids = [row[0] for row in collect_rows(mix.arrange(even_corpus))]
    assert sorted(doc_ids[:300]) == sorted(doc_ids[300:]) == list(range(0, 900, 3))
    assert doc_ids[:300] not in (doc_ids[300:], sorted(doc_ids[:300]))


def test_output_files_are_balanced_and_in_schedule_order(spark, even_corpus, tmp_path):
    mix = mix_sources(
        even_corpus, make_weights_df(spark, a=5.0, b=2.0, c=1.0), block_tokens=16
    )
    mix.arrange(even_corpus).write.parquet(str(tmp_path / "mixed"))
    ids_by_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(tmp_path.glob("mixed/*.parquet"))
    ]
    first_chunks = sorted(
        collect_rows(
            mix.pieces.filter("first_token = 0").select(
                "slot", "position", "doc_id", "read", "size"
            )
        )
    )
    assert sum(ids_by_file, []) == [
        doc_id
        for _, _, doc_id, tokens_read, size in first_chunks
        if 2 * tokens_read >= size
    ]
    assert len(ids_by_file) > 1 and max(map(len, ids_by_file)) < 1.2 * min(
        map(len, ids_by_file)
    )


def test_weights_cycle_over_many_sources_in_code_point_order(spark):
    sources = sorted([*(f"s{i}" for i in range(200)), "￿", "😀", "Z"]) + [None]
    docs_df = table(spark, [(0, "", "en", source, 0) for source in reversed(sources)])
    assert_rows(
        cycled_weights(docs_df, (3, 1, 2)),
        [(source, (3.0, 1.0, 2.0)[rank % 3]) for rank, source in enumerate(sources)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert_rows(
        training_mix(table(spark, rows)).usage().select("target", "taken"),
        [(0.0, 0)] * len(rows),
    )
