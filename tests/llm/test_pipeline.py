import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from faultline.llm.corpus import Corpus
from faultline.llm.vocabularies import Vocabulary
from faultline.workspace import materialize
from tests.comparison import collect_rows
from tests.helpers import make_df
from tests.llm.corpora import make_edge_case_documents, split_words


def test_each_stage_transforms_previous_stage_output(spark, data_root):
    corpus = Corpus(spark, str(data_root / "sf0.01"))
    stage_dfs = [corpus.documents]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage_dfs[-1].dtypes == corpus.documents.dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus.folder)))
    raw, accepted, deduplicated, masked, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    outcome_counts = Counter(
        (quality, toxic, doc_id in dict(accepted))
        for doc_id, quality, toxic in collect_rows(corpus.labels)
    )
    assert (
        outcome_counts[1, 0, True] > 30 * outcome_counts[1, 0, False]
        and outcome_counts[0, 0, False] > 10 * outcome_counts[0, 0, True]
    )
    assert set(deduplicated) < set(accepted) < set(raw)
    assert (
        len({text for _, text in deduplicated})
        == len(deduplicated)
        > 0.85 * len(accepted)
    )
    assert dict(masked).keys() == dict(deduplicated).keys()
    assert [
        any(re.search(r"\w@\w", text) for _, text in rows)
        for rows in (deduplicated, masked)
    ] == [True, False]
    assert set(mixed) < set(masked) and set(Counter(mixed).values()) == {1, 2}
    n_mixed_words, n_masked_words = (
        sum(len(split_words(text)) for _, text in rows) for rows in (mixed, masked)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_masked_words, rel=0.02)

    reference_tokenizer = Tokenizer.from_buffer(
        Vocabulary.read("byte_bpe_50k.json").content
    )
    decoded = [
        (doc_id, reference_tokenizer.decode(ids))
        for doc_id, ids in collect_rows(stage_dfs[-1].select("doc_id", "token_ids"))
    ]
    assert sorted(decoded) == sorted(mixed)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, is_empty):
    docs_df = make_edge_case_documents(spark)
    (docs_df.limit(0) if is_empty else docs_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, quality bigint, toxic bigint",
        [(101, 1, 0), (102, None, None), (None, 0, 1)],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    token_counts = [
        n
        for (n,) in collect_rows(
            corpus_pipeline.run(spark, str(tmp_path)).select("n_tokens")
        )
    ]
    assert all(token_counts) and (not token_counts) == is_empty
