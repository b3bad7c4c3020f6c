"""Tests for the co-trained quality classifier. The low-quality texts are synthetic."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from faultline.llm.corpus import Corpus
from faultline.llm.cotraining import (
    CoTraining,
    classify_documents,
    co_train,
    drop_rejected,
    with_scores,
)
from faultline.llm.recipe import acceptance_labels
from faultline.llm.views import document_views
from faultline.workspace import materialize
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    table,
    split_words,
)

SINGLE_EXCHANGE_CONFIG = CoTraining(exchanges=1)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label boolean")


def test_predicts_held_out_labels_with_calibrated_scores(spark, data_root):
    corpus = Corpus(spark, str(data_root / "sf0.1"))
    labels_df = acceptance_labels(corpus.labels)
    is_held_out = F.col("doc_id") % 3 == 0
    predictions_df = classify_documents(
        corpus.documents, labels_df.filter(~is_held_out)
    ).join(labels_df.filter(is_held_out), "doc_id")
    rows = predictions_df.collect()
    assert mean((row.quality_score >= 0.5) == row.quality for row in rows) > 0.98
    assert mean(row.kept for row in rows if row.quality and row.civility) > 0.98
    assert mean(row.kept for row in rows if not row.civility) < 0.1
    assert mean(row.quality_score - row.quality for row in rows) == pytest.approx(
        0, abs=0.02
    )


def test_pseudo_label_exchange_learns_features_absent_from_labelled_data(spark):
    def make_rows(first_id, count, source, marker):
        return [
            (n, f"{generate_prose(60, n)} {marker}", "en", source, 0)
            for n in range(first_id, first_id + count)
        ]

    labelled = make_rows(0, 150, "library", "regards") + make_rows(
        200, 150, "spamfarm", "jackpot"
    )
    unlabelled = make_rows(400, 150, "library", "regards") + make_rows(
        600, 150, "spamfarm", "lottery"
    )
    features_df = materialize(
        document_views(table(spark, labelled + unlabelled), ["source"])
    )
    labels_df = make_labels_df(
        spark, [(row[0], row[3] == "library") for row in labelled]
    )
    test_df = document_views(
        table(
            spark,
            make_rows(900, 1, "new", "lottery") + make_rows(900, 1, "new", "weather"),
        ),
        ["source"],
    )

    def train_and_score(exchanges):
        model = co_train(features_df, labels_df, CoTraining(exchanges=exchanges))
        return [
            score
            for (score,) in collect_rows(
                with_scores(test_df, score=model).select("score")
            )
        ]

    baseline_scores = train_and_score(exchanges=0)
    cotrained_scores = train_and_score(exchanges=2)
    assert baseline_scores[0] == pytest.approx(baseline_scores[1])
    assert cotrained_scores[0] < 0.1 < cotrained_scores[1]


def test_generalizes_to_unseen_word_forms(spark):
    texts = [
        f"{generate_prose(60, n)} {'grumbl' if n % 4 == 0 else 'whistl'}{n}"
        for n in range(200)
    ]
    unseen_texts = [
        f"{generate_prose(60, 200)} {word}" for word in ("grumbling", "whistling")
    ]
    labels_df = make_labels_df(spark, [(n, n % 4 != 0) for n in range(200)])
    predictions_df = classify_documents(
        documents(spark, texts + unseen_texts), labels_df, CoTraining(exchanges=0)
    )
    assert_rows(
        predictions_df.filter("doc_id >= 200").select("doc_id", "kept"),
        [(200, False), (201, True)],
    )


def test_drops_only_blank_texts_without_valid_labels(spark):
    labels_df = make_labels_df(
        spark, [(None, False), (100, None), (101, True), (101, False), (-5, False)]
    )
    docs_df = make_edge_case_documents(spark)
    expected = [
        (doc_id, bool(split_words(text)), 0.5)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows(
        classify_documents(docs_df, labels_df, SINGLE_EXCHANGE_CONFIG), expected
    )
    accepted_df = drop_rejected(docs_df, labels_df, SINGLE_EXCHANGE_CONFIG)
    assert accepted_df.columns == docs_df.columns
    assert_rows(
        accepted_df.select(*docs_df.columns[:5]),
        [row for row in make_edge_case_rows() if split_words(row[1])],
    )


def test_single_class_labels_reject_no_documents(spark):
    docs_df = documents(spark, [generate_prose(80, seed) for seed in range(20)])
    assert (
        drop_rejected(
            docs_df,
            make_labels_df(spark, [(doc_id, True) for doc_id in range(10)]),
            SINGLE_EXCHANGE_CONFIG,
        ).count()
        == 20
    )


def test_empty_input_returns_empty_output(spark):
    assert classify_documents(
        documents(spark, []), make_labels_df(spark, []), SINGLE_EXCHANGE_CONFIG
    ).isEmpty()
