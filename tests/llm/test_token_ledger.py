from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from faultline.llm.recipe import counting_vocabularies
from faultline.llm.token_ledger import TokenLedger, count_tokens
from faultline.llm.vocabularies import Vocabulary
from tests.comparison import assert_rows
from tests.helpers import make_df, stopped_before_commit_to
from tests.llm.corpora import documents, make_edge_case_documents, make_edge_case_rows


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def counts(spark, *rows):
    """Build a token count DataFrame from (doc_id, source, tokenizer_version, n_tokens) tuples."""
    schema = "doc_id bigint, source string, tokenizer_version string, n_tokens bigint, lang string, n_bytes bigint"
    return make_df(spark, schema, [(*row, "en", 0) for row in rows])


def ids(spark, *doc_ids):
    return make_df(spark, "doc_id bigint", list(zip(doc_ids)))


def totals(ledger):
    return ledger.totals().select("source", "tokenizer_version", "n_docs", "n_tokens")


def test_totals_match_reference_counts_on_edge_case_rows(spark, ledger):
    vocabulary = counting_vocabularies()[0]
    reference_tokenizer = Tokenizer.from_buffer(
        Vocabulary.read("byte_bpe_50k.json").content
    )
    reference_tokenizer.encode_special_tokens = True
    counts_by_group = defaultdict(list)
    for _, text, lang, source, _ in make_edge_case_rows():
        counts_by_group[source, lang].append(
            (
                1,
                len(reference_tokenizer.encode(text or "").ids),
                len((text or "").encode()),
            )
        )
    ledger.commit(
        0, inserted=count_tokens(make_edge_case_documents(spark), [vocabulary])
    )
    assert_rows(
        ledger.totals(),
        [
            (*group_key, vocabulary.version, *map(sum, zip(*rows)))
            for group_key, rows in counts_by_group.items()
        ],
    )


def test_encoding_long_whitespace_runs_matches_reference_tokenizer():
    text = "a" + " " * 1_100_000 + "b" + "\n" * 1501 + "c  "
    reference_tokenizer = Tokenizer.from_buffer(
        Vocabulary.read("byte_bpe_50k.json").content
    )
    assert list(counting_vocabularies()[0].encoder().encode([text])) == [
        reference_tokenizer.encode(text).ids
    ]


def test_deletes_and_upserts_update_totals(spark, ledger):
    initial_rows = [
        (1, "a", "v1", 10),
        (1, "a", "v1", 10),
        (1, "a", "v2", 8),
        (2, "b", "v1", 5),
        (None, None, "v1", 3),
    ]
    ledger.commit(0, inserted=counts(spark, *initial_rows))
    ledger.commit(
        1,
        revised=counts(spark, (1, "c", "v1", 7), (3, "c", "v1", 1)),
        deleted=ids(spark, 2, 2, 99),
    )
    assert_rows(
        totals(ledger), [("c", "v1", 2, 8), ("a", "v2", 1, 8), (None, "v1", 1, 3)]
    )
    ledger.commit(
        5, revised=counts(spark, (1, "c", "v1", 4)), deleted=ids(spark, 1, 2, None)
    )
    assert_rows(totals(ledger), [("c", "v1", 2, 5)])


@pytest.mark.parametrize("table_name", ["journal", "totals"])
def test_commit_is_idempotent_across_failures_and_replays(
    spark, tmp_path, ledger, table_name
):
    batch_df = counts(spark, (1, "a", "v1", 10))
    with stopped_before_commit_to(table_name):
        ledger.commit(0, inserted=batch_df)
    assert totals(ledger).isEmpty()
    restarted_ledger = TokenLedger(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 0, 1):
        restarted_ledger.commit(batch_id, inserted=batch_df)
    assert_rows(totals(ledger), [("a", "v1", 2, 20)])


def test_empty_batches_leave_totals_unchanged(spark, ledger):
    ledger.commit(
        0, inserted=count_tokens(documents(spark, []), counting_vocabularies())
    )
    ledger.commit(1)
    assert ledger.totals().isEmpty()


def test_vocabulary_version_depends_on_content():
    assert (
        Vocabulary("a.model", b"one").version != Vocabulary("a.model", b"two").version
    )
