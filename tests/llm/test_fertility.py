"""Tests for the quality rules. The garbled and low-quality texts are synthetic."""

import math
import random
from collections import Counter
from itertools import permutations

import sentencepiece

from faultline.llm.corpus import Corpus
from faultline.llm.fertility import (
    QualityRules,
    apply_quality_rules,
    compute_document_metrics,
)
from faultline.llm.queries import fertility_rules
from faultline.llm.recipe import measuring_vocabularies
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    table,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_metrics_for_edge_case_rows(spark):
    result_df = apply_quality_rules(
        make_edge_case_documents(spark), measuring_vocabularies()
    )
    assert_rows(
        result_df.select(*BASE_METRIC_COLUMNS),
        [
            (doc_id, *compute_base_metrics(text))
            for doc_id, text, *_ in make_edge_case_rows()
        ],
    )
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_token_metrics_match_reference_tokenizer(spark):
    text = "The ᚠᚢᚦ runes and the river 🦜"
    vocabulary = measuring_vocabularies()[0]
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    token_ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(token_ids) * math.log2(n / len(token_ids))
        for n in Counter(token_ids).values()
    )
    metrics_df = compute_document_metrics(documents(spark, [text]), [vocabulary])
    collision_flags = [
        True,
        *(left == right for left, right in permutations(token_ids, 2)),
    ]
    assert_rows(
        metrics_df.select("collision_entropy"),
        [(math.log2(len(collision_flags) / sum(collision_flags)),)],
    )
    assert_rows(
        metrics_df.select("chars_per_token", "fallback_share", "token_entropy"),
        [
            (
                len(text.replace(" ", "")) / len(token_ids),
                sum(map(tokenizer.is_byte, token_ids)) / len(token_ids),
                entropy,
            )
        ],
    )


def test_thresholds_are_per_language_and_unaffected_by_duplicates(spark):
    def generate_random_text(alphabet, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(200))

    syllables = "ka ki ku ta ti tu la li lu ssa lla nen".split()
    cases = [
        *((generate_prose(150 + seed, seed), "en", None) for seed in range(40)),
        *((generate_random_text(syllables, seed), "fi", None) for seed in range(40)),
        *[(generate_random_text(syllables, 99), "en", "short_tokens")] * 100,
        ("|~^ ".join(split_words(generate_prose(200, 98))), "en", "short_tokens"),
        (generate_prose(200, 97).replace(".", " 🦜🦩."), "en", "byte_fallback"),
        (generate_random_text("0123456789", 96), "en", "no_letters"),
        (
            generate_random_text(
                "的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年", 95
            ),
            "zh",
            None,
        ),
    ]
    docs_df = table(
        spark,
        [
            (doc_id, text, lang, "web", 0)
            for doc_id, (text, lang, _) in enumerate(cases)
        ],
    )
    result_df = apply_quality_rules(docs_df, measuring_vocabularies()).select(
        "doc_id", "reason", "kept"
    )
    assert_rows(
        result_df,
        [(doc_id, reason, reason is None) for doc_id, (*_, reason) in enumerate(cases)],
    )


def test_collision_entropy_rejects_repeated_separators_and_keeps_prose_of_any_length(
    spark,
):
    texts = [generate_prose(50 + 5 * seed**2, seed) for seed in range(40)]
    menu_texts = [
        " | ".join(split_words(generate_prose(n_words, 99))) for n_words in (30, 40)
    ]
    collision_only_rules = QualityRules(
        max_repeat_percent=100, min_fertility_margin=9, min_entropy_margin=9
    )
    result_df = apply_quality_rules(
        documents(spark, texts + menu_texts),
        measuring_vocabularies(),
        collision_only_rules,
    )
    assert_rows(
        result_df.filter("NOT kept").select("doc_id", "reason"),
        [(40, "dominant_tokens"), (41, "dominant_tokens")],
    )


def test_quality_rules_agree_with_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = (
        fertility_rules(spark, data_dir)
        .filter("NOT base_failed")
        .join(Corpus(spark, data_dir).labels, "doc_id")
    )
    confusion_matrix = Counter(collect_rows(result_df.select("quality", "kept")))
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 20 * confusion_matrix[0, True]


def test_empty_input_returns_empty_output(spark):
    assert apply_quality_rules(documents(spark, []), measuring_vocabularies()).isEmpty()
