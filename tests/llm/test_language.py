"""Tests for language identification."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import values
from trackwatch.llm import queries
from trackwatch.llm.corpus import read_table
from trackwatch.llm.language import identify_languages, fit_language_filters


def test_accuracy_on_held_out_documents(spark, corpus):
    predictions = queries.document_languages(spark, corpus).join(
        read_table(spark, corpus, "documents"), "doc_id"
    )
    pairs = values(
        predictions.filter("held_out AND score BETWEEN 0 AND 1"), "lang", "lang_pred"
    )
    assert (
        len(pairs) > 250
        and np.mean([lang == lang_pred for lang, lang_pred in pairs]) >= 0.98
    )


def test_supports_more_than_eight_languages_and_scores_full_text(spark):
    scripts = {
        f"l{n}": "".join(chr(0x4E00 + 8 * n + offset) for offset in range(8))
        for n in range(11)
    }
    filters = fit_language_filters(
        documents(
            spark,
            (generate_text(0, 300, alphabet) for alphabet in scripts.values()),
            lang=list(scripts),
        )
    )
    texts = [
        f"{generate_text(1, 200, scripts['l0'])} {generate_text(2, 400, alphabet)}"
        for alphabet in scripts.values()
    ]
    predictions = identify_languages(documents(spark, texts), filters)
    assert values(predictions, "doc_id", "lang_pred") == list(enumerate(scripts))


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    train_docs = documents(
        spark,
        [generate_text(0, 300), generate_text(0, 100, "αβγ")],
        lang=["large", "small"],
    )
    filters = fit_language_filters(train_docs, slot_bits=12)
    assert filters.false_positive_rates[0] > 0.6
    mostly_unknown = documents(
        spark,
        [
            f"{generate_text(1, 300, 'αβγ')} {generate_text(2, 600, 'абвгдежзиклмнопрст')}"
        ],
    )
    ((lang_pred, score),) = values(
        identify_languages(mostly_unknown, filters), "lang_pred", "score"
    )
    assert (lang_pred, score) == ("small", pytest.approx(1 / 3, abs=0.07))


def test_language_is_undetermined_only_for_text_without_letters(odd):
    predictions = identify_languages(odd, fit_language_filters(odd)).filter(
        "score BETWEEN 0 AND 1"
    )
    expected = sort_rows(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        values(
            predictions.selectExpr("doc_id", "lang_pred = 'und' AS und"),
            "doc_id",
            "und",
        )
        == expected
    )


def test_handles_empty_training_set_and_empty_input(odd, nothing):
    assert set(
        values(
            identify_languages(odd, fit_language_filters(nothing)), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert identify_languages(nothing, fit_language_filters(odd)).isEmpty()


def test_fit_raises_when_max_languages_is_exceeded(odd):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_filters(odd, max_languages=1)
