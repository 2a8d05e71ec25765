"""Tests for language identification on held-out rows. The toy languages are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from erario.llm import language_id, queries
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "text string, lang string"


def generate_text_in_language(language, seed, n_words):
    rng = random.Random(language)
    syllables = ["".join(rng.choices("abcdefghijklmnopéüжя語", k=2)) for _ in range(12)]
    return generate_text(seed, n_words, syllables)


@pytest.fixture(scope="module")
def filters(frame):
    rows = [
        (generate_text_in_language(lang, seed, 300), f"l{lang:02}")
        for lang in range(11)
        for seed in range(3)
    ]
    rows += [
        (generate_text_in_language(50, 0, 300), None),
        (None, "l00"),
        ("123", "digits"),
    ]
    return language_id.fit(frame(LABELLED_SCHEMA, rows))


def test_supports_more_than_eight_languages(frame, filters):
    rows = [
        (generate_text_in_language(lang, 77, 12).upper(), f"l{lang:02}")
        for lang in range(11)
    ]
    predictions = language_id.predict(frame(LABELLED_SCHEMA, rows), filters).collect()
    assert filters.languages == [lang for _, lang in rows]
    assert all(row.lang_pred == row.lang and row.score > 0.6 for row in predictions)


def test_only_texts_without_letters_are_undetermined(frame, filters):
    for row in language_id.predict(
        frame(DOCUMENT_SCHEMA, make_edge_case_documents()), filters
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in filters.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_corrects_for_false_positives_in_saturated_bloom_filter(filters):
    masks = filters.masks.copy()
    rates = filters.false_positive_rates.copy()
    masks[:, 0] |= np.random.default_rng(0).random(len(masks)) < 0.95
    rates[0] = (masks[:, 0] & 1).mean() ** language_id.N_PROBES
    saturated = language_id.LanguageBloomFilters(
        filters.languages, filters.gram_bytes, masks, rates
    )
    unknown_text = " ".join(
        generate_text_in_language(lang, 0, 20) for lang in range(100, 130)
    )
    (scores,) = saturated.shares(
        pa.array([f"{generate_text_in_language(3, 9, 600)} {unknown_text}"])
    )
    assert rates[0] > scores[3] > 0.4 and abs(scores[0]) < 0.2


def test_breaks_ties_alphabetically(frame):
    tied_filters = language_id.fit(
        frame(LABELLED_SCHEMA, [("same words", "zz"), ("same words", "aa")])
    )
    predictions = language_id.predict(
        frame("text string", [("same words",), ("q",)]), tied_filters
    )
    assert_rows_equal(predictions, [("same words", "aa", 1.0), ("q", "aa", 0.0)])


def test_predicts_undetermined_without_training_labels(frame):
    docs = frame(LABELLED_SCHEMA, [("some words", None)])
    predictions = language_id.predict(docs, language_id.fit(docs))
    assert_rows_equal(predictions, [("some words", None, "und", 0.0)])


def test_held_out_accuracy_on_sample_documents(spark, medium_tables):
    docs = queries.read(spark, medium_tables, "documents")
    rows = (
        queries.predicted_languages(spark, medium_tables).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and any(map(str.isalpha, row.text))
    ]
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.97
