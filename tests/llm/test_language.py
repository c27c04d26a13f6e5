"""Test the string kernel against n-gram sets, and language predictions on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from flightlake.llm import language
from flightlake.llm.language import SpectrumKernel, fit_languages, identify_language
from flightlake.llm.queries import document_languages
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

LABELLED_TEXTS = [
    (generate_text(seed, 30, lang), lang) for lang in SYLLABLES for seed in range(10)
]


def reference_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        normalized = regex.sub(r"\P{L}+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalized) - n + 1)
        }

    left_sets = list(map(extract_ngrams, left_texts))
    right_sets = list(map(extract_ngrams, right_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_sets] for a in left_sets]
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("", "zz"), ("123", "zz"), ("no label", None)]
    rows = [*LABELLED_TEXTS * 2, *invalid_rows]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_vector_dot_products_match_presence_kernel():
    texts = [
        "a",
        "Abab, ABBA!",
        "été 12 étés",
        generate_text(1, 60_000) + " xyz",
        "xyz",
    ]
    kernel = SpectrumKernel(4)
    encoded = pa.array(texts).cast(pa.binary())
    vectors = kernel.vectors(encoded, np.unique(kernel.gram_sets(encoded)[1]))
    assert vectors @ vectors.T == pytest.approx(
        reference_kernel(texts, texts), abs=1e-5
    )


@pytest.mark.parametrize("longest", [1, 2, 4, 7])
@pytest.mark.parametrize("slice_bytes", [5, 1 << 17])
def test_ngrams_cross_segment_boundaries_but_not_text_boundaries(
    monkeypatch, longest, slice_bytes
):
    def extract_ngrams(text):
        normalized = regex.sub(r"\P{L}+", " ", f" {text} ")
        starts = range(len(normalized) if normalized.strip() else 0)
        return {normalized[i : i + n] for i in starts for n in range(1, longest + 1)}

    monkeypatch.setitem(language._SLICE_LIMITS, "max_bytes", slice_bytes)
    texts = [
        "a b ab",
        "a",
        "a",
        "b",
        "",
        "a b",
        *((t or "").lower() for t in EDGE_CASE_TEXTS),
        "b",
        "?",
    ]
    ngram_sets = list(map(extract_ngrams, texts))
    encoded = pa.array(texts).cast(pa.binary())
    kernel = SpectrumKernel(longest)
    row_indices, _ = kernel.gram_sets(encoded)
    assert np.bincount(row_indices, minlength=len(texts)).tolist() == list(
        map(len, ngram_sets)
    )

    vectors = kernel.vectors(encoded, kernel.gram_sets(encoded[:1])[1])
    expected = [
        len(ngrams & ngram_sets[0]) / max(len(ngrams) * len(ngram_sets[0]), 1) ** 0.5
        for ngrams in ngram_sets
    ]
    assert vectors @ vectors[0] == pytest.approx(expected, abs=1e-6)


def test_sorts_only_ngrams_missing_from_landmarks(monkeypatch):
    text = generate_text(1, 500)
    kernel = SpectrumKernel(4)
    sorted_sizes = []

    def sorted_distinct_spy(keys):
        sorted_sizes.append(len(keys))
        return np.unique(keys)

    _, landmark_ngrams = kernel.gram_sets(pa.array([text.encode()]))
    monkeypatch.setattr(language, "sorted_distinct", sorted_distinct_spy)
    vectors = kernel.vectors(
        pa.array([text.encode(), f"{text} x".encode()]), landmark_ngrams
    )
    assert vectors.all() and 0 < sum(sorted_sizes) < 20


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark, model):
    train_texts, langs = zip(*LABELLED_TEXTS, strict=True)
    mixed_texts = [
        f"{generate_text(50, 9, 'aa')} {generate_text(51, n_words, 'bb')}"
        for n_words in (1, 4, 30)
    ]
    targets = np.array(langs)[:, None] == np.array(model.languages)
    dual_coefs = np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    scores = (reference_kernel(mixed_texts, train_texts) @ dual_coefs).clip(0)

    actual = collect_sorted_rows(
        identify_language(documents(spark, enumerate(mixed_texts)), model)
    )
    assert [row[2] for row in actual] == [
        model.languages[best] for best in scores.argmax(axis=1)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        scores.max(1) / scores.sum(1), abs=1e-3
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_rows()
    predictions_df = identify_language(
        documents(spark, rows, extra=["lang_pred", "lang"]), model
    )
    predictions = predictions_df.collect()
    assert model.languages == ("aa", "bb", "cc") and len(predictions) == len(rows)
    for row in predictions:
        assert row.lang == "lang" and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    assert {
        row.lang_pred for row in predictions if row.doc_id in (9100, 9101, 9102, None)
    } == {"aa"}


def test_accuracy_on_held_out_documents(spark, medium_dir):
    langs = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_language(documents(spark, []), model).collect() == []
    assert collect_sorted_rows(
        identify_language(documents(spark, [(1, "a")]), model)
    ) == [(1, "a", "und", 0)]
