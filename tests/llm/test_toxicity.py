"""Test the CRF tagger against brute-force enumeration, and its scores on held-out documents."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from flightlake.llm.crf import ChainCrf
from flightlake.llm.queries import toxicity_scores
from flightlake.llm.toxicity import fit_tagger, fit_toxicity, score_toxicity
from tests.comparison import collect_sorted_rows
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)

# Synthetic terms used only for testing. The second is toxic only as a complete phrase.
TOXIC_TERMS = ("zorgblat", "green wombat")

XFAIL_TOO_FEW_EXAMPLES = pytest.mark.xfail(
    reason="10 of 14 are found: one language has only two toxic documents to learn from"
)


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), [(None, None)]
    for seed in range(600):
        prefix = generate_text(seed, rng.randint(1, 40))
        suffix = generate_text(-seed - 1, 20)
        if seed % 2:
            rows.append((f"{prefix} green {suffix} wombat {prefix}", []))
        else:
            toxic_term = rng.choice(TOXIC_TERMS)
            span = (len(prefix) + 1, len(prefix) + 1 + len(toxic_term))
            rows.append((f"{prefix} {toxic_term} {suffix}", [span]))
    schema = "text string, spans array<struct<start: int, end: int>>"
    return fit_tagger(spark.createDataFrame(rows, schema))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(0, 2, 20).astype(np.float32), bias=-0.5, transition=1.3)
    lengths = rng.integers(1, 8, 60)
    features = rng.integers(0, 20, (2, lengths.sum()))
    is_continuation = np.concatenate([np.arange(length) > 0 for length in lengths])
    unary_marginals, pairwise_marginals = crf.marginals(features, is_continuation)

    scores = crf.weights[features].astype(float).sum(axis=0) + crf.bias
    for end, length in zip(lengths.cumsum(), lengths, strict=True):
        tags = np.array(list(product([0, 1], repeat=length)))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ scores[end - length : end] + crf.transition * pairs.sum(axis=1)
        )
        assert unary_marginals[end - length : end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pairwise_marginals[end - length : end - 1] == pytest.approx(
            weights @ pairs / weights.sum()
        )


def test_spans_are_character_offsets_of_toxic_terms(spark, model):
    text = f"İ🙂 {generate_text(1, 9)} ZORGBLAT, {generate_text(2, 9)} green wombat! ka green lo mi wombat nu"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end in row.spans] == ["ZORGBLAT", "green wombat"]
    assert row.score > 0.9


def test_flags_toxic_term_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, generate_text(5, 200_000) + " zorgblat")]
    scored_df = score_toxicity(documents(spark, rows, extra=["score", "fields"]), model)
    assert scored_df.columns == ["doc_id", "text", "score", "fields", "spans"]
    actual = collect_sorted_rows(scored_df, "doc_id", "score", "fields")
    assert len(actual) == len(rows) and {fields for _, _, fields in actual} == {
        "fields"
    }
    assert [doc_id for doc_id, score, _ in actual if score >= 0.3] == [1]
    assert [score for doc_id, score, _ in actual if doc_id in (9000, 9001, 9002)] == [
        0,
        0,
        0,
    ]


def test_distinguishes_repeated_term_from_single_mention(spark):
    def make_text(seed, n_mentions):
        # Keep text length constant so that only the mention count distinguishes toxic texts.
        parts = (
            generate_text(seed + 1000 * part, 120 // (n_mentions + 1))
            for part in range(n_mentions + 1)
        )
        return " wombat ".join(parts)

    rows = [
        (seed, make_text(seed, 4 if seed % 5 == 0 else seed % 2)) for seed in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    model = fit_toxicity(documents(spark, rows), labels_df)
    held_out_df = documents(spark, [(1, make_text(500, 1)), (2, make_text(501, 3))])
    scored_df = score_toxicity(held_out_df, model).selectExpr(
        "doc_id", "score >= 0.3", "size(spans)"
    )
    assert collect_sorted_rows(scored_df) == [(1, False, 0), (2, True, 3)]


@pytest.mark.parametrize(
    "folder", [pytest.param("sf0.01", marks=XFAIL_TOO_FEW_EXAMPLES), "sf0.1"]
)
def test_recall_and_false_positives_on_held_out_documents(spark, folder):
    data_dir = get_data_dir(folder)
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    predictions = collect_sorted_rows(
        toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 0.8 * sum(label for label, _ in outcomes)
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, medium_dir, tmp_path
):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    baseline = collect_sorted_rows(
        toxicity_scores(spark, medium_dir), "doc_id", "held_out", "score"
    )
    flipped_labels = [
        (doc_id, labels[doc_id] ^ held_out)
        for doc_id, held_out, _ in baseline
        if doc_id in labels
    ]
    docs = read_rows(medium_dir, "documents", "doc_id", "text", "source")
    rescored_df = toxicity_scores(
        spark, write_corpus(tmp_path, docs[::-1], flipped_labels)
    )
    assert collect_sorted_rows(rescored_df, "doc_id", "held_out", "score") == baseline


@pytest.mark.parametrize(
    "labels", [[], [(9000, 1), (9005, 1), (9006, None), (None, 0)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, make_edge_case_rows(100))
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert max(row.score for row in score_toxicity(docs_df, model).collect()) < 0.01
    assert score_toxicity(documents(spark, []), model).collect() == []
