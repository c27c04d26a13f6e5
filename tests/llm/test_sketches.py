"""Test bottom-k sketch estimates against exact values from the full shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from flightlake.llm import sketches
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[i : i + 5])
        for i in range(max(len(words) - 4, 1) if words else 0)
    }


def bottom_k_sketch(shingle_set, size=sketches.SKETCH_SIZE):
    return sorted({xxh64_intdigest(shingle, 42) >> 1 for shingle in shingle_set})[:size]


def collect_sketch_estimates(spark, pairs, size):
    df = spark.createDataFrame(pairs, "one string, other string")
    df = df.select(*(sketches.bottom_k(name, size).alias(name) for name in df.columns))
    return df.select(
        sketches.estimate_jaccard("one", "other", size),
        sketches.estimate_containment("one", "other", size),
        sketches.estimate_distinct_shingles("one", size),
    ).collect()


def test_sketch_contains_smallest_distinct_hashes(spark):
    rows = make_edge_case_rows(140_000)
    sketches_df = documents(spark, rows, extra=["sketch"]).select(
        "doc_id", sketches.bottom_k("text")
    )
    assert_same_rows(
        sketches_df.collect(),
        [(doc_id, bottom_k_sketch(shingles(text))) for doc_id, text in rows],
    )


def test_estimates_for_short_texts_are_exact(spark):
    pairs = [
        ("a b c d e f g", "A b c d e f x y"),
        (None, ""),
        ("", "word"),
        ("word", ""),
    ]
    expected = [(2 / 5, 2 / 3, 3.0), (1.0, 1.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0)]
    assert_same_rows(collect_sketch_estimates(spark, pairs, 128), expected)


def test_estimates_for_long_texts_are_within_tolerance(spark):
    prefix = generate_text(1, 6000)
    pairs = [
        (f"{prefix} {generate_text(2, n_words)}", f"{prefix} {generate_text(3, 4000)}")
        for n_words in (0, 2000, 9000)
    ]
    for pair, (jaccard, containment, cardinality) in zip(
        pairs, collect_sketch_estimates(spark, pairs, 1024), strict=True
    ):
        left, right = map(shingles, pair)
        assert jaccard == pytest.approx(len(left & right) / len(left | right), abs=0.05)
        assert containment == pytest.approx(len(left & right) / len(left), abs=0.05)
        assert cardinality == pytest.approx(len(left), rel=0.1)


def test_containment_in_much_larger_text_can_be_null(spark):
    assert (
        collect_sketch_estimates(
            spark, [("just one shingle", generate_text(1, 5000))], 8
        )[0][1]
        is None
    )


def test_merged_sketches_equal_sketch_of_union(spark):
    texts = [generate_text(seed % 5, 300) for seed in range(8)]
    rows = [*((1, text) for text in texts), (1, None), (2, None), (None, "few words")]
    docs_df = documents(spark, rows, extra=["hash", "rank", "key"])
    docs_df = docs_df.withColumn("sketch", sketches.bottom_k("text"))
    expected = [(1, bottom_k_sketch(set().union(*map(shingles, texts)))), (2, [])]
    expected.append((None, bottom_k_sketch(shingles("few words"))))
    assert_same_rows(
        sketches.merge_sketches_by_key(docs_df, "doc_id").collect(), expected
    )
    assert sketches.merge_sketches_by_key(docs_df.limit(0), "doc_id").collect() == []

    left, right = (sketches.bottom_k(lit(text)) for text in texts[:2])
    merged_df = spark.range(1).select(
        sketches.merge_sketches(left, right), sketches.merge_sketches(left, lit(None))
    )
    left_shingles, right_shingles = map(shingles, texts[:2])
    assert tuple(merged_df.first()) == (
        bottom_k_sketch(left_shingles | right_shingles),
        bottom_k_sketch(left_shingles),
    )
