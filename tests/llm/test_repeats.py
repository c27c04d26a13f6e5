"""Test repeated-passage removal against a brute-force sliding-window count."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from flightlake.llm.anchors import find_anchors
from flightlake.llm.queries import repeated_passages
from flightlake.llm.repeats import remove_repeats_with_spans, remove_repeats
from flightlake.llm.suffix_sort import sort_suffixes, suffix_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)


def reference_span_removal(rows, length):
    """Yield the document id, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray(b"\x01" * len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        runs = [
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        ]
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], bytes(
            compress(text, keep_mask)
        )


def assert_matches_reference(spark, rows, length, **options):
    result_rows = remove_repeats_with_spans(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, reference_span_removal(rows, length))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"ab", b"\x00", b"\xff"]), min_size=2),
    st.integers(0, 3),
)
def test_sort_suffixes_returns_order_and_lcp_lengths(parts, shallow_words):
    data = np.frombuffer(b"".join(parts * 2), np.uint8)
    starts = np.arange(len(data))
    rows = suffix_rows(data, starts, np.minimum(len(data) - starts, 40))
    order, lcp = sort_suffixes(rows, np.array([3, len(data) - 3]), 8 * shallow_words)
    suffixes = [row.tobytes() for row in rows]
    expected = sorted(suffixes[:3]) + sorted(suffixes[3:])
    assert (
        sorted(order) == list(starts)
        and [suffixes[index] for index in order] == expected
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip(expected, expected[1:])]
    assert list(lcp) == [-1, *expected_lcp[:2], -1, *expected_lcp[3:]]


def test_report_matches_reference_on_realistic_and_edge_case_rows(
    spark, small_dir, tmp_path
):
    passage = generate_text(7, 200)
    rows = [
        *read_rows(small_dir, "documents", "doc_id", "text"),
        *make_edge_case_rows(30_000),
    ]
    rows += [(9200, f"<{passage[:199]}>"), (9201, f"[{passage[:199]}]")]
    rows += [(9202, passage[300:500]), (9203, f"({passage[300:500]})")]
    rows += [
        (9204, passage[600:750]),
        (9205, passage[750:900]),
        (9206, passage[600:900]),
    ]
    rows += [
        (9207, "#" + "=" * 200),
        (9208, "+" * 201),
        (9209, generate_text(100, 30_000)[16_300:16_700]),
    ]
    expected = [
        (
            doc_id,
            len(remaining_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in reference_span_removal(rows, 200)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    corpus_dir = write_corpus(tmp_path, [(*row, None) for row in rows])
    assert_same_rows(repeated_passages(spark, corpus_dir).collect(), expected)


def test_finds_all_repeats_in_skewed_buckets(spark):
    # Most texts share a passage that is too short to remove unless its context also matches.
    rng = random.Random(0)
    short_passage = generate_text(1, 60)[:195]
    long_passage = generate_text(2, 60)

    def generate_context():
        return "".join(rng.choices("xyz", k=12))

    rows = [
        (index, generate_context() + short_passage + generate_context())
        for index in range(150)
    ]
    rows += [
        (index, generate_text(index, 9) + long_passage + generate_text(-index, 9))
        for index in range(150, 250)
    ]
    assert_matches_reference(
        spark, [*rows, *[(7, generate_text(3, 70))] * 60], 200, bucket_size=20
    )


@pytest.mark.parametrize("length", [1, 14])
def test_short_windows_match_reference_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randint(0, 40))) for _ in range(30)
    ]
    assert_matches_reference(spark, list(enumerate([*texts, "abcab"])), length)


def test_periodic_text_has_few_anchors(spark):
    anchors = find_anchors(repeat(lit("ab"), 500_000).cast("binary"), 200, 169)
    (runs,) = spark.range(1).select(anchors).first()
    assert len(runs) < 100
    assert sum(run.windows * run.copies for run in runs) == 1_000_000 - 199


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    # The two-byte characters next to the passage share one byte across the two texts.
    passage = generate_text(5, 60)
    rows = [(1, f"one é{passage}è."), (2, f"two ũ{passage}ä!"), (3, None), (4, "clean")]
    docs_df = documents(
        spark, rows, extra=["key", "kept", "spans", "row", "found", "a.b"]
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, "one ."), (2, "two !"), (3, None), (4, "clean")]
    assert_same_rows(
        cleaned_df.collect(), [(*row, *docs_df.columns[2:]) for row in expected]
    )


def test_empty_table_has_no_repeats(spark):
    result_df = remove_repeats_with_spans(
        documents(spark, [], extra=["key", "found", "kept"])
    )
    assert result_df.columns == ["doc_id", "text", "key", "found", "kept", "spans"]
    assert result_df.collect() == []
