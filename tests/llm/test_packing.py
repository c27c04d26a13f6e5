"""Test sequence packing against a sequential best-fit decreasing reference."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from flightlake.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    min_sequences_needed,
)
from flightlake.llm.queries import sequence_packing
from flightlake.llm.tokens import pack_ids
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, read_rows, write_corpus
from tests.llm.test_token_files import reference_token_ids


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def assert_well_packed(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.005 * best_fit_decreasing([row.length for row in rows], capacity) + 1
    )


def make_pieces_df(spark, lengths):
    rows = [(index, 0, length) for index, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")


def test_chunks_and_packs_realistic_and_edge_case_rows(spark, small_dir, tmp_path):
    rows = [
        *read_rows(small_dir, "documents", "doc_id", "text"),
        *make_edge_case_rows(50_000),
    ]
    expected = []
    encoded = reference_token_ids("byte_bpe_50k.json", [text for _, text in rows])
    for (doc_id, _), ids in zip(rows, encoded, strict=True):
        ids = [*ids, 2]
        ends = list(range(len(ids), 0, -1024))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(pack_ids(ids[start:end]))
            expected.append((doc_id, chunk_index, start, end - start, checksum))

    corpus_dir = write_corpus(tmp_path, [(*row, None) for row in rows])
    packed_rows = sequence_packing(spark, corpus_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_well_packed(packed_rows, 1024)


def test_packs_skewed_lengths_across_multiple_ranges(spark):
    rng = random.Random(0)
    lengths = [37] * 4000 + [rng.randint(1, 100) for _ in range(8000)]
    assert_well_packed(pack_chunks(make_pieces_df(spark, lengths), 100).collect(), 100)


def test_single_token_chunks_fill_sequences_to_capacity(spark):
    packed_rows = pack_chunks(make_pieces_df(spark, [1] * 3000), 1000).collect()
    assert_well_packed(packed_rows, 1000)
    assert len({row.sequence_id for row in packed_rows}) == 3


def test_best_fit_is_independent_of_row_order_and_partitioning(spark):
    chunks_df = make_pieces_df(spark, [7, 6, 6, 4, 3, 3, None, 0, 11])
    chunks_df = chunks_df.selectExpr(
        "*", "'mine' AS key", "'mine' AS size", "'old' AS offset"
    )
    packed_rows = collect_sorted_rows(
        pack_chunks(chunks_df, 10), "sequence_id", "offset", "length", "doc_id", "key"
    )
    lengths_by_sequence = defaultdict(list)
    for sequence_id, _, length, _, key in packed_rows:
        assert key == "mine"
        lengths_by_sequence[sequence_id].append(length)
    assert lengths_by_sequence.pop(None) == [None, 0, 11]
    assert sorted(lengths_by_sequence.values()) == [[6, 3], [6, 4], [7, 3]]

    repacked_df = pack_chunks(chunks_df.orderBy("length").coalesce(1), 10)
    assert (
        collect_sorted_rows(
            repacked_df, "sequence_id", "offset", "length", "doc_id", "key"
        )
        == packed_rows
    )


def test_assembles_sequences_from_chunks(spark):
    rows = [
        (1, pack_ids([1, 2, 3, 4, 5])),
        (2, pack_ids([6, 7, 8])),
        (3, b""),
        (4, None),
    ]
    chunks_df = chunk_documents(
        spark.createDataFrame(rows, "doc_id bigint, ids binary"), 4
    )
    assert collect_sorted_rows(
        assemble_sequences(pack_chunks(chunks_df, 4)), "ids", "doc_ids", "lengths"
    ) == [
        (pack_ids([2, 3, 4, 5]), [1], [4]),
        (pack_ids([6, 7, 8, 1]), [2, 1], [3, 1]),
    ]


@pytest.mark.parametrize(
    ("pieces", "gaps", "needed"),
    [([4] * 6, [], 3), ([4] * 6, [8, 3], 2), ([9, 9, 2], [1] * 5, 2)],
)
def test_lower_bound_accounts_for_slots_and_tokens(pieces, gaps, needed):
    counts = (
        np.bincount(np.array(sizes, int), minlength=11) for sizes in (pieces, gaps)
    )
    assert min_sequences_needed(*counts) == needed


def test_empty_table_produces_no_sequences(spark, tmp_path):
    assert sequence_packing(spark, write_corpus(tmp_path, [])).collect() == []
