"""Test tokenization, Huffman coding and token file round trips."""

from __future__ import annotations

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from flightlake.llm.huffman import HuffmanCode, code_lengths
from flightlake.llm.queries import token_file_index
from flightlake.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from flightlake.llm.tokens import pack_ids, token_ids, tokenizer_file
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    generate_fuzz_texts,
    write_corpus,
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_token_files_store_reference_ids_in_order(spark, small_dir, tmp_path):
    texts = [text for (text,) in read_rows(small_dir, "documents", "text")]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 200_000), *generate_fuzz_texts(3000)]
    encoded = [[*ids, 0] for ids in reference_token_ids("byte_bpe_50k.json", texts)]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (3 * index - 50, start, len(ids), zlib.crc32(pack_ids(ids)))
        for index, (ids, start) in enumerate(zip(encoded, starts))
    ]
    rows = [(3 * index - 50, text, None) for index, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, rows[::-1])
    assert_same_rows(token_file_index(spark, corpus_dir).collect(), expected)


def test_other_tokenizers_receive_unsplit_texts(spark):
    tokenizer_name = "word_bpe_49k.json"
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    tokens_df = docs_df.select(
        "doc_id", token_ids("text", tokenizer_file(tokenizer_name))
    )
    assert collect_sorted_rows(tokens_df) == list(
        enumerate(map(pack_ids, reference_token_ids(tokenizer_name, EDGE_CASE_TEXTS)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    def is_prefix_code(lengths):
        return sum(2.0**-length for length in lengths) <= 1

    lengths = code_lengths(np.array(counts), max_bits)
    candidates = filter(
        is_prefix_code, product(range(1, max_bits + 1), repeat=len(counts))
    )
    assert is_prefix_code(lengths) and lengths.max() <= max_bits
    assert lengths @ counts == (np.array(list(candidates)) @ counts).min()


def test_rejects_too_many_ids_for_max_code_length():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    # Expected codewords: 9 -> 0, 4 -> 10, 5 -> 110, 7 -> 111.
    code = HuffmanCode(ids=[4, 5, 7, 9], lengths=[2, 3, 3, 1], block_ids=2)
    (encoded,) = code.encode(pa.array([pack_ids([7, 9, 5, 4, 4])])).to_pylist()
    assert encoded == {
        "bits": bytes([0b111_0_110_1, 0b0_10_00000]),
        "checkpoints": [0, 4, 9],
    }


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_blocks_decode_in_batch_and_independently(id_lists, block_size):
    lengths = code_lengths(2 ** np.arange(30), max_bits=20).tolist()
    code = HuffmanCode(list(range(30)), lengths, block_size)
    packed = pa.array(map(pack_ids, id_lists), pa.binary())
    bits, checkpoints = code.encode(packed).flatten()
    assert code.decode(bits, checkpoints, pa.array(map(len, id_lists))).equals(packed)
    for block_index, checkpoint in enumerate(checkpoints[-1].as_py()):
        ids = id_lists[-1][block_index * block_size :][:block_size]
        decoded_block = code.decode(
            bits[-1:], pa.array([[checkpoint]]), pa.array([len(ids)])
        )
        assert decoded_block.to_pylist() == [pack_ids(ids)]


def test_shards_are_ordered_and_support_range_reads(spark, tmp_path):
    rng = np.random.default_rng(0)
    ids_by_doc = {
        n: rng.zipf(1.5, n * 7 % 90).clip(0, 70_000).tolist() for n in range(60)
    }
    rows = [(index, pack_ids(ids)) for index, ids in ids_by_doc.items()]
    rows = [(None, pack_ids([5, 6])), *rows, rows[-1], (70, None)]
    df = spark.createDataFrame(rows[::-1], "doc_id bigint, ids binary")
    path = str(tmp_path / "tokens")
    write_token_files(
        df.selectExpr("*", "1 AS shard"), path, block_ids=8, shard_ids=600
    )

    files = sorted((tmp_path / "tokens" / "shards").glob("*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 3 and stored_doc_ids == [doc_id for doc_id, _ in rows]

    corpus = b"".join(ids or b"" for _, ids in rows)
    actual = collect_sorted_rows(read_token_files(spark, path))
    assert [(doc_id, ids) for doc_id, _, _, ids in actual] == [
        (d, ids or b"") for d, ids in rows
    ]
    assert all(
        corpus[4 * start : 4 * (start + count)] == ids
        for _, start, count, ids in actual
    )
    for start, end in [(0, 1), (595, 1333), (2000, 10**9)]:
        range_rows = collect_sorted_rows(
            read_token_range(spark, path, start, end), "start", "ids"
        )
        assert b"".join(ids for _, ids in range_rows) == corpus[4 * start : 4 * end]


@pytest.mark.parametrize(
    "rows", [[], [(1, pack_ids([3] * 20))]], ids=["no rows", "one id"]
)
def test_degenerate_corpora_round_trip(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, ids binary")
    path = str(tmp_path / "tokens")
    write_token_files(df, path)
    assert collect_sorted_rows(read_token_files(spark, path), "doc_id", "ids") == rows


def test_existing_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            spark.createDataFrame([], "doc_id bigint, ids binary"), str(tmp_path)
        )
