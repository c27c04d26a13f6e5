"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import random
import sys
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from flightlake.llm import bpe
from flightlake.llm.prefix_table import PrefixTable, Vocabulary
from flightlake.llm.queries import bpe_round_trip
from flightlake.llm.splitting import SPLIT_PATTERN, stand_ins
from flightlake.llm.tokens import pack_ids, tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_rows,
    generate_fuzz_texts,
    write_corpus,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def table(vocabulary):
    return PrefixTable(vocabulary)


def build_reference_encoder(vocabulary, pattern):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def unsplit_ids(vocabulary):
    return build_reference_encoder(vocabulary, r"[\s\S]+")


def test_round_trips_realistic_and_edge_case_rows(
    spark, small_dir, tmp_path, expected_ids
):
    rows = [
        *read_rows(small_dir, "documents", "doc_id", "text"),
        *make_edge_case_rows(),
    ]
    rows += enumerate(generate_fuzz_texts(3000), start=10_000)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
        for ids in [expected_ids(text)]
    ]
    data_dir = write_corpus(tmp_path, [(*row, None) for row in rows])
    assert_same_rows(bpe_round_trip(spark, data_dir).collect(), expected)


def test_splitting_matches_tiktoken_across_unicode_versions(
    spark, vocabulary, expected_ids
):
    code_points = {*stand_ins(), *range(0x3100), *range(0xE000, sys.maxunicode, 211)}
    # A contraction is matched separately after a letter or a number, but not after a symbol.
    samples = [
        f"a{character}'s 1{character}.\n{character}"
        for character in map(chr, sorted(code_points))
    ]
    rows = [
        (start, " ".join(samples[start : start + 500]))
        for start in range(0, len(samples), 500)
    ]
    actual = (
        documents(spark, rows)
        .select("doc_id", bpe.encode("text", vocabulary))
        .collect()
    )
    assert_same_rows(
        actual, [(doc_id, pack_ids(expected_ids(text))) for doc_id, text in rows]
    )


@settings(deadline=None)
@given(st.lists(st.text("aaetn h.é語", max_size=12), max_size=5))
def test_prefix_table_encodes_every_prefix(table, unsplit_ids, parts):
    table.replace(b"")
    for part in parts:
        table.append(part.encode())
    text = "".join(parts)
    for end in range(len(text) + 1):
        assert table.ids(len(text[:end].encode())) == unsplit_ids(text[:end])


def test_every_token_encodes_to_its_own_id(vocabulary, table):
    for token in sorted(vocabulary.ranks):
        table.replace(token)
        assert table.ids() == [vocabulary.ranks[token]]


def test_splice_and_append_match_full_reencoding(spark, vocabulary, expected_ids):
    rng = random.Random(0)
    rows = []
    expected_texts = []
    texts = generate_fuzz_texts(600)
    for text, other_text in zip(texts, reversed(texts), strict=True):
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        insert = other_text[: rng.randint(0, 5)]
        offsets = len(text[:start].encode()), len(text[:end].encode())
        rows.append((pack_ids(expected_ids(text)), *offsets, insert))
        expected_texts.append((text[:start] + insert + text[end:], text + insert))
    rows.append((None, None, 5, None))
    expected_texts.append(("", ""))

    edits_df = spark.createDataFrame(
        rows, "ids binary, start int, end int, insert string"
    ).coalesce(1)
    actual_df = edits_df.select(
        bpe.splice("ids", col("start"), col("end"), "insert", vocabulary),
        bpe.append("ids", "insert", vocabulary),
    )
    expected = [
        tuple(pack_ids(expected_ids(text)) for text in pair) for pair in expected_texts
    ]
    assert list(map(tuple, actual_df.collect())) == expected


def test_encode_and_decode_work_as_column_expressions(spark, vocabulary, expected_ids):
    docs_df = documents(spark, [(1, "naïve 🙂"), (2, None)])
    encoded_df = docs_df.withColumn("ids", bpe.encode("text", vocabulary))
    actual = encoded_df.select(
        "ids", bpe.decode("ids", vocabulary).cast("string")
    ).collect()
    assert_same_rows(
        actual, [(pack_ids(expected_ids("naïve 🙂")), "naïve 🙂"), (b"", "")]
    )


def test_handles_empty_input_and_rejects_unknown_token_id(spark, vocabulary):
    empty_df = documents(spark, [], extra=["ids"])
    assert empty_df.withColumn("ids", bpe.encode("text", vocabulary)).collect() == []
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(
            bpe.decode(lit(pack_ids([1 << 31])), vocabulary)
        ).collect()


def test_vocabulary_rejects_invalid_ranks():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary.from_ranks({**single_bytes, b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})
