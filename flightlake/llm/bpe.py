"""Byte-level BPE over Spark columns: encoding, decoding, and incremental re-encoding after edits.

Token IDs are packed as in ``tokens``. Rows are processed independently, so there is no shuffle,
duplicate rows produce identical results, and other columns are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from flightlake.llm.arrays import (
    binary_array,
    flatten_binary,
    map_slices,
    struct_array,
    utf8_bytes,
)
from flightlake.llm.prefix_table import PrefixTable, Vocabulary
from flightlake.llm.splitting import split_text, stand_ins
from flightlake.llm.tokens import ID_BYTES, ID_TYPE, pack_ids
from flightlake.llm.wordwise import TEXT_SLICE_BYTES, WordwiseEncoder

# Whitespace after a visible ASCII character always starts a new match of the split pattern.
_SPLIT_BOUNDARY_PATTERN = rb"(?<=[!-~])[ \t\r\n]"


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as packed IDs, without special tokens. Null is treated as empty."""
    encoder_factory = partial(_build_text_encoder, vocabulary, stand_ins())
    return map_slices(
        encoder_factory, "binary", utf8_bytes(text), max_bytes=TEXT_SLICE_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed IDs to bytes. Null is treated as empty, and an unknown ID fails the job."""
    decode_ids = partial(_decode, _tokens_by_id(vocabulary))
    return map_slices(lambda: decode_ids, "binary", coalesce(ids, lit(b"")))


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a text's ``ids`` and their ``decoded`` bytes, using a single Python worker."""
    tokens = _tokens_by_id(vocabulary)
    replacements = stand_ins()

    def encode_and_decode(encoder: WordwiseEncoder, texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return struct_array(ids=ids, decoded=_decode(tokens, ids))

    return map_slices(
        lambda: partial(
            encode_and_decode, _build_text_encoder(vocabulary, replacements)
        ),
        "ids binary, decoded binary",
        utf8_bytes(text),
        max_bytes=TEXT_SLICE_BYTES,
    )


def splice(
    ids: Column | str,
    start: Column,
    end: Column,
    new_text: Column | str,
    vocabulary: Vocabulary,
) -> Column:
    """Return the token IDs after replacing bytes ``start`` to ``end`` of a text with ``new_text``.

    The result matches ``encode`` on the edited text, but only the affected words are re-encoded.
    Offsets are zero-based and must fall on character boundaries. An offset that is null or past
    the end refers to the end of the text. Null ``ids`` and ``new_text`` are treated as empty.
    """
    tokens = _tokens_by_id(vocabulary)
    replacements = stand_ins()

    def build_splicer() -> Callable[..., pa.Array]:
        encoder = _build_text_encoder(vocabulary, replacements)

        def splice_slice(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns), strict=True)
            heads, middles, tails = zip(
                *(_split_around_edit(tokens, *row) for row in rows), strict=True
            )
            encoded = encoder(pa.array(middles, pa.binary())).to_pylist()
            return pa.array(
                map(b"".join, zip(heads, encoded, tails, strict=True)), pa.binary()
            )

        return splice_slice

    packed = coalesce(ids, lit(b""))
    offsets = start.cast("bigint"), end.cast("bigint")
    return map_slices(build_splicer, "binary", packed, *offsets, utf8_bytes(new_text))


def append(ids: Column | str, suffix: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the token IDs after appending ``suffix``. The original last word's IDs may change."""
    return splice(ids, lit(None), lit(None), suffix, vocabulary)


def _build_text_encoder(
    vocabulary: Vocabulary, replacements: Mapping[int, str]
) -> WordwiseEncoder:
    prefix_table = PrefixTable(vocabulary)

    def encode_word(word: str) -> bytes:
        ids = []
        for piece in split_text(word, replacements):
            prefix_table.replace(piece.encode())
            ids += prefix_table.ids()
        return pack_ids(ids)

    def encode_words(words: pa.Array) -> pa.Array:
        # Sort so that most of each word's prefixes are already cached from the previous word.
        order = pc.sort_indices(words)
        sorted_words = (
            words.take(order).cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        return pa.array(map(encode_word, sorted_words), pa.binary()).take(
            pc.sort_indices(order)
        )

    return WordwiseEncoder(encode_words)


def _split_around_edit(
    tokens: pa.Array, packed: bytes, start: int | None, end: int | None, new_text: bytes
) -> tuple[bytes, bytes, bytes]:
    """Return the unchanged prefix IDs, the text to re-encode, and the unchanged suffix IDs."""
    data, token_offsets = _decode_with_offsets(tokens, np.frombuffer(packed, np.uint8))
    text = data.tobytes()
    start = len(text) if start is None else min(max(start, 0), len(text))
    end = len(text) if end is None else min(max(end, start), len(text))
    boundary_before = regex.search(
        _SPLIT_BOUNDARY_PATTERN, text, regex.REVERSE, endpos=start
    )
    boundary_after = regex.search(_SPLIT_BOUNDARY_PATTERN, text, pos=end + 1)
    left = boundary_before.start() if boundary_before else 0
    right = boundary_after.start() if boundary_after else len(text)
    head_end, tail_start = np.searchsorted(token_offsets, [left, right]) * ID_BYTES
    return (
        packed[:head_end],
        text[left:start] + new_text + text[end:right],
        packed[tail_start:],
    )


def _decode(tokens: pa.Array, packed: pa.Array) -> pa.Array:
    data, offsets = flatten_binary(packed)
    decoded, token_offsets = _decode_with_offsets(tokens, data)
    return binary_array(decoded, token_offsets[offsets // ID_BYTES])


def _decode_with_offsets(
    tokens: pa.Array, packed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed IDs, returning the bytes and the token offsets within them."""
    token_bytes = tokens.take(np.minimum(packed.view(ID_TYPE), len(tokens) - 1))
    if token_bytes.null_count:
        raise ValueError("an id is not in the vocabulary")
    return flatten_binary(token_bytes)


def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    """Build an ID-to-bytes lookup array, with nulls for unused IDs and a trailing null sentinel."""
    by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array([by_id.get(rank) for rank in range(max(by_id) + 2)], pa.binary())
