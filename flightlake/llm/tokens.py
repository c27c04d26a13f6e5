"""Tokenize text into token ids with the ``tokenizers`` library.

Ids are stored in Spark as *packed ids*: a single binary value of little-endian unsigned 32-bit
integers. Training loaders read this format, and Spark's built-in length, substring, concat and
hash functions work on it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, length, lit, substring
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from flightlake.llm.arrays import binary_array, flatten_binary, map_slices, utf8_bytes
from flightlake.llm.wordwise import TEXT_SLICE_BYTES, WordwiseEncoder

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Words that the byte-level regex treats as a single pre-token, regardless of Unicode version.
_PLAIN_WORD_PATTERN = r"\A ?[^\PL\x{800}-\x{10FFFF}]+\z"

# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xC0
_WORDS_PER_CALL = 40


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def token_ids(
    text: Column | str, tokenizer_path: str, end_id: int | None = None
) -> Column:
    """Encode text as packed ids using a ``tokenizers`` file, appending ``end_id`` if given.

    Null text is treated as empty. No special tokens are added, and any that appear in the input are
    encoded as ordinary text. The file is read on the driver and serialized with the tasks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_wordwise = _is_plain_byte_level(Tokenizer.from_str(tokenizer_json))

    def build_encoder() -> Callable[[pa.Array], pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if use_wordwise:
            return WordwiseEncoder(partial(_encode_words, tokenizer))
        return partial(_encode_texts, tokenizer)

    ids = map_slices(
        build_encoder, "binary", utf8_bytes(text), max_bytes=TEXT_SLICE_BYTES
    )
    return ids if end_id is None else concat(ids, lit(pack_ids([end_id])))


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to the packed binary format."""
    return array("I", ids).tobytes()


def id_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return floor(length(ids) / ID_BYTES)


def id_slice(ids: Column | str, start: Column, count: Column) -> Column:
    """Return ``count`` packed ids, beginning at the zero-based index ``start``."""
    return substring(
        ids, (start * ID_BYTES + 1).cast("int"), (count * ID_BYTES).cast("int")
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE that never merges the separator."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    separator = chr(_SEPARATOR)
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and [token for token in tokenizer.get_vocab() if separator in token]
        == [separator]
    )


def _encode_strings(tokenizer: Tokenizer, strings: list[str]) -> Iterator[bytes]:
    for batch in batched(strings, 100):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield pack_ids(encoding.ids)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        _encode_strings(tokenizer, texts.cast(pa.string()).to_pylist()), pa.binary()
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    is_plain = pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD_PATTERN)
    plain_idx = pc.indices_nonzero(is_plain)
    other_idx = pc.indices_nonzero(pc.invert(is_plain))
    ids = _encode_pretokenized(tokenizer, words.take(plain_idx)), _encode_texts(
        tokenizer, words.take(other_idx)
    )
    return pa.concat_arrays(ids).take(
        pc.sort_indices(pa.concat_arrays([plain_idx, other_idx]))
    )


def _encode_pretokenized(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode pre-tokenized words in chunks, with a separator after each word.

    Pre-tokenization and per-call overhead take three times as long as the BPE merges themselves.
    """
    data, offsets = flatten_binary(words)
    code_points = _byte_alphabet().take(np.insert(data, offsets[1:], _SEPARATOR))
    text = code_points.tobytes().decode("utf-16-le")
    chunk_offsets = [
        *(offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL].tolist(),
        len(text),
    ]
    chunks = [text[start:end] for start, end in pairwise(chunk_offsets)]

    pre_tokenizer, tokenizer.pre_tokenizer = tokenizer.pre_tokenizer, None
    packed = b"".join(_encode_strings(tokenizer, chunks))
    tokenizer.pre_tokenizer = pre_tokenizer

    ids = np.frombuffer(packed, ID_TYPE)
    sep_idx = np.flatnonzero(ids == tokenizer.token_to_id(chr(_SEPARATOR)))
    return binary_array(
        np.delete(ids, sep_idx), np.append(0, sep_idx - np.arange(len(sep_idx)))
    )


def _byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to 256 and up."""
    is_visible = np.array(
        [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    )
    return np.where(is_visible, np.arange(256), 255 + np.cumsum(~is_visible)).astype(
        "<u2"
    )
