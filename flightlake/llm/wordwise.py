"""Speed up tokenization by encoding each distinct word once and caching the result.

This is exact for the standard byte-level pre-tokenizer regex. No match crosses from a visible
character into whitespace, or from a letter into punctuation, so texts are split at those points.
"""

from __future__ import annotations

from collections.abc import Callable
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlake.llm.arrays import binary_array, flatten_binary

# Larger slices contain more repeated words, so they benefit more from deduplication.
TEXT_SLICE_BYTES = 4 << 20

_MAX_CACHE_BYTES = 32 << 20

# Every character that a regex engine may treat as whitespace in UTF-8 text.
_WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    *map(chr, (0x180E, 0x200B, 0xFEFF)),
]

# Ordered character classes, also used as the minimum preceding class for a byte to start a word.
_SPACE, _VISIBLE, _LETTER, _NEVER = range(4)


class WordwiseEncoder:
    """Encodes texts as packed ids using a word-level encoding function."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]) -> None:
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

        # Classify characters by their last two bytes. Ambiguous suffixes count as whitespace.
        char_classes = np.full((256, 256), _VISIBLE, np.uint8)
        letters = filter(str.isalpha, map(chr, range(0x800)))
        for char_class, characters in ((_LETTER, letters), (_SPACE, _WHITESPACE_CHARS)):
            for *first, last in (character.encode()[-2:] for character in characters):
                char_classes[first[0] if first else slice(None), last] = char_class
        self._kind_ending_with = char_classes.ravel()
        self._needs = np.full(256, _NEVER, np.uint8)
        self._needs[list(b" \t\r\n")] = _VISIBLE
        self._needs[list(punctuation.encode())] = _LETTER

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_binary(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Only check bytes below "A", which cover the common delimiters. A missed split affects
        # speed, not correctness.
        idx = np.flatnonzero(data[2:] < ord("A"))
        suffix = data.take(idx).astype(np.uint16) << 8 | data[1:].take(idx)
        splits = (
            idx[
                self._kind_ending_with.take(suffix)
                >= self._needs.take(data[2:].take(idx))
            ]
            + 2
        )

        # A single newline before a letter is its own pre-token.
        line_starts = splits[data.take(splits) == ord("\n")] + 1
        line_starts = line_starts[line_starts < len(data) - 1]
        first_byte = data.take(line_starts).astype(np.uint16)
        char_key = np.where(
            first_byte < 0x80, first_byte, first_byte << 8 | data.take(line_starts + 1)
        )
        extra_splits = np.sort(
            np.append(
                offsets, line_starts[self._kind_ending_with.take(char_key) == _LETTER]
            )
        )
        return np.insert(splits, np.searchsorted(splits, extra_splits), extra_splits)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since the most frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_hits = np.flatnonzero(input_idx >= 0)
        cache_idx[input_idx[cache_hits]] = cache_hits
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(cache_idx)
