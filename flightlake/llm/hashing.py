"""Hash functions for word shingles and substrings."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

_SHINGLE_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16


def shingle_hashes(text: bytes, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all space-joined word shingles, in chunks of bounded size.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, or none if it has no words. The hashes match
    Spark's ``xxhash64``.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        yield chunk


class SubstringHasher:
    """Polynomial rolling hash modulo 2**64, in O(1) per substring. Use each hash's high bits."""

    def __init__(self, seed: int = 0) -> None:
        self._base = xxh64_intdigest(b"", seed) | 1
        self._powers = self._inverse_powers = self._sums = np.zeros(0, np.uint64)

    def load(self, symbols: np.ndarray) -> None:
        """Load unsigned bytes or code points as the text to hash and precompute its prefix sums."""
        if len(self._powers) <= len(symbols):
            capacity = len(symbols) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(capacity, self._base, np.uint64))
            inverse = np.full(capacity, pow(self._base, -1, 1 << 64), np.uint64)
            self._inverse_powers = np.cumprod(inverse) * np.uint64(self._base)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``symbols[start:end]`` for each start and end."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length, from left to right."""
        count = max(len(self._sums) - length, 0)
        return self.between(slice(0, count), slice(length, length + count))
