"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
bytes. Each prefix of a text therefore has exactly one valid last token: the one compatible with the
last token of the preceding prefix. A table of those tokens gives the encoding of every prefix, and
appending bytes never changes an existing entry.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from pathlib import Path

_NO_MERGE_RANK = 1 << 32
_MAX_CACHE_ENTRIES = 1 << 19

# For each text prefix: (last token id, its byte length, longest suffix that is a token prefix).
_Entry = tuple[int, int, bytes]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token's rank (also its id) and the pair it was merged from."""

    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a rank file, which has a base64 token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary by recovering each token's merge pair.

        Raises ``ValueError`` if BPE training could not have produced the ranks.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        vocabulary = cls(ranks, {})
        merge_ranks: dict[tuple[int, int], int] = {}
        resolved = {token: rank for token, rank in ranks.items() if len(token) <= 1}
        for token in sorted(ranks.keys() - resolved.keys(), key=ranks.get):
            for split in range(1, len(token)):
                pair = resolved.get(token[:split]), resolved.get(token[split:])
                if None not in pair and _is_valid_token_pair(
                    vocabulary.halves, merge_ranks, *pair
                ):
                    break
            else:
                raise ValueError(
                    f"token {ranks[token]} is not a merge of two earlier tokens"
                )
            resolved[token] = merge_ranks[pair] = ranks[token]
            vocabulary.halves[ranks[token]] = pair
        return vocabulary


class PrefixTable:
    """An incremental BPE encoder that stores the last token of every prefix of its content."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._halves = vocabulary.halves
        self._merged = {pair: rank for rank, pair in self._halves.items()}
        self._fits: dict[int, bool] = {}
        # Maps each token prefix to the tokens that are suffixes of it. Populated lazily.
        self._endings: dict[bytes, tuple[_Entry, ...] | None] = dict.fromkeys(
            token[:end] for token in self._ranks for end in range(1, len(token) + 1)
        )
        self._content = b""
        self._entries: list[_Entry] = [(-1, 0, b"")]

    def append(self, data: bytes) -> None:
        """Append ``data``. Encoding time depends only on the number of bytes added."""
        entries = self._entries
        suffix_cache = self._endings
        pair_cache = self._fits
        if len(pair_cache) > _MAX_CACHE_ENTRIES:
            pair_cache.clear()
        suffix = entries[-1][2]
        for i in range(len(data)):
            suffix += data[i : i + 1]
            while suffix not in suffix_cache:
                suffix = suffix[1:]
            for entry in suffix_cache[suffix] or self._find_endings(suffix):
                token, size, _ = entry
                prev = entries[-size][0]
                is_valid = prev < 0 or pair_cache.get(key := prev << 32 | token)
                if is_valid is None:
                    is_valid = pair_cache[key] = _is_valid_token_pair(
                        self._halves, self._merged, prev, token
                    )
                if is_valid:
                    entries.append(entry)
                    break
        self._content += data

    def replace(self, content: bytes) -> None:
        """Replace the content, reusing the entries for the longest common prefix."""
        prefix_length = 0
        for old, new in zip(self._content, content, strict=False):
            if old != new:
                break
            prefix_length += 1
        del self._entries[prefix_length + 1 :]
        self._content = content[:prefix_length]
        self.append(content[prefix_length:])

    def ids(self, end: int | None = None) -> list[int]:
        """Return the token ids for the first ``end`` bytes, or for all content by default."""
        ids = []
        end = len(self._content) if end is None else end
        while end:
            token, size, _ = self._entries[end]
            ids.append(token)
            end -= size
        return ids[::-1]

    def _find_endings(self, prefix: bytes) -> tuple[_Entry, ...]:
        suffixes = (prefix[start:] for start in range(len(prefix)))
        entries = tuple(
            (self._ranks[s], len(s), prefix) for s in suffixes if s in self._ranks
        )
        self._endings[prefix] = entries
        return entries


def _is_valid_token_pair(
    pairs: dict[int, tuple[int, int]],
    ranks: dict[tuple[int, int], int],
    left: int,
    right: int,
) -> bool:
    """Check whether encoding the concatenated bytes of two tokens yields the same two tokens.

    Merges are undone in reverse rank order. At each step, the two tokens at the boundary must not
    have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
    """
    rank_limit = _NO_MERGE_RANK
    while ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
        if left in pairs and (left > right or right not in pairs):
            rank_limit, left = left, pairs[left][1]
        elif right in pairs:
            rank_limit, right = right + 1, pairs[right][0]
        else:
            return True
    return False
