"""Deep-shallow suffix sorting within a single task.

Multikey quicksort orders the suffixes to a shallow depth. Suffixes that are still tied share a long
prefix and are sorted with a blind trie, using one full comparison per suffix (Manzini and
Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm", 2004).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flightlake.llm.arrays import sizes_to_offsets, concatenated_ranges

SHALLOW_BYTES = 64

# Quicksort compares this many bytes at a time.
_WORD_BYTES = 8


def suffix_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a matrix with ``data[start:start + length]`` per row, zero-padded to whole words."""
    width = (int(lengths.max()) // _WORD_BYTES + 1) * _WORD_BYTES
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.arange(width) < lengths[:, None]
    return rows


def sort_suffixes(
    rows: np.ndarray, bucket_sizes: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for each bucket of consecutive rows.

    The LCP (longest common prefix) array holds the number of leading bytes each suffix shares with
    its predecessor in sorted order, or -1 for the first suffix in a bucket.
    """
    words = rows.view(">u8")[:, : shallow_bytes // _WORD_BYTES].astype(np.uint64)
    bucket_starts = sizes_to_offsets(bucket_sizes)[:-1]
    order, tied_ranges = _multikey_quicksort(words, bucket_starts, bucket_sizes)

    tail_bytes = np.ascontiguousarray(rows[order, words.shape[1] * _WORD_BYTES :])
    if tail_bytes.size:
        tails = tail_bytes.view(f"V{tail_bytes.shape[1]}").ravel().tolist()
        indices = list(range(len(rows)))
        for start, end in tied_ranges:
            indices[start:end] = _blind_trie_order(tails, start, end)
        order = order[indices]

    sorted_rows = rows[order]
    mismatch = sorted_rows[1:] != sorted_rows[:-1]
    lcp = np.append(
        -1, np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), rows.shape[1])
    )
    lcp[bucket_starts] = -1
    return order, lcp


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, list[list[int]]]:
    """Return the sorted row order within each range, and the ranges that tie on all words.

    Each pass does a three-way partition of every unsorted range around a pivot word. The equal
    partition advances to the next word; the other two stay at the same depth.
    """
    order = np.arange(len(words))
    depths = np.zeros_like(sizes)
    tied_ranges = []
    rng = np.random.default_rng(0)
    while len(sizes):
        at_max_depth = depths == words.shape[1]
        tied_ranges += np.column_stack([starts, starts + sizes])[
            at_max_depth & (sizes > 1)
        ].tolist()
        is_active = ~at_max_depth & (sizes > 1)
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        indices = concatenated_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        word = words[order[indices], depths[range_ids]]
        pivot = words[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (word >= pivot) + (word > pivot)
        order[indices] = order[indices[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order, tied_ranges


def _blind_trie_order(strings: list[bytes], start: int, end: int) -> list[int]:
    """Return the indices from ``start`` to ``end``, sorted by their equal-length strings.

    An internal node is ``(position, children keyed by the byte at that position)``, and a leaf
    lists the indices of equal strings. No other bytes are stored, so traversal skips them, and one
    full comparison at the leaf finds the position at which to branch.
    """
    trie: dict[int, tuple | list] = {0: [start]}
    for index in range(start + 1, end):
        string, node = strings[index], trie[0]
        while isinstance(node, tuple):
            position, children = node
            node = children.get(string[position]) or next(iter(children.values()))
        closest = strings[node[0]]
        if closest == string:
            node.append(index)
            continue
        xor_bit_length = (int.from_bytes(string) ^ int.from_bytes(closest)).bit_length()
        branch_pos = len(string) - (xor_bit_length + 7) // 8
        parent, byte = trie, 0
        while isinstance(node := parent[byte], tuple) and node[0] < branch_pos:
            parent, byte = node[1], string[node[0]]
        if isinstance(node, tuple) and node[0] == branch_pos:
            node[1][string[branch_pos]] = [index]
        else:
            parent[byte] = (
                branch_pos,
                {closest[branch_pos]: node, string[branch_pos]: [index]},
            )

    order, stack = [], [trie[0]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order
