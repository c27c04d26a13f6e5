"""Anchor selection: sample the suffixes that must be sorted to find all long repeated substrings.

Each window of ``length`` bytes hashes the ``length - choices + 1`` bytes at each of its first
``choices`` positions. The position with the minimum hash is its anchor (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Selection depends only on the window's bytes, so identical windows have
the same anchor at the same offset. Adjacent windows usually share an anchor, giving about one
anchor per ``choices / 2`` bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from flightlake.llm.arrays import flatten_binary, list_array, map_slices, struct_array
from flightlake.llm.hashing import SubstringHasher

# Sized to fit in the CPU cache. Only texts longer than this are scanned in multiple chunks.
_CHUNK_SIZE = 1 << 16

_FIELDS = ("start", "windows", "lead", "copies")


def find_anchors(content: Column, length: int, choices: int, seed: int = 0) -> Column:
    """Return a binary value's anchors, each with the run of consecutive windows that selected it.

    A run covers ``windows`` windows from byte offset ``start``. Its anchor is at ``start + lead``,
    and ``key`` is the anchor's hash. In periodic text, one entry represents ``copies`` consecutive
    runs with identical bytes. A value shorter than a window has no anchors.
    """
    fields = ", ".join(f"{name}: int" for name in _FIELDS)
    return map_slices(
        lambda: partial(_compute_anchors, SubstringHasher(seed), length, choices),
        f"array<struct<key: bigint, {fields}>>",
        content,
        max_bytes=_CHUNK_SIZE,
    )


def _compute_anchors(
    hasher: SubstringHasher, length: int, choices: int, texts: pa.Array
) -> pa.Array:
    data, offsets = flatten_binary(texts)
    runs = [np.zeros((2 + len(_FIELDS), 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1]
        runs.append(
            _find_window_runs(hasher, chunk, offsets - chunk_start, length, choices)
        )
    row, key, *rest = np.hstack(runs)
    fields = {
        name: values.astype(np.int32)
        for name, values in zip(_FIELDS, rest, strict=True)
    }
    return list_array(struct_array(key=key, **fields), row, len(texts))


def _find_window_runs(
    hasher: SubstringHasher,
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    choices: int,
) -> np.ndarray:
    """Return a matrix with one column per window run: source row index, key and ``_FIELDS``."""
    hasher.load(data)
    hashes = hasher.of_length(length - choices + 1)
    anchors = _leftmost_minima(hashes, choices)

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[np.clip([offsets, offsets - length + 1], 0, len(anchors))] = True
    run_offsets = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, run_offsets[:-1], side="right") - 1
    in_text = run_offsets[:-1] + length <= offsets[row + 1]
    row = row[in_text]
    start = run_offsets[:-1][in_text]
    windows = np.diff(run_offsets)[in_text]
    key = hashes[anchors[start]].view(np.int64)

    is_repeat = np.zeros(len(row), bool)
    is_repeat[1:] = (
        (key[1:] == key[:-1]) & (row[1:] == row[:-1]) & (windows[1:] == windows[:-1])
    )
    for period in np.unique(windows[is_repeat]):
        candidates = np.flatnonzero(is_repeat & (windows == period))
        mismatches = np.append(
            np.flatnonzero(data[period:] != data[:-period]) + period, len(data)
        )
        next_mismatch = mismatches[np.searchsorted(mismatches, start[candidates])]
        is_repeat[candidates] = next_mismatch >= start[candidates] + period + length - 1
    first_indices = np.flatnonzero(~is_repeat)

    runs = np.stack([row, key, start - offsets[row], windows, anchors[start] - start])
    return np.vstack([runs[:, first_indices], np.diff(first_indices, append=len(row))])


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, by high 32 bits."""
    index_mask = np.uint64((1 << 32) - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)
