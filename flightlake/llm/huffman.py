"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flightlake.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concatenated_ranges,
    flatten_binary,
    flatten_lists,
    list_array,
    struct_array,
)
from flightlake.llm.tokens import ID_BYTES, ID_TYPE

# The decoder reads 32 bits from the byte in which a code starts.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for the given symbol counts.

    Uses the package-merge algorithm (Larmore and Hirschberg, "A Fast Algorithm for Optimal
    Length-Limited Huffman Codes", 1990). When counts tie, earlier symbols get the longer codes.
    """
    num_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or num_symbols > 1 << max_bits:
        raise ValueError(
            f"{num_symbols} ids cannot have codes of at most {max_bits} bits"
        )
    count_order = np.argsort(counts, kind="stable")
    leaves = counts[count_order]
    packages, is_leaf_by_level = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        is_leaf_by_level.append(order < num_symbols)
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(num_symbols, np.int64)
    num_selected = max(2 * num_symbols - 2, 0)
    for is_leaf in reversed(is_leaf_by_level):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[count_order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return np.maximum(lengths, 1)


class HuffmanCode:
    """A canonical Huffman codec, with codes assigned in order of code length, then token id.

    Each list of ids is encoded from a byte boundary, most significant bit first. A checkpoint
    records the bit offset of every ``block_ids``-th id, so blocks can be decoded independently.
    """

    def __init__(self, ids: list[int], lengths: list[int], block_ids: int) -> None:
        order = np.lexsort([ids, lengths])
        sorted_ids = np.array(ids, ID_TYPE)[order]
        code_sizes = np.array(lengths, np.uint8)[order]
        self._block_ids = block_ids
        self._table_bits = int(code_sizes.max(initial=1))
        entries_per_code = 1 << (self._table_bits - code_sizes.astype(np.int64))

        self._size_of = np.zeros(int(sorted_ids.max(initial=0)) + 1, np.uint8)
        self._size_of[sorted_ids] = code_sizes
        self._code_of = np.zeros(len(self._size_of), np.uint64)
        codes = sizes_to_offsets(entries_per_code)[:-1].astype(np.uint64)
        self._code_of[sorted_ids] = codes << np.uint64(64 - self._table_bits)

        # Decoding tables, indexed by the next bits of the stream. Each code fills every entry
        # that has it as a prefix, so the trailing bits do not matter.
        self._id_at = np.resize(
            np.repeat(sorted_ids, entries_per_code), 1 << self._table_bits
        )
        self._size_at = np.resize(
            np.repeat(code_sizes, entries_per_code), 1 << self._table_bits
        )

    def encode(self, packed_ids: pa.Array) -> pa.Array:
        """Encode each row of packed ids as a struct of ``bits`` and ``checkpoints``."""
        data, offsets = flatten_binary(packed_ids)
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_BYTES
        counts = np.diff(offsets)
        bit_offsets = sizes_to_offsets(self._size_of.take(ids))
        first_bit = bit_offsets[offsets]
        byte_offsets = sizes_to_offsets((np.diff(first_bit) + 7) // 8)
        bit_pos = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - first_bit)[:-1], counts
        )

        # A code spans at most two consecutive 32-bit words. Codes never overlap, so adding them
        # is equivalent to a bitwise OR.
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        shifted_codes = self._code_of.take(ids) >> (bit_pos & 31).view(np.uint64)
        np.add.at(word_pairs, bit_pos >> 5, shifted_codes)
        words = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs[:-1] & np.uint64(0xFFFFFFFF)

        block_counts = -(-counts // self._block_ids)
        row = np.repeat(np.arange(len(counts)), block_counts)
        block_starts = (
            offsets[row] + concatenated_ranges(0, block_counts) * self._block_ids
        )
        return struct_array(
            bits=binary_array(words.astype(">u4").view(np.uint8), byte_offsets),
            checkpoints=list_array(
                bit_offsets[block_starts] - first_bit[row], row, len(counts)
            ),
        )

    def decode(
        self, bits: pa.Array, checkpoints: pa.Array, counts: pa.Array
    ) -> pa.Array:
        """Decode ``counts`` ids per row from the blocks at its checkpoints, as packed ids.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        data, byte_offsets = flatten_binary(bits)
        bit_offsets, row = flatten_lists(checkpoints)
        num_ids = counts.to_numpy()
        block_idx = np.arange(len(row)) - np.searchsorted(row, row)
        sizes = np.minimum(num_ids[row] - block_idx * self._block_ids, self._block_ids)
        steps = int(sizes.max(initial=0))

        padded = np.concatenate(
            [data, np.zeros(steps * MAX_CODE_BITS // 8 + 4, np.uint8)]
        )
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        bit_pos = 8 * byte_offsets[row] + bit_offsets.to_numpy()
        ids = np.empty((steps, len(row)), ID_TYPE)
        unused_bits = 32 - self._table_bits
        mask = (1 << self._table_bits) - 1
        for step in range(steps):
            table_idx = words.take(bit_pos >> 3) >> (unused_bits - (bit_pos & 7)) & mask
            self._id_at.take(table_idx, out=ids[step])
            bit_pos += self._size_at.take(table_idx)
        return binary_array(
            ids.T[np.arange(steps) < sizes[:, None]], sizes_to_offsets(num_ids)
        )
