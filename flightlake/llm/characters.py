"""Utilities for processing text as arrays of Unicode code points."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlake.llm.arrays import sizes_to_offsets, flatten_binary


def letter_table() -> np.ndarray:
    """Return a boolean lookup table marking which code points are Unicode letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of lowercased, space-padded UTF-8 texts.

    Each text is padded with one space on each side. Lowercasing maps each code point to a single
    code point, so character j of text i is at ``offsets[i] + 1 + j``.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, _ = flatten_binary(padded)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(padded).to_numpy())
