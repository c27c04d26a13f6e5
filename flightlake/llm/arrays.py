"""Utilities for applying NumPy functions to Spark columns in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

SLICE_BYTES = 1 << 20
SLICE_ROWS = 10_000


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def map_slices(
    func_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *columns: Column,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply the function returned by ``func_factory`` to slices of ``columns`` in an Arrow UDF.

    ``func_factory`` runs once per Python worker, so use it to build lookup tables and caches. The
    first column must be binary and non-null; it determines the slice boundaries.
    """
    # A worker caches a broadcast value across tasks until it runs a task that doesn't use it.
    func_cache = SparkSession.active().sparkContext.broadcast([])

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not func_cache.value:
            func_cache.value.append(func_factory())
        (func,) = func_cache.value
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in byte_slices(arrays[0], max_bytes, max_rows):
                yield func(*(array[row_slice] for array in arrays))

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(
        struct(*columns)
    )


def byte_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices within the byte and row limits. An oversized value gets its own slice."""
    _, offsets = flatten_binary(values)
    start = 0
    while start < len(values):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated bytes and offsets. Value i is ``data[offsets[i]:offsets[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets_buf, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buf, np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_binary``. Offsets are measured in elements of ``data``, not bytes."""
    offsets_buf = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    data_buf = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the source row index of each."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def list_array(
    elements: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Invert ``flatten_lists``. Elements must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concatenated_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
