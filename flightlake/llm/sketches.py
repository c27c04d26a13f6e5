"""Document fingerprints as bottom-k sketches.

A sketch holds the ``size`` smallest distinct hashes of a text's word shingles, in ascending order
(Broder, "On the Resemblance and Containment of Documents", 1997). A sketch shorter than ``size``
holds every hash, so estimates from such sketches are exact. Sketches must be built with the same
parameters to be merged or compared. All functions treat a null text or sketch as empty. Rows are
sketched independently, so identical texts have identical sketches, and other columns are unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sort_array,
    transform,
    try_divide,
    when,
)

from flightlake.llm.arrays import map_slices, sorted_distinct, utf8_bytes
from flightlake.llm.hashing import shingle_hashes

SKETCH_SIZE = 128

# Hashes are truncated to 63 bits so that they sort correctly as Spark's signed longs.
_MAX_HASH = (1 << 63) - 1


def bottom_k(
    text: Column | str, size: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute a text's bottom-k sketch. Long texts are sketched in chunks and merged."""
    return bottom_k_struct({"sketch": text}, size, shingle_words)["sketch"]


def bottom_k_struct(
    texts: Mapping[str, Column | str], size: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Sketch several text columns in one Python UDF, returning a struct with a field per name."""
    names = list(texts)

    def compute_sketch(content: bytes) -> np.ndarray:
        min_hashes = np.zeros(0, np.int64)
        for hashes in shingle_hashes(content, shingle_words):
            merged = np.concatenate([min_hashes, (hashes >> 1).view(np.int64)])
            min_hashes = sorted_distinct(merged)[:size]
        return min_hashes

    def sketch_batch(*columns: pa.Array) -> pa.Array:
        cached_sketch = cache(compute_sketch)
        sketches = [
            pa.array(map(cached_sketch, col.to_pylist()), pa.list_(pa.int64()))
            for col in columns
        ]
        return pa.StructArray.from_arrays(sketches, names)

    schema = ", ".join(f"`{name}` array<bigint>" for name in names)
    return map_slices(lambda: sketch_batch, schema, *map(utf8_bytes, texts.values()))


def merge_sketches(
    left: Column | str, right: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into a sketch of the union of their shingles."""
    return F.slice(sort_array(array_union(_or_empty(left), _or_empty(right))), 1, size)


def merge_sketches_by_key(
    df: DataFrame, key: str, sketch: str = "sketch", size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches per key, for example pages into a book or documents into a source.

    Each task shuffles only its own smallest hashes per key, so skewed keys are safe. Null keys
    form their own group.
    """
    hashes = df.select(
        F.col(key).alias("key"), explode_outer(sketch).alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    min_hashes = hashes.withColumn("rank", rank).filter(F.col("rank") <= size)
    return (
        min_hashes.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, sketch)
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    left, right = _or_empty(left), _or_empty(right)
    return _intersection_fraction(array_union(left, right), left, right, size)


def estimate_containment(
    query: Column | str, reference: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that no hash of
    ``query`` falls within the range its sketch covers.
    """
    query = _or_empty(query)
    reference = _or_empty(reference)
    return _intersection_fraction(query, query, reference, size)


def estimate_distinct_shingles(sketch: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    sketch = _or_empty(sketch)
    estimate = lit((size - 1.0) * _MAX_HASH) / get(sketch, size - 1)
    return coalesce(estimate, F.size(sketch).cast("double"))


def to_hex(sketch: Column | str) -> Column:
    """Format a sketch as a string with 16 lowercase hex digits per hash."""
    digits = transform(_or_empty(sketch), lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(digits, ""))


def _intersection_fraction(
    hashes: Column, left: Column, right: Column, size: int
) -> Column:
    """Return the fraction of sampled ``hashes`` that occur in both sketches.

    Both sketches are complete up to the smaller of their k-th hashes, so that range is an unbiased
    sample.
    """
    threshold = least(get(left, size - 1), get(right, size - 1), lit(_MAX_HASH))
    sample_size = F.size(F.filter(hashes, lambda value: value <= threshold))
    fraction = try_divide(F.size(array_intersect(left, right)), sample_size)
    return coalesce(fraction, when(F.size(hashes) == 0, 1.0))


def _or_empty(sketch: Column | str) -> Column:
    return coalesce(sketch, array().cast("array<bigint>"))
