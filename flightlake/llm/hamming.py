"""Hamming distance search over 64-bit fingerprints using multi-index hashing.

Each fingerprint is split into segments, and each segment is the key of a hash table. If two
fingerprints are close, at least one segment of the first lies in a small Hamming ball around the
same segment of the second (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Each bucket therefore enumerates its Hamming ball, a join retrieves the
candidate buckets, and candidate pairs are verified using the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from flightlake.llm.components import reduce_to_star_edges
from flightlake.llm.frames import long_array, checkpoint_frame

_BUCKET_KEY = ["segment", "value"]
_MAX_COMPARISONS_PER_BATCH = 1 << 19


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    bits: int
    radius: int

    def of(self, fingerprint: str) -> Column:
        """Extract this segment's value from a fingerprint column."""
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.bits) - 1
        )

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` bits."""
        return [
            sum(1 << bit for bit in flipped)
            for count in range(self.radius + 1)
            for flipped in combinations(range(self.bits), count)
        ]


def segment_layout(segments: int, max_distance: int) -> list[Segment]:
    """Choose segments so any pair within ``max_distance`` is within some segment's radius."""
    if not 2 <= segments <= 64 or max_distance < 0:
        raise ValueError("segments must be 2 to 64, and max_distance at least 0")
    offsets = [64 - 64 * i // segments for i in range(segments, -1, -1)]
    layout = [
        Segment(offsets[i], offsets[i + 1] - offsets[i], (max_distance - i) // segments)
        for i in range(segments)
    ]
    return [segment for segment in layout if segment.radius >= 0]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 3,
    block_size: int = 4096,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all close pairs.

    ``fingerprints`` has a ``fingerprint`` column of distinct longs, and a close pair differs in at
    most ``max_distance`` bits. Buckets larger than ``block_size`` are salted into blocks that are
    distributed across tasks, and every pair of blocks is still compared. Each task reduces its
    verified pairs to a spanning forest to avoid emitting every pair in a dense cluster.
    """
    layout = segment_layout(segments, max_distance)
    segment_values = array(*(segment.of("fingerprint") for segment in layout))
    entries = fingerprints.select(
        "fingerprint", posexplode(segment_values).alias(*_BUCKET_KEY)
    )

    sizes = entries.groupBy(*_BUCKET_KEY).agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_buckets = checkpoint_frame(sizes.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    block_struct = struct(
        collect_list("fingerprint").alias("members"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )
    hash_index = checkpoint_frame(
        entries.join(skewed_buckets, _BUCKET_KEY, "left")
        .groupBy(*_BUCKET_KEY, pmod(xxhash64("fingerprint"), num_blocks).alias("block"))
        .agg(block_struct.alias("stored"))
    )

    probe_masks = array(*(long_array(segment.ball()) for segment in layout))
    probes = (
        hash_index.select(
            "segment",
            struct("value", "block").alias("home"),
            col("stored").alias("probing"),
            explode(probe_masks[col("segment")]).alias("mask"),
        )
        .withColumn("value", col("home.value").bitwiseXOR(col("mask")))
        # Hamming distance is symmetric, so only the block with the lower key probes the other.
        .filter(col("value") >= col("home.value"))
        .join(skewed_buckets, _BUCKET_KEY, "left")
        .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("target", struct("value", "block"))
        .filter(
            (col("target") > col("home"))
            | ((col("target") == col("home")) & (size("probing.members") > 1))
        )
    )
    matches = probes.join(hash_index, [*_BUCKET_KEY, "block"]).filter(
        _distance_lower_bound(col("probing"), col("stored")) <= max_distance
    )
    pairs = matches.select(
        col("probing.members").alias("a"), col("stored.members").alias("b")
    )
    return pairs.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def _distance_lower_bound(left: Column, right: Column) -> Column:
    """Count the bits in which every member of ``left`` differs from every member of ``right``."""
    left_only = left.in_all.bitwiseAND(bitwise_not(right.in_any))
    right_only = right.in_all.bitwiseAND(bitwise_not(left.in_any))
    return bit_count(left_only.bitwiseOR(right_only))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for pairs in _find_close_pairs(batches, max_distance):
        buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered >= _MAX_COMPARISONS_PER_BATCH:
            yield pa.record_batch(
                list(reduce_to_star_edges(*np.hstack(buffer))), ["a", "b"]
            )
            buffer, num_buffered = [], 0
    if buffer:
        yield pa.record_batch(
            list(reduce_to_star_edges(*np.hstack(buffer))), ["a", "b"]
        )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        blocks = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for probes, candidates in zip(*blocks, strict=True):
            chunk_size = max(1, _MAX_COMPARISONS_PER_BATCH // len(candidates))
            for start in range(0, len(probes), chunk_size):
                chunk = probes[start : start + chunk_size]
                distances = np.bitwise_count(
                    (chunk[:, None] ^ candidates).view(np.uint64)
                )
                left, right = np.nonzero(distances <= max_distance)
                if len(left):
                    yield np.stack([chunk[left], candidates[right]])
