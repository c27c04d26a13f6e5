"""Bulk-synchronous best-fit bin packing of tokenized documents into fixed-capacity sequences.

Each superstep processes all pending chunks and all gaps (the free space in open sequences):

1. Open as many new sequences as a lower bound requires.
2. Range-partition and sort chunks and gaps together by descending size.
3. Scan the partitions in parallel with a running count, +1 per gap and -1 per chunk. Each chunk
   matches the nearest preceding gap at the same count, which is the smallest gap that fits it.
   Chunks competing for a gap have different counts, so the first by rank gets it and the others
   get the next smallest gaps.
4. Subtract the assigned chunks from their gaps, and repeat with the unmatched chunks.

Only counts per length and per range are collected to the driver. Every superstep is checkpointed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flightlake.llm.arrays import sizes_to_offsets
from flightlake.llm.frames import (
    long_array,
    checkpoint_frame,
    shuffle_partitions,
    unique_column_name,
)
from flightlake.llm.tokens import id_count, id_slice

_MIN_ROWS_PER_RANGE = 2000


def chunk_documents(
    docs: DataFrame, capacity: int, *, doc_id: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """Split packed token ids into chunks, returned as ``(doc_id, piece, start, length, ids)``.

    ``piece`` is the zero-based chunk index. Only documents longer than ``capacity`` are split, and
    every chunk after the first is full. Null or empty ids produce no chunks. Each row is treated
    as a separate document, regardless of its id. Other columns are ignored.
    """
    docs = docs.select(doc_id, ids).toDF("doc_id", "ids").filter(F.length("ids") > 0)
    num_chunks = ceil(id_count("ids") / capacity)
    ends = sequence(
        id_count("ids") - (num_chunks - 1) * capacity, id_count("ids"), lit(capacity)
    )
    length = least("end", lit(capacity))
    start = col("end") - length
    return docs.select("doc_id", "ids", posexplode(ends).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        id_slice("ids", start, length).alias("ids"),
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    rank_by: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (dense from 0) and an ``offset`` (contiguous from 0).

    Existing columns with those names are replaced; all others are preserved. Chunks of equal length
    are ranked by a hash of ``rank_by``, so the result does not depend on input order or
    partitioning. Duplicate rows are separate chunks. Both columns are null if a chunk's length is
    null or not between 1 and ``capacity``. Empty input produces no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    join_key = unique_column_name(chunks, "key")
    chunks = checkpoint_frame(
        chunks.withColumn(join_key, monotonically_increasing_id())
    )

    # A row is a pending chunk (null sequence_id), a gap (null piece), or a newly assigned chunk.
    state = chunks.filter(col(length).between(1, capacity)).select(
        col(join_key).alias("piece"),
        lit(None).cast("bigint").alias("sequence_id"),
        xxhash64(*rank_by).alias("rank"),
        col(length).cast("bigint").alias("size"),
    )
    states, num_sequences = [state], 0
    while True:
        pending_counts, gap_counts = _counts_by_size(states[-1], capacity)
        if not pending_counts.any():
            break
        num_new = min_sequences_needed(pending_counts, gap_counts)
        gap_counts[capacity] += num_new
        new_gaps = chunks.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).select(
            col("id").alias("sequence_id"), lit(capacity).cast("bigint").alias("size")
        )
        num_sequences += num_new
        state = states[-1].unionByName(new_gaps, allowMissingColumns=True)
        states.append(checkpoint_frame(_superstep(state, pending_counts, gap_counts)))

    assigned = reduce(DataFrame.unionByName, states).dropna(
        subset=["piece", "sequence_id"]
    )
    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank", "piece")
    offset = F.sum("size").over(window) - col("size")
    offsets = assigned.select(
        col("piece").alias(join_key), "sequence_id", offset.alias("offset")
    )
    return chunks.join(offsets, join_key, "left").drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(sorted_chunks.alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def min_sequences_needed(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given chunk and gap counts by size.

    Chunks of at least a given size fit only in gaps of at least that size. New sequences must
    cover any shortfall in those gaps, both in token capacity and in slots for such chunks.
    """
    capacity = len(chunk_counts) - 1
    sizes = np.arange(len(chunk_counts))
    bound = 0

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    excess_tokens = reverse_cumsum((chunk_counts - gap_counts) * sizes)
    cumulative_chunks = reverse_cumsum(chunk_counts)
    cumulative_gaps = reverse_cumsum(gap_counts)
    for size in np.flatnonzero(chunk_counts):
        excess_chunks = cumulative_chunks[size] - cumulative_gaps[size::size].sum()
        num_slots = capacity // size
        bound = max(
            bound, -(-excess_tokens[size] // capacity), -(-excess_chunks // num_slots)
        )
    return int(bound)


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending chunks and the gaps of each size up to ``capacity``."""
    unassigned = state.filter(isnull("piece") | isnull("sequence_id"))
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in (
        unassigned.groupBy(isnull("piece"), "size").count().collect()
    ):
        counts[int(is_gap), size] = count
    return counts


def _superstep(
    state: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Run one round of matching chunks to gaps and return the next state."""
    sizes = np.arange(len(gap_counts))
    min_length, max_length = np.flatnonzero(pending_counts)[[0, -1]].tolist()
    gap_counts = np.where(sizes >= min_length, gap_counts, 0)

    # Split a gap that fits several of the longest chunks into that many equal slots.
    # Otherwise a corpus of short documents would need one superstep per chunk in a sequence.
    splits = np.clip(
        sizes // max_length, 1, -(-pending_counts.sum() // gap_counts.sum())
    )
    num_slots = long_array(splits)[col("size")]
    slots = (
        state.filter(isnull("piece") & (col("size") >= min_length))
        .withColumn("slot", explode(sequence(lit(1), num_slots)))
        .select(
            "piece",
            "sequence_id",
            xxhash64("sequence_id", "slot").alias("rank"),
            floor(col("size") / num_slots).alias("size"),
            when(col("slot") == 1, col("size") % num_slots).otherwise(0).alias("spare"),
        )
    )
    df = slots.unionByName(
        state.filter(isnull("sequence_id")).withColumn("spare", lit(0))
    )
    slot_counts = np.bincount(sizes // splits, gap_counts * splits, len(sizes)).astype(
        np.int64
    )
    levels = _with_running_slot_count(
        df, np.column_stack([slot_counts, pending_counts])[::-1].ravel()
    )

    # Slots and chunks alternate within a level, so each partition has at most two rows per size.
    window = Window.partitionBy("level").orderBy("kind")
    is_slot = isnull("piece")
    free_space = col("size") + col("spare") - lead("size", default=0).over(window)
    matched = levels.select(
        "piece",
        coalesce("sequence_id", lag("sequence_id").over(window)).alias("sequence_id"),
        when(~is_slot, col("rank")).alias("rank"),
        when(is_slot, free_space).otherwise(col("size")).alias("size"),
    )
    grouped = matched.filter(col("size") > 0).groupBy("piece", "sequence_id", "rank")
    return grouped.agg(F.sum("size").alias("size"))


def _with_running_slot_count(df: DataFrame, counts_by_kind: np.ndarray) -> DataFrame:
    """Add ``kind``, the sort key, and ``level``, the running count of available slots.

    ``kind`` orders rows by descending size, with slots before chunks of the same size. Range
    boundaries come from the counts and can split a kind, so frequent sizes do not cause skew.
    """
    capacity = len(counts_by_kind) // 2 - 1
    offsets = sizes_to_offsets(counts_by_kind)
    total = int(offsets[-1])
    num_ranges = min(shuffle_partitions(df), total // _MIN_ROWS_PER_RANGE + 1)
    is_chunk = isnotnull("piece").cast("int")
    kind = col("kind")
    position = long_array(offsets)[kind] + pmod(
        "rank", long_array(counts_by_kind)[kind]
    )
    df = df.withColumn("kind", 2 * (capacity - col("size")) + is_chunk).withColumns(
        {"place": position, "step": 1 - 2 * is_chunk}
    )
    df = df.withColumn(
        "range", floor(col("place") / (total // num_ranges + 1)).cast("int")
    )

    range_sums = dict(df.groupBy("range").sum("step").collect())
    prefix_sums = long_array(
        sizes_to_offsets([range_sums.get(i, 0) for i in range(num_ranges)])
    )
    window = Window.partitionBy("range").orderBy(
        "place", "rank", "sequence_id", "piece"
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = prefix_sums[col("range")] + F.sum("step").over(window) + is_chunk
    return df.repartitionById(num_ranges, "range").withColumn("level", level)
