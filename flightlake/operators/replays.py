"""Detect duplicate batches of fact rows that a restarted load reinserted under new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_subtract,
    xxhash64,
)

from flightlake.operators.keys import row_hash
from flightlake.sources.scratch import materialize

# Sliding windows are computed within blocks of 2 ** _BLOCK_BITS ids, which overlap by one window.
_BLOCK_BITS = 12

# Each window is fingerprinted with two 64-bit hashes, so the collision risk is negligible.
_HASH_SEEDS = (1, 2)


def find_replayed_ids(
    facts: DataFrame, key: str = "flight_id", length: int = 5
) -> DataFrame:
    """Return the ``key`` of each fact row that belongs to a replayed batch.

    A window of ``length`` rows with consecutive ids is a replay if any earlier, non-overlapping
    window has identical rows in the same order. Isolated duplicate rows can occur by chance and
    are not treated as replays. Only hashes and ids are shuffled.
    """
    if not 1 <= length <= 1 << _BLOCK_BITS:
        raise ValueError(f"length must be 1 to {1 << _BLOCK_BITS}")
    window_hashes = materialize(_hash_sliding_windows(facts, key, length))
    duplicate_hashes = materialize(
        window_hashes.groupBy("content")
        .agg(expr("min(last_id) AS first_ends"), expr("max(first_id) AS last_starts"))
        .filter("last_starts > first_ends")
    )
    replays = window_hashes.join(duplicate_hashes, "content").filter(
        "first_id > first_ends"
    )
    return replays.select(
        explode(sequence("first_id", "last_id")).alias(key)
    ).distinct()


def _hash_sliding_windows(facts: DataFrame, key: str, length: int) -> DataFrame:
    value_columns = [name for name in facts.columns if name != key]
    hashes = [
        row_hash(value_columns, seed).alias(f"hash_{seed}") for seed in _HASH_SEEDS
    ]
    primary_block = shiftright("id", _BLOCK_BITS)
    overlaps_previous_block = pmod("id", lit(1 << _BLOCK_BITS)) < length - 1
    blocks = sequence(
        primary_block - overlaps_previous_block.cast("int"), primary_block
    )
    hashed = facts.select(col(key).alias("id"), *hashes).withColumn(
        "block", explode(blocks)
    )

    block_window = Window.partitionBy("block").orderBy("id")
    content_hashes = (
        xxhash64(
            *(
                lead(f"hash_{seed}", offset).over(block_window)
                for offset in range(length)
            )
        )
        for seed in _HASH_SEEDS
    )
    # A row copied into the previous block has too few following rows there to start a full window.
    return hashed.select(
        col("id").alias("first_id"),
        lead("id", length - 1).over(block_window).alias("last_id"),
        struct(*content_hashes).alias("content"),
    ).filter(try_subtract("last_id", "first_id") == length - 1)
