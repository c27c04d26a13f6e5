"""A compact file format for a tokenized corpus, sorted by ascending document id.

``shards/`` holds one uncompressed Parquet file per document id range, with a row per document: its
Huffman-coded ``bits``, their ``checkpoints`` (see ``huffman``), ``n_tokens``, and its ``offset`` in
the shard. ``manifest.json`` holds the code lengths, derived from corpus-wide token counts, and each
shard's start offset. The manifest is written last, so partially written output cannot be read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, greatest, least, lit

from flightlake.llm.arrays import (
    sizes_to_offsets,
    byte_slices,
    flatten_binary,
    map_slices,
)
from flightlake.llm.frames import (
    long_array,
    range_partition_id,
    compute_range_bounds,
    checkpoint_frame,
)
from flightlake.llm.huffman import HuffmanCode, code_lengths
from flightlake.llm.tokens import ID_TYPE, id_count, id_slice
from flightlake.sources.files import SharedPath

# Cap the shard count to keep the manifest and id sample small. Past the cap, shards grow instead.
_MAX_SHARDS = 1 << 16

_SHARD_SCHEMA = (
    "shard int, doc_id bigint, offset bigint, n_tokens bigint, "
    "checkpoints array<bigint>, bits binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    max_bits: int = 20,
    block_ids: int = 256,
    shard_ids: int = 1 << 24,
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> None:
    """Write packed token ids to a new directory ``path``, in shards of about ``shard_ids`` tokens.

    Tokens are encoded before the shuffle and sort. Null ``ids`` are treated as an empty document.
    Null document ids sort first, and rows with duplicate document ids are all kept, ordered by
    their encoded bits. Other columns are ignored. Empty input writes a directory that reads back
    as empty.
    """
    spark = docs.sparkSession
    columns = col(doc_id).cast("bigint"), coalesce(ids, lit(b""))
    tokenized = checkpoint_frame(docs.select(*columns).toDF("doc_id", "ids"))

    partial_counts = tokenized.select("ids").mapInArrow(
        _count_ids, "id bigint, count bigint"
    )
    token_counts = (
        partial_counts.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    counts = token_counts["count"].to_numpy()
    code_params = {
        "ids": token_counts["id"].to_pylist(),
        "lengths": code_lengths(counts, max_bits).tolist(),
        "block_ids": block_ids,
    }

    target_shards = min(int(counts.sum()) // shard_ids + 1, _MAX_SHARDS)
    range_bounds = compute_range_bounds(tokenized, col("doc_id"), target_shards)
    n_shards = max(len(range_bounds), 1)
    encoded = map_slices(
        lambda: HuffmanCode(**code_params).encode,
        "bits binary, checkpoints array<bigint>",
        col("ids"),
    )
    rows = tokenized.select(
        range_partition_id(col("doc_id"), range_bounds).alias("shard"),
        "doc_id",
        id_count("ids").alias("n_tokens"),
        encoded.alias("coded"),
    ).select("shard", "doc_id", "n_tokens", "coded.*")
    running_window = Window.partitionBy("shard").orderBy("doc_id", "bits", "n_tokens")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered = rows.repartitionById(n_shards, "shard").withColumn(
        "offset", F.sum("n_tokens").over(running_window) - col("n_tokens")
    )
    ordered.write.parquet(f"{path}/shards", compression="none")

    shard_sizes = dict(
        _read_shards(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = sizes_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(n_shards)]
    ).tolist()
    manifest = {"code": code_params, "shard_starts": shard_starts}
    SharedPath(spark, f"{path}/manifest.json").create_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``."""
    manifest = _read_manifest(spark, path)
    ids = _decode(manifest, col("checkpoints"), col("n_tokens"))
    return _read_shards(spark, path).select(
        "doc_id", _global_offset(manifest).alias("start"), "n_tokens", ids.alias("ids")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at global offsets ``[start, end)``, with the schema of ``read_token_files``.

    Only shards that overlap the range are read, and only blocks that overlap it are decoded.
    """
    manifest = _read_manifest(spark, path)
    block_size = manifest["code"]["block_ids"]
    shard_range = (
        np.searchsorted(manifest["shard_starts"], [start, end - 1], side="right") - 1
    )
    rows = _read_shards(spark, path).filter(col("shard").between(*shard_range.tolist()))
    rows = rows.withColumn("start", _global_offset(manifest))

    local_start = greatest(start - col("start"), lit(0))
    n_tokens = least(end - col("start"), "n_tokens") - local_start
    block_offset = local_start % block_size
    first_block = floor(local_start / block_size)
    n_blocks = ceil((block_offset + n_tokens) / block_size)
    checkpoints = F.slice(
        "checkpoints", (first_block + 1).cast("int"), n_blocks.cast("int")
    )
    decoded = rows.filter(n_tokens > 0).withColumn(
        "blocks", _decode(manifest, checkpoints, block_offset + n_tokens)
    )
    return decoded.select(
        "doc_id",
        (col("start") + local_start).alias("start"),
        n_tokens.alias("n_tokens"),
        id_slice("blocks", block_offset, n_tokens).alias("ids"),
    )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for row_slice in byte_slices(batch["ids"]):
            data, _ = flatten_binary(batch["ids"][row_slice])
            new_counts = np.bincount(data.view(ID_TYPE), minlength=len(counts))
            new_counts[: len(counts)] += counts
            counts = new_counts
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch([seen_ids, counts[seen_ids]], ["id", "count"])


def _decode(manifest: dict, checkpoints: Column, n_tokens: Column) -> Column:
    build_code = partial(HuffmanCode, **manifest["code"])
    return map_slices(
        lambda: build_code().decode, "binary", col("bits"), checkpoints, n_tokens
    )


def _global_offset(manifest: dict) -> Column:
    return long_array(manifest["shard_starts"])[col("shard")] + col("offset")


def _read_manifest(spark: SparkSession, path: str) -> dict:
    return json.loads(SharedPath(spark, f"{path}/manifest.json").read_text())


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
