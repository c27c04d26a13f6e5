"""Exact substring deduplication of a corpus using a sparse suffix array.

A full suffix array would shuffle hundreds of times the corpus size. Identical passages have
identical anchors (see ``anchors``), so only the suffixes that start at anchors need sorting:

1. Count anchors by hash. A bucket with a single suffix is already sorted.
2. Partition the remaining suffixes, with their surrounding bytes, by bucket. Each task sorts them
   forwards and backwards from the anchor (see ``suffix_sort``) and finds repeats from the longest
   common prefix (LCP) arrays.
3. Split oversized buckets into parts and sort each separately. Each part forwards one copy of each
   of its windows to the next pass, which uses longer anchors and so has smaller buckets.

Hashes are only used for bucketing. Window equality is always checked by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from flightlake.llm.anchors import find_anchors
from flightlake.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_binary,
    flatten_lists,
    list_array,
    map_slices,
    struct_array,
)
from flightlake.llm.frames import (
    document_key,
    checkpoint_frame,
    unique_column_name,
    with_struct_fields,
)
from flightlake.llm.suffix_sort import sort_suffixes, suffix_rows

# Columns that identify a text segment: the document key and the byte range within the document.
_SEGMENT_COLUMNS = ["id", "digest", "offset", "end"]
_WINDOWS_PER_SEGMENT = 1 << 14

# Shorter anchors would match by chance.
_INITIAL_ANCHOR_BYTES = 32

# Each pass divides the number of candidate anchor positions per window by this factor.
_NARROWING = 13


def remove_repeats_with_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    whole_characters: bool = False,
    bucket_size: int = 1000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``spans``, the maximal removed ranges as ``(start, end)`` byte offsets, and ``kept``, the
    remaining bytes. Existing columns with those names are replaced; all others are preserved.
    Every occurrence is removed, including overlapping ones and repeats within a single text.
    Matches never cross document boundaries. With ``whole_characters``, spans are extended to UTF-8
    character boundaries so that ``kept`` is valid text.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. Empty input returns no rows. ``bucket_size`` is
    the number of suffixes sorted together; it affects work distribution but never the result.
    """
    if min_bytes < 1 or bucket_size < 4:
        raise ValueError("min_bytes must be at least 1, and bucket_size at least 4")
    key = document_key(doc_id, text)
    content = coalesce(col(text).cast("binary"), lit(b""))
    full_texts = docs.select(key["id"], key["digest"], content).toDF(
        "id", "digest", "bytes"
    )
    repeats = _find_repeated_segments(
        _split_into_segments(full_texts, min_bytes), min_bytes, bucket_size
    )

    key_name = unique_column_name(docs, "key")
    spans_name = unique_column_name(docs, "found")
    repeats_by_doc = repeats.groupBy(struct("id", "digest").alias(key_name)).agg(
        sort_array(collect_set(struct("offset", "end"))).alias(spans_name)
    )
    joined = docs.withColumn(key_name, key).join(
        checkpoint_frame(repeats_by_doc), key_name, "left"
    )
    dedup_result = map_slices(
        lambda: partial(_remove_spans, whole_characters=whole_characters),
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
        content,
        col(spans_name),
    )
    return with_struct_fields(joined, dedup_result).drop(key_name, spans_name)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove repeated passages from each text, preserving all rows, columns and null texts."""
    passthrough = struct("*").withField(text, lit(""))
    packed = docs.select(passthrough, doc_id, text).toDF("row", "doc_id", "text")
    deduped = remove_repeats_with_spans(packed, min_bytes, whole_characters=True)
    remaining = when(isnotnull("text"), col("kept").cast("string"))
    return deduped.select(col("row").withField(text, remaining).alias("row")).select(
        "row.*"
    )


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded-size segments that overlap so each window fits within one."""
    last_window = F.length("bytes") - length
    offsets = when(
        last_window >= 0, sequence(lit(0), last_window, lit(_WINDOWS_PER_SEGMENT))
    )
    content = substring("bytes", col("offset") + 1, _WINDOWS_PER_SEGMENT + length - 1)
    segments = texts.withColumn("offset", explode(offsets)).withColumn("bytes", content)
    return segments.withColumn("end", col("offset") + F.length("bytes"))


def _find_repeated_segments(
    texts: DataFrame, length: int, bucket_size: int
) -> DataFrame:
    """Return possibly overlapping segments whose union covers exactly the repeated windows."""
    n_candidates = max(length - _INITIAL_ANCHOR_BYTES, length // 2) + 1
    pass_results = []
    for seed in count():
        suffixes = _find_shared_suffixes(texts, length, n_candidates, seed, bucket_size)
        segments = checkpoint_frame(
            suffixes.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_sort_buckets, length=length),
                "id bigint, digest bigint, offset int, end int, bytes binary",
            )
        )
        pass_results.append(segments.filter(isnull("bytes")).select(_SEGMENT_COLUMNS))
        texts = segments.filter(isnotnull("bytes"))
        if texts.isEmpty():
            break
        n_candidates = max(1, n_candidates // _NARROWING)
    return reduce(DataFrame.unionByName, pass_results)


def _find_shared_suffixes(
    texts: DataFrame, length: int, n_candidates: int, seed: int, bucket_size: int
) -> DataFrame:
    """Return each anchor with a non-unique hash, its bucket and the bytes of its window run."""
    anchor_lists = texts.select(
        *_SEGMENT_COLUMNS, find_anchors(col("bytes"), length, n_candidates, seed)
    )
    anchors = checkpoint_frame(anchor_lists.toDF(*_SEGMENT_COLUMNS, "anchors")).select(
        *_SEGMENT_COLUMNS, inline("anchors")
    )
    shared_keys = checkpoint_frame(
        anchors.groupBy("key")
        .agg(F.sum(least("copies", lit(2))).alias("suffixes"))
        .filter(col("suffixes") > 1)
        .select("key", ceil(col("suffixes") / bucket_size).alias("parts"))
    )
    run = struct("key", "parts", "start", "windows", "lead", "copies")
    candidate_runs = (
        anchors.join(shared_keys, "key")
        .groupBy(_SEGMENT_COLUMNS)
        .agg(collect_set(run).alias("runs"))
    )
    runs = texts.join(checkpoint_frame(candidate_runs), _SEGMENT_COLUMNS).select(
        *_SEGMENT_COLUMNS, "bytes", inline("runs")
    )
    salt = pmod(xxhash64(*_SEGMENT_COLUMNS, "start", lit(seed)), "parts")
    return runs.select(
        "id",
        "digest",
        (col("offset") + col("start")).alias("offset"),
        substring("bytes", col("start") + 1, col("windows") + length - 1).alias(
            "bytes"
        ),
        "lead",
        "copies",
        xxhash64("key", salt).alias("bucket"),
        (col("parts") > 1).alias("in_part"),
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated segments with null bytes, and segments for the next pass with their bytes."""
    for runs in _rebatch_by_bucket(batches):
        data, bounds = flatten_binary(runs["bytes"])
        offset, anchor_offsets, copies = (
            runs[name].to_numpy() for name in ("offset", "lead", "copies")
        )
        n_windows = np.diff(bounds) - length + 1
        _, bucket_sizes = np.unique(runs["bucket"].to_numpy(), return_counts=True)
        first, last, has_first_copy = _find_repeated_windows(
            data, bounds, anchor_offsets, bucket_sizes, length
        )

        is_periodic = copies > 1
        first[is_periodic], last[is_periodic] = 0, (copies * n_windows - 1)[is_periodic]
        null_bytes = pa.nulls(len(runs), runs["bytes"].type)
        repeated = _build_segment_batch(
            runs, offset + first, offset + last + length, null_bytes
        )
        yield repeated.filter(first <= last)
        unresolved = _build_segment_batch(
            runs, offset, offset + np.diff(bounds), runs["bytes"]
        )
        yield unresolved.filter(
            has_first_copy & runs["in_part"].to_numpy(zero_copy_only=False)
        )


def _find_repeated_windows(
    data: np.ndarray,
    bounds: np.ndarray,
    anchor_offsets: np.ndarray,
    bucket_sizes: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first and last repeated window, and whether it has a window's first copy.

    Two windows that start ``shift`` bytes before their anchors are equal if the backward suffixes
    share that many bytes and the forward suffixes share the rest. Every window in a run contains
    the run's anchor, so the repeated windows cover a contiguous range from the first to the last.
    """
    anchors = bounds[:-1] + anchor_offsets
    forward_lengths = bounds[1:] - anchors
    forward_order, forward_lcp = sort_suffixes(
        suffix_rows(data, anchors, forward_lengths), bucket_sizes
    )
    backward_suffixes = suffix_rows(data[::-1], len(data) - anchors, anchor_offsets)
    backward_order, backward_lcp = sort_suffixes(backward_suffixes, bucket_sizes)
    backward_rank = np.argsort(backward_order)[forward_order]
    min_shift = (length - forward_lengths)[forward_order]
    max_shift = anchor_offsets[forward_order]

    n_runs = len(anchor_offsets)
    first = np.full(n_runs, length)
    last = np.full(n_runs, -1)
    has_first_copy = np.zeros(n_runs, bool)
    for shift in range(min_shift.min(), max_shift.max() + 1):
        indices = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        forward_class = np.cumsum(forward_lcp < length - shift)[indices]
        backward_class = np.cumsum(backward_lcp < shift)[backward_rank[indices]]
        window_class = forward_class * (n_runs + 1) + backward_class
        class_order = np.argsort(window_class, kind="stable")
        is_boundary = np.diff(window_class[class_order], prepend=-1, append=-1) != 0
        run_indices = forward_order[indices[class_order]]
        has_first_copy[run_indices[is_boundary[:-1]]] = True
        repeated = run_indices[~(is_boundary[:-1] & is_boundary[1:])]
        first[repeated] = anchor_offsets[repeated] - shift
        last[repeated] = np.maximum(last[repeated], first[repeated])
    return first, last, has_first_copy


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by bucket so that no bucket is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield rows[:last_bucket_start]
        buffered = [rows[last_bucket_start:]]
    yield from buffered


def _build_segment_batch(
    runs: pa.RecordBatch, offset: np.ndarray, end: np.ndarray, content: pa.Array
) -> pa.RecordBatch:
    columns = [
        runs["id"],
        runs["digest"],
        offset.astype(np.int32),
        end.astype(np.int32),
        content,
    ]
    return pa.record_batch(columns, [*_SEGMENT_COLUMNS, "bytes"])


def _remove_spans(
    texts: pa.Array, stretches: pa.Array, whole_characters: bool
) -> pa.Array:
    """Merge each text's sorted byte ranges into maximal spans and remove the bytes they cover."""
    data, bounds = flatten_binary(texts)
    segments, row = flatten_lists(stretches)
    start, end = (field.to_numpy() + bounds[row] for field in segments.flatten())
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[bounds] = False
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]

    max_end = np.maximum.accumulate(end)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start[1:] > max_end[:-1]) | (row[1:] != row[:-1])
    row, start, end = (
        row[is_boundary[:-1]],
        start[is_boundary[:-1]],
        max_end[is_boundary[1:]],
    )

    sizes = np.diff(np.column_stack([start, end]).ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    removed_before = sizes_to_offsets(end - start)[
        np.searchsorted(row, np.arange(len(bounds)))
    ]
    spans = struct_array(start=start - bounds[row], end=end - bounds[row])
    return struct_array(
        spans=list_array(spans, row, len(texts)),
        kept=binary_array(data[keep_mask], bounds - removed_before),
    )
