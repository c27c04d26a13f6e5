"""Helpers to start streaming queries and merge micro-batches into a stored table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlake.sources.store import Commit, TableStore

MergeFunction = Callable[[DataFrame], DataFrame]

_RESULT_TABLE = "result"


def start(writer: DataStreamWriter, job_dir: str, every: str | None) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def get_append_sink_path(job_dir: str) -> str:
    """Return the Parquet output path of an append-only stream."""
    return f"{job_dir}/rows"


def start_merge_stream(
    stream_df: DataFrame,
    merge_fn: MergeFunction,
    job_dir: str,
    every: str | None,
    part: Column | None = None,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into a stored table.

    ``merge_fn`` receives the union of the table and the batch, and its result replaces the table.
    If it never combines rows across values of an integer partition key, pass that key as ``part``
    to read and rewrite only the affected partitions. The batch ID is committed with the table, so
    replaying a batch after a restart is idempotent.
    """
    store = TableStore(stream_df.sparkSession, job_dir)
    if _RESULT_TABLE not in store.tables():
        with store.commit() as commit:
            commit.create(_RESULT_TABLE, stream_df.schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.stream_position():
            return
        with store.commit(stream_position=batch_id) as commit:
            if part is None:
                commit.replace(
                    _RESULT_TABLE,
                    merge_fn(commit.read(_RESULT_TABLE).unionByName(batch_df)),
                )
            else:
                _merge_partitions(commit, batch_df, merge_fn, part)

    return start(stream_df.writeStream.foreachBatch(merge_batch), job_dir, every)


def start_aggregate_stream(
    metrics_df: DataFrame,
    key_cols: Sequence[str],
    job_dir: str,
    every: str | None,
    least: Sequence[str] = (),
) -> StreamingQuery:
    """Start a stream that maintains running aggregates over a low-cardinality key.

    Columns in ``least`` are aggregated with ``min``; all other non-key columns are summed.
    """
    agg_exprs = [
        (F.min if name in least else F.sum)(name).alias(name)
        for name in metrics_df.columns
        if name not in key_cols
    ]
    return start_merge_stream(
        metrics_df, lambda df: df.groupBy(*key_cols).agg(*agg_exprs), job_dir, every
    )


def read_merged(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the result table of a merge or aggregate stream as of its last committed batch."""
    return TableStore(spark, job_dir).read(_RESULT_TABLE)


def _merge_partitions(
    commit: Commit, batch_df: DataFrame, merge_fn: MergeFunction, part: Column
) -> None:
    if partition_values := [
        value for (value,) in batch_df.select(part).distinct().collect()
    ]:
        commit.rewrite_parts(
            _RESULT_TABLE,
            part,
            partition_values,
            lambda stored_df: merge_fn(stored_df.unionByName(batch_df)),
        )
