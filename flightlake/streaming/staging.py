"""Deduplicate streaming flights into the staging table, however far apart duplicates arrive.

Each batch is anti-joined against the staged rows for the months it contains. Unlike streaming
``dropDuplicates``, this keeps no second copy of the table as state, and it combines duplicates
within a batch before the shuffle. Replaying a batch is idempotent, as its rows are already staged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from flightlake import schemas
from flightlake.operators.selection import filter_operated
from flightlake.sources.files import SharedPath
from flightlake.sources.literals import create_literal_df
from flightlake.streaming.sinks import get_append_sink_path, start


def start_distinct_staging(
    flights: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends the analysis columns of operated flights not yet staged."""

    def append_new_rows(batch_df: DataFrame, _batch_id: int) -> None:
        spark, new_df = batch_df.sparkSession, batch_df.distinct()
        if SharedPath(spark, get_append_sink_path(job_dir)).exists():
            staged_df = staged_flights(spark, job_dir).filter(
                _build_month_filter(batch_df)
            )
            new_df = new_df.join(
                staged_df,
                [new_df[c].eqNullSafe(staged_df[c]) for c in new_df.columns],
                "left_anti",
            )
        writer = new_df.sortWithinPartitions("year", "month").write.partitionBy("year")
        writer.mode("append").parquet(get_append_sink_path(job_dir))

    operated_df = filter_operated(flights).select(*schemas.ANALYSIS_COLUMNS)
    return start(operated_df.writeStream.foreachBatch(append_new_rows), job_dir, every)


def staged_flights(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the staging table written by ``start_distinct_staging``."""
    if not SharedPath(spark, get_append_sink_path(job_dir)).exists():
        return create_literal_df(spark, [], schemas.STAGING)
    return (
        spark.read.schema(schemas.STAGING)
        .parquet(get_append_sink_path(job_dir))
        .to(schemas.STAGING)
    )


def _build_month_filter(batch_df: DataFrame) -> Column:
    """Build a filter on the batch's months to enable partition pruning and row group skipping."""
    months_by_year = defaultdict(set)
    for year, month in batch_df.select("year", "month").distinct().collect():
        months_by_year[year].add(month)
    # Group years with the same months into one predicate to keep the filter short in long backfills.
    years_by_months = defaultdict(set)
    for year, months in months_by_year.items():
        years_by_months[frozenset(months)].add(year)
    predicates = (
        f"{_build_in_predicate('year', y)} AND {_build_in_predicate('month', m)}"
        for m, y in years_by_months.items()
    )
    return expr(" OR ".join(predicates) or "false")


def _build_in_predicate(column: str, values: Set[int | None]) -> str:
    in_list = ", ".join(map(str, sorted(values - {None})))
    predicates = [f"{column} IN ({in_list})"] * bool(in_list) + [
        f"{column} IS NULL"
    ] * (None in values)
    return f"({' OR '.join(predicates)})"
