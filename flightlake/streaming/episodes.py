"""Sessionize each airport's cancellations and long delays into disruption episodes.

A late row can bridge two episodes emitted long ago, which a watermarked session window cannot
retract. The stored episodes therefore serve as the state. They are partitioned by month, and each
batch rewrites only the affected partitions. Episodes that span a month boundary are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from flightlake.functions.clock import (
    is_valid_hhmm,
    local_timestamp,
    minutes_between,
    parse_hhmm,
)
from flightlake.functions.delays import LONG_DELAY_MINUTES
from flightlake.operators.selection import filter_valid_dates
from flightlake.streaming.sinks import read_merged, start_merge_stream

GAP_MINUTES = 180


def start_disruption_episodes(
    flights: DataFrame,
    job_dir: str,
    every: str | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> StreamingQuery:
    """Start a stream that groups disruptions up to ``gap_minutes`` apart into episodes by month."""
    return start_merge_stream(
        extract_disruptions(flights),
        lambda episodes: merge_episodes(episodes, gap_minutes, "origin", "period"),
        job_dir,
        every,
        part=col("period"),
    )


def read_episodes(
    spark: SparkSession, job_dir: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return one row per episode. Only episodes near a month boundary are merged again."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    is_within_month = f"trunc(date(started_at - {gap}), 'month') = trunc(date(ended_at + {gap}), 'month')"
    stored_df = read_merged(spark, job_dir).drop("period")
    boundary_df = merge_episodes(
        stored_df.filter(f"NOT {is_within_month}"), gap_minutes, "origin"
    )
    return stored_df.filter(is_within_month).unionByName(boundary_df)


def extract_disruptions(flights: DataFrame) -> DataFrame:
    """Return one episode per cancelled or long-delayed flight, at its scheduled departure time."""
    return (
        filter_valid_dates(flights)
        .filter(f"cancelled != 0 OR dep_delay > {LONG_DELAY_MINUTES}")
        .filter(is_valid_hhmm("crs_dep_time"))
        .withColumn("minute", parse_hhmm("crs_dep_time"))
        .withColumn("started_at", local_timestamp("flight_date", "minute"))
        .selectExpr(
            "origin",
            "year * 100 + month AS period",
            "started_at",
            "started_at AS ended_at",
            "1L AS flights",
            "if(cancelled != 0, 1L, 0L) AS cancelled_flights",
        )
    )


def merge_episodes(episodes: DataFrame, gap_minutes: int, *key_cols: str) -> DataFrame:
    """Merge episodes that share ``key_cols`` and are at most ``gap_minutes`` apart.

    Episodes that start in the same ``gap_minutes`` time bucket always merge, so they are
    pre-aggregated. The window then processes only a few rows per airport and day, regardless of
    flight volume.
    """
    since_year_1 = "started_at - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    time_bucket = expr(f"({since_year_1}) DIV INTERVAL {gap_minutes} MINUTES")
    buckets_df = _aggregate_episodes(
        episodes.withColumn("slot", time_bucket), *key_cols, "slot"
    )

    window = Window.partitionBy(*key_cols).orderBy("started_at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_episode = minutes_between("reached", "started_at") > gap_minutes
    sessionized_df = buckets_df.withColumn(
        "reached", F.max("ended_at").over(preceding_window)
    ).withColumn("episode", count_if(is_new_episode).over(window))
    return _aggregate_episodes(sessionized_df, *key_cols, "episode").drop("episode")


def _aggregate_episodes(episodes: DataFrame, *group_cols: str) -> DataFrame:
    return episodes.groupBy(*group_cols).agg(
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(flights) AS flights"),
        expr("sum(cancelled_flights) AS cancelled_flights"),
    )
