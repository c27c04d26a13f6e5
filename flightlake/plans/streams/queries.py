"""Queries that run a streaming job over all available input and return its output.

Pass the ``target`` of an earlier run to resume it: only the files added since then are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flightlake.sources.scratch import new_scratch_path
from flightlake.sources.tables import read_stored_star, stream_table
from flightlake.streaming import episodes, ingest, scoreboards, staging


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest delivered CSV lines exactly once, and summarise the typed table by month."""
    target = target or new_scratch_path(spark, "stream_csv_ingest")
    lines = stream_table(spark, data_dir, "flight_lines")
    ingest.start_csv_ingest(lines, target).awaitTermination()
    return (
        ingest.read_ingested_flights(spark, target)
        .groupBy("year", "month")
        .agg(
            expr("count(*) AS flights"),
            expr("count_if(cancelled != 0) AS cancelled_flights"),
            expr("coalesce(sum(arr_delay), 0) AS arr_delay_sum"),
            expr("min(delivered_at) AS first_delivered_at"),
            expr("max(delivered_at) AS last_delivered_at"),
        )
    )


def stream_distinct_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream flights into the staging table, deduplicating regardless of when records arrive."""
    target = target or new_scratch_path(spark, "stream_distinct_staging")
    flights = stream_table(spark, data_dir, "flights")
    staging.start_distinct_staging(flights, target).awaitTermination()
    return staging.staged_flights(spark, target)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update daily counts of operated, cancelled and diverted flights."""
    target = target or new_scratch_path(spark, "stream_daily_volume")
    flights = stream_table(spark, data_dir, "flights")
    scoreboards.start_daily_volume(flights, target).awaitTermination()
    return scoreboards.read_daily_volume(spark, target)


def stream_carrier_scoreboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain monthly punctuality metrics per airline from a stream of fact rows."""
    target = target or new_scratch_path(spark, "stream_carrier_scoreboard")
    facts = stream_table(spark, data_dir, "stored_facts")
    star_tables = read_stored_star(spark, data_dir, "dim_date", "dim_airline") | {
        "fact_flights": facts
    }
    scoreboards.start_carrier_scoreboard(star_tables, target).awaitTermination()
    return scoreboards.read_carrier_scoreboard(spark, target)


def stream_disruption_episodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group streaming cancellations and long delays into disruption episodes per airport."""
    target = target or new_scratch_path(spark, "stream_disruption_episodes")
    flights = stream_table(spark, data_dir, "flights")
    episodes.start_disruption_episodes(flights, target).awaitTermination()
    return episodes.read_episodes(spark, target)
