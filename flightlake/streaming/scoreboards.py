"""Running aggregates per day, or per airline and month, that include late-arriving rows.

The stored totals are the only state. Each batch is merged into them, so the streams need no state
store and their cost is independent of the session's shuffle partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery

from flightlake.functions.calendar import year_month
from flightlake.functions.delays import total_delay
from flightlake.operators.dashboard import StarSchema, join_date_and_airline
from flightlake.operators.selection import filter_valid_dates
from flightlake.streaming.sinks import read_merged, start_aggregate_stream


def start_daily_volume(
    flights: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the aggregates for ``read_daily_volume``."""
    metrics_df = (
        filter_valid_dates(flights)
        .withColumn("total_delay", total_delay())
        .selectExpr(
            "flight_date",
            "1L AS scheduled_flights",
            "if(cancelled = 0, 1L, 0L) AS operated_flights",
            "if(cancelled = 0, 0L, 1L) AS cancelled_flights",
            "if(cancelled = 0 AND diverted != 0, 1L, 0L) AS diverted_flights",
            "if(cancelled = 0, total_delay, 0L) AS delay_minutes",
        )
    )
    return start_aggregate_stream(metrics_df, ["flight_date"], job_dir, every)


def read_daily_volume(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return daily scheduled, operated, cancelled and diverted flight counts and mean delay."""
    mean_delay = try_divide("delay_minutes", "operated_flights")
    return (
        read_merged(spark, job_dir)
        .withColumn("mean_total_delay", mean_delay)
        .drop("delay_minutes")
    )


def start_carrier_scoreboard(
    star: StarSchema, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the aggregates for ``read_carrier_scoreboard``.

    Only the fact table of ``star`` is streaming; the dimensions are static.
    """
    metrics_df = (
        join_date_and_airline(star)
        .filter(
            "cancelled IS NOT TRUE AND full_date IS NOT NULL AND airline_code IS NOT NULL"
        )
        .withColumns(
            {"total_delay": total_delay(), "year_month": year_month("full_date")}
        )
        .selectExpr(
            "airline_code",
            "year_month",
            "1L AS flights",
            "if(total_delay <= 0, 1L, 0L) AS on_time_flights",
            "total_delay AS delay_minutes",
            "struct(-total_delay AS earliness, flight_id) AS worst",
        )
    )
    return start_aggregate_stream(
        metrics_df, ["airline_code", "year_month"], job_dir, every, least=["worst"]
    )


def read_carrier_scoreboard(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return on-time performance and the most delayed flight per airline and month."""
    return read_merged(spark, job_dir).selectExpr(
        "* EXCEPT (delay_minutes, worst)",
        "delay_minutes / flights AS mean_total_delay",
        "worst.flight_id AS worst_flight_id",
    )
