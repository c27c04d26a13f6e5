"""Queries that check data quality and clean the raw flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.jobs.preparation import CLEAN_FLIGHTS, write_clean_flights
from flightlake.operators import audits
from flightlake.operators.ordering import get_head_and_tail
from flightlake.operators.profiling import profile_columns, compute_quality_metrics
from flightlake.schemas import ANALYSIS_COLUMNS
from flightlake.sources.store import TableStore
from flightlake.sources.tables import (
    read_with_stored_schema,
    read_flights,
    read_table,
    read_zones,
)

# Sort by date and departure time; the remaining analysis columns only break ties.
_TIME_ORDER = (
    "year",
    "month",
    "day_of_month",
    "dep_time",
    "op_unique_carrier",
    "origin",
    "dest",
    "arr_time",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "diverted",
    "day_of_week",
)


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile flights using the stored schema: data type, row count and null count per column."""
    return profile_columns(read_with_stored_schema(spark, data_dir, "flights"))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of missing values, out-of-range times and consistent rows."""
    return compute_quality_metrics(read_flights(spark, data_dir))


def clean_flights(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine rows with out-of-range times; return the rest with null delay causes set to 0."""
    store = TableStore.for_job(spark, "clean_flights", target)
    write_clean_flights(read_flights(spark, data_dir), store)
    return store.read(CLEAN_FLIGHTS)


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights that deduplication would merge, and whether they are exact duplicates."""
    return audits.find_duplicate_groups(read_flights(spark, data_dir))


def dimension_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for date and airport keys with conflicting attributes before a load."""
    return audits.count_key_conflicts(read_flights(spark, data_dir))


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List carriers missing from the airline lookup and airports without a time zone."""
    return audits.find_unmatched_codes(
        read_flights(spark, data_dir),
        read_table(spark, data_dir, "airlines"),
        read_zones(spark, data_dir),
    )


def record_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per carrier with inconsistent dates, times, delays, causes or flags."""
    return audits.check_consistency(read_flights(spark, data_dir))


def first_and_last_flights(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the earliest and latest flights in the table for inspection."""
    flights = read_flights(spark, data_dir).select(*ANALYSIS_COLUMNS)
    return get_head_and_tail(flights, _TIME_ORDER, count)
