"""Jobs that write the cleaned flights and the analysis table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, isnull, when

from flightlake.operators.cleaning import apply_cleaning_rules
from flightlake.operators.exploration import build_analysis_features
from flightlake.operators.features import AirportZones
from flightlake.operators.profiling import profile_columns
from flightlake.operators.selection import STUDY_YEARS
from flightlake.schemas import ANALYSIS_COLUMNS
from flightlake.sources.literals import create_literal_df
from flightlake.sources.store import TableStore
from flightlake.sources.tables import ANALYSIS_TABLE

CLEAN_FLIGHTS = "clean_flights"
REMOVED_FLIGHTS = "removed_flights"
CLEANING_REPORT = "cleaning_report"


def write_clean_flights(flights: DataFrame, store: TableStore) -> dict[str, int]:
    """Route flights to the clean and removed tables in one scan, and return both row counts."""
    destination = when(isnull("offending_columns"), CLEAN_FLIGHTS).otherwise(
        REMOVED_FLIGHTS
    )
    validated = apply_cleaning_rules(flights)
    columns_by_table = {
        CLEAN_FLIGHTS: flights.columns,
        REMOVED_FLIGHTS: validated.columns,
    }
    with store.commit() as commit:
        commit.route(validated, destination, columns_by_table)
    return commit.rows


def write_analysis_table(
    flights: DataFrame,
    zones: AirportZones,
    store: TableStore,
    years: Iterable[int] = STUDY_YEARS,
) -> dict[str, int]:
    """Write the analysis table, partitioned by year, for downstream reports.

    ``cleaning_report`` records row and null counts before and after cleaning. The post-cleaning
    counts also cover both time zones and the duration, showing how many flights are excluded from
    the duration reports.
    """
    profiled_columns = (*ANALYSIS_COLUMNS, "origin_tz", "dest_tz", "elapsed_minutes")
    null_counts = (count_if(isnull(name)).alias(name) for name in profiled_columns)
    observation = Observation()
    analysis = build_analysis_features(flights, zones, years).observe(
        observation, *null_counts
    )
    input_stats = profile_columns(flights.select(*ANALYSIS_COLUMNS)).selectExpr(
        "'before' AS stage", "column_name", "row_count", "null_count"
    )
    with store.commit() as commit:
        commit.replace(ANALYSIS_TABLE, analysis, partition_by=["year"])
        output_stats = [
            ("after", name, commit.rows[ANALYSIS_TABLE], n)
            for name, n in observation.get.items()
        ]
        report = input_stats.union(
            create_literal_df(store.spark, output_stats, input_stats.schema)
        )
        commit.replace(CLEANING_REPORT, report)
    return commit.rows
