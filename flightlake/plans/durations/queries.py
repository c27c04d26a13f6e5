"""Queries over the analysis table's ``elapsed_minutes``, computed from clock times as recorded.

These mirror the total delay queries, using flight duration as the measure. Flights with a null
duration are excluded from means and distributions and assigned the worst category. If ``data_dir``
is the target of ``analysis_table`` or ``staged_exploration``, they read the table persisted there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.functions.delays import delay_category
from flightlake.operators import association, distributions, exploration
from flightlake.operators.cleaning import study_flights
from flightlake.operators.features import AirportZones
from flightlake.operators.summaries import filter_most_frequent
from flightlake.sources.tables import read_persisted_analysis, read_staged, read_zones

_MEASURE = "elapsed_minutes"


def duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean durations for all eight standard reports."""
    return exploration.build_standard_reports(
        _read_durations(spark, data_dir),
        _MEASURE,
        null_label=exploration.MISSING_DURATION_LABEL,
    )


def duration_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count flights in equal-width duration bins."""
    return distributions.compute_histogram(
        _read_durations(spark, data_dir), _MEASURE, bins
    )


def carrier_duration_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration box plot statistics for each carrier."""
    return distributions.compute_box_plot_stats(
        _read_durations(spark, data_dir), "op_unique_carrier", _MEASURE
    )


def top_origin_duration_boxes(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Compute duration box plot statistics for the busiest origins, omitting any without data."""
    top_origin_flights = filter_most_frequent(
        _read_durations(spark, data_dir), "origin", count
    )
    return distributions.compute_box_plot_stats(top_origin_flights, "origin", _MEASURE)


def carrier_duration_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between carrier and duration category."""
    category = delay_category(_MEASURE, null_label=exploration.MISSING_DURATION_LABEL)
    categorized = _read_durations(spark, data_dir).withColumn("category", category)
    return association.chi_square(categorized, "op_unique_carrier", "category")


def _read_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    if (persisted := read_persisted_analysis(spark, data_dir)) is not None:
        return persisted
    zones = AirportZones(read_zones(spark, data_dir))
    return exploration.with_clock_duration(
        study_flights(read_staged(spark, data_dir)), zones
    )
