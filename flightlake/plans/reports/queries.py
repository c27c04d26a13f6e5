"""Queries that compare carriers, airports, routes and delay categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.functions.delays import CATEGORY_LABELS, delay_category, flight_status
from flightlake.operators import exploration, punctuality
from flightlake.operators.cleaning import study_flights
from flightlake.operators.features import AirportZones
from flightlake.operators.ordering import reindex_by_labels
from flightlake.operators.selection import filter_operated, get_operated_delays
from flightlake.operators.summaries import (
    count_by,
    get_most_frequent_values,
    rank_by_mean,
    with_share,
)
from flightlake.sources.tables import (
    read_flights,
    read_persisted_analysis,
    read_staged,
    read_zones,
)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the flights once and compute counts and mean delays for all eight standard reports."""
    if (persisted_analysis := read_persisted_analysis(spark, data_dir)) is not None:
        return exploration.build_standard_reports(persisted_analysis)
    cleaned_flights = study_flights(read_staged(spark, data_dir))
    return exploration.build_standard_reports(get_operated_delays(cleaned_flights))


def carrier_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean total delay, highest first."""
    return rank_by_mean(
        get_operated_delays(read_flights(spark, data_dir)), "op_unique_carrier"
    )


def busiest_origins(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the airports with the most operated departures and their share of the total."""
    return get_most_frequent_values(
        filter_operated(read_flights(spark, data_dir)), "origin", count
    )


def delay_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operated flights per delay category, in order of increasing severity."""
    delays = get_operated_delays(read_flights(spark, data_dir))
    counts = count_by(delays, delay_category("total_delay").alias("delay_category"))
    return reindex_by_labels(counts, "delay_category", CATEGORY_LABELS)


def carrier_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operated flights per carrier, pivoted by delay category."""
    delays = get_operated_delays(read_flights(spark, data_dir))
    return punctuality.build_category_crosstab(delays, "op_unique_carrier")


def flight_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed (0), cancelled (1) and diverted (2) flights per year and carrier."""
    group_columns = ("year", "op_unique_carrier")
    counts = count_by(
        read_flights(spark, data_dir), *group_columns, flight_status().alias("status")
    )
    return with_share(counts, within=group_columns)


def late_departure_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a late arrival given a late departure, by delay category."""
    return punctuality.compute_category_transitions(read_flights(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's yearly delay minutes by the five reported causes."""
    return punctuality.compute_cause_shares(
        read_flights(spark, data_dir), "year", "op_unique_carrier"
    )


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by cancellations, late departures and late arrivals."""
    return punctuality.score_airports(read_flights(spark, data_dir))


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each carrier's five most delayed routes and compare it with other carriers on them."""
    return punctuality.find_most_delayed_routes(read_flights(spark, data_dir))


def schedule_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual with scheduled flight duration for each carrier and route."""
    zones = AirportZones(read_zones(spark, data_dir))
    return punctuality.compute_route_overruns(read_flights(spark, data_dir), zones)


def duration_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categories derived from flight duration with those derived from delay."""
    zones = AirportZones(read_zones(spark, data_dir))
    return exploration.compare_delay_categories(read_flights(spark, data_dir), zones)
