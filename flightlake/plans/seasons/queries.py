"""Queries that aggregate flights by day, weekday, month, year and holiday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.functions.calendar import (
    DAY_NAMES,
    MONTH_NAMES,
    day_name,
    month_name,
    year_month,
)
from flightlake.operators import seasons
from flightlake.operators.ordering import reindex_by_labels
from flightlake.operators.selection import (
    filter_valid_dates,
    get_dated_delays,
    filter_operated,
    get_operated_delays,
)
from flightlake.operators.summaries import count_by, mean_by
from flightlake.sources.tables import read_flights


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean total delay by calendar month, ordered January to December."""
    delays = get_dated_delays(read_flights(spark, data_dir))
    means = mean_by(delays, month_name("flight_date").alias("month_name"))
    return reindex_by_labels(means, "month_name", MONTH_NAMES)


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean total delay by day of week, ordered Monday to Sunday."""
    delays = get_dated_delays(read_flights(spark, data_dir))
    means = mean_by(delays, day_name("flight_date").alias("day_name"))
    return reindex_by_labels(means, "day_name", DAY_NAMES)


def delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean total delay by year."""
    return mean_by(get_operated_delays(read_flights(spark, data_dir)), "year")


def delay_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total delay between US federal holidays and other days."""
    return seasons.compare_holidays_to_other_days(read_flights(spark, data_dir))


def flights_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operated flights per day, omitting days with none."""
    return count_by(
        filter_valid_dates(filter_operated(read_flights(spark, data_dir))),
        "flight_date",
    )


def flights_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operated flights per month, omitting months with none."""
    flights = filter_valid_dates(filter_operated(read_flights(spark, data_dir)))
    return count_by(flights, year_month("flight_date").alias("year_month"))


def federal_holiday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each US federal holiday in the data's date range with flight count and mean delay."""
    return seasons.summarize_holiday_traffic(read_flights(spark, data_dir))


def holiday_window_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and delay from three days before to three days after each travel holiday."""
    return seasons.compute_travel_window_delays(read_flights(spark, data_dir))


def seasonal_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly and quarterly seasonality in traffic and delay, adjusted for yearly growth."""
    return seasons.compute_seasonal_index(read_flights(spark, data_dir))


def traffic_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's monthly departures with the same month of the previous year."""
    return seasons.compare_year_over_year(read_flights(spark, data_dir))


def rolling_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's rolling mean delay over a trailing 28-day window."""
    return seasons.compute_rolling_mean_delay(
        read_flights(spark, data_dir), "op_unique_carrier"
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cancellations by reason as a share of that month's scheduled flights."""
    return seasons.count_monthly_cancellations(read_flights(spark, data_dir))
