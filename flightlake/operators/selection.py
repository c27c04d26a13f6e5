"""Common flight filters shared by the analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightlake.functions.calendar import date_from_parts, is_valid_date
from flightlake.functions.delays import total_delay

# The complete calendar years that exploratory analysis covers by default.
STUDY_YEARS = range(2011, 2022)


def filter_operated(
    flights: DataFrame, years: Iterable[int] | None = None
) -> DataFrame:
    """Return non-cancelled flights, including diverted ones, optionally limited to ``years``."""
    operated = flights.filter("cancelled = 0")
    return operated if years is None else operated.filter(col("year").isin(list(years)))


def filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Return flights with a valid calendar date, adding it as ``flight_date``."""
    return flights.filter(is_valid_date()).withColumn("flight_date", date_from_parts())


def filter_invalid_dates(flights: DataFrame) -> DataFrame:
    """Return flights with an invalid or incomplete date, which ``filter_valid_dates`` drops."""
    return flights.filter(date_from_parts().isNull())


def get_operated_delays(flights: DataFrame) -> DataFrame:
    """Return operated flights with a ``total_delay`` column."""
    return filter_operated(flights).withColumn("total_delay", total_delay())


def get_dated_delays(flights: DataFrame) -> DataFrame:
    """Return operated flights with a valid date, adding ``flight_date`` and ``total_delay``."""
    return filter_valid_dates(get_operated_delays(flights))
