"""Small, fixed-size lookup tables for holidays and airport time zones."""

from __future__ import annotations

from calendar import FRIDAY, MONDAY, SATURDAY, SUNDAY, THURSDAY
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas
from flightlake.sources.literals import create_literal_df

# Placeholder year for dates defined only by month and day.
_ANCHOR_YEAR = 2024


@dataclass(frozen=True)
class Holiday:
    """An annual holiday on ``day`` of ``month``, or the first ``weekday`` on or after that date."""

    name: str
    month: int
    day: int
    weekday: int | None = None
    first_year: int = 1

    def placements(self) -> Iterator[tuple[date, int]]:
        """Yield the seven (date, weekday) combinations on which the holiday can fall."""
        start_date = date(_ANCHOR_YEAR, self.month, self.day)
        for offset in range(7):
            if self.weekday is None:
                yield start_date, offset
            else:
                yield start_date + timedelta(offset), int(self.weekday)


# The eleven US federal holidays. A month's third Monday is the first one on or after the 15th.
FEDERAL_HOLIDAYS = (
    Holiday("New Year's Day", 1, 1),
    Holiday("Martin Luther King Jr. Day", 1, 15, MONDAY),
    Holiday("Washington's Birthday", 2, 15, MONDAY),
    Holiday("Memorial Day", 5, 25, MONDAY),
    Holiday("Juneteenth", 6, 19, first_year=2021),
    Holiday("Independence Day", 7, 4),
    Holiday("Labor Day", 9, 1, MONDAY),
    Holiday("Columbus Day", 10, 8, MONDAY),
    Holiday("Veterans Day", 11, 11),
    Holiday("Thanksgiving", 11, 22, THURSDAY),
    Holiday("Christmas Day", 12, 25),
)

# Federal holidays with high travel demand.
TRAVEL_HOLIDAYS = (
    "New Year's Day",
    "Memorial Day",
    "Independence Day",
    "Labor Day",
    "Thanksgiving",
    "Christmas Day",
)
TRAVEL_WINDOW_DAYS = 3

# The (day offset, weekday) of the additional observed date for a holiday that falls on a weekend.
_OBSERVED_DAY_SHIFTS = {SATURDAY: (-1, int(FRIDAY)), SUNDAY: (1, int(MONDAY))}

# The warehouse's nine fixed-date holidays: month, day and description.
RECURRING_HOLIDAYS = (
    (1, 1, "Año Nuevo"),
    (5, 1, "Día del Trabajo"),
    (6, 30, "Día del Ejército"),
    (9, 15, "Día de la Independencia"),
    (10, 20, "Revolución"),
    (11, 1, "Día de Todos los Santos"),
    (12, 24, "Nochebuena"),
    (12, 25, "Navidad"),
    (12, 31, "Año Viejo"),
)

# Time zones of 35 major US airports, used as a fallback when no fuller lookup table is available.
MAJOR_AIRPORT_ZONES = {
    "Pacific/Honolulu": ("HNL", "ITO", "KOA", "OGG", "LIH"),
    "America/Anchorage": ("ANC", "FAI", "JNU"),
    "America/Los_Angeles": ("LAX", "SFO", "SAN", "SEA", "PDX", "SJC", "SMF", "LAS"),
    "America/Phoenix": ("PHX", "TUS"),
    "America/Denver": ("DEN", "SLC"),
    "America/Chicago": ("DFW", "IAH", "ORD", "MSP", "STL", "MCI", "AUS"),
    "America/New_York": ("ATL", "MIA", "CLT", "JFK", "EWR", "BOS", "IAD", "DCA"),
}

_DAY_KEY_SCHEMA = "on_month int, on_day int, on_weekday int, from_year int"


def build_federal_holiday_lookup(
    spark: SparkSession, holidays: Sequence[Holiday] = FEDERAL_HOLIDAYS
) -> DataFrame:
    """Build a lookup of ``holiday_name`` and ``observed``, keyed by month, day and weekday.

    This key determines every holiday rule, so fewer than 100 rows cover any year.
    """
    rows = []
    for holiday in holidays:
        for day, weekday in holiday.placements():
            rows.append(
                (day.month, day.day, weekday, holiday.first_year, holiday.name, False)
            )
            if weekday in _OBSERVED_DAY_SHIFTS:
                offset, observed_weekday = _OBSERVED_DAY_SHIFTS[weekday]
                observed_date = day + timedelta(offset)
                rows.append(
                    (
                        observed_date.month,
                        observed_date.day,
                        observed_weekday,
                        holiday.first_year,
                        holiday.name,
                        True,
                    )
                )
    return create_literal_df(
        spark, rows, f"{_DAY_KEY_SCHEMA}, holiday_name string, observed boolean"
    )


def build_travel_window_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup of ``holiday_name`` and ``day_offset`` for the days around travel holidays.

    Rows are keyed by month, day and weekday.
    """
    rows = []
    for holiday in FEDERAL_HOLIDAYS:
        if holiday.name not in TRAVEL_HOLIDAYS:
            continue
        for day, weekday in holiday.placements():
            for offset in range(-TRAVEL_WINDOW_DAYS, TRAVEL_WINDOW_DAYS + 1):
                travel_date = day + timedelta(offset)
                key = (
                    travel_date.month,
                    travel_date.day,
                    (weekday + offset) % 7,
                    holiday.first_year,
                )
                rows.append((*key, holiday.name, offset))
    return create_literal_df(
        spark, rows, f"{_DAY_KEY_SCHEMA}, holiday_name string, day_offset int"
    )


def build_holiday_dimension(
    spark: SparkSession, holidays: Sequence[tuple[int, int, str]] = RECURRING_HOLIDAYS
) -> DataFrame:
    """Build the holiday dimension, with keys in date order. Facts join to it regardless of year."""
    if len({(month, day) for month, day, _ in holidays}) != len(holidays):
        raise ValueError("two holidays fall on the same day")
    rows = [
        (holiday_key, date(_ANCHOR_YEAR, month, day), month, day, description)
        for holiday_key, (month, day, description) in enumerate(
            sorted(holidays), start=1
        )
    ]
    return create_literal_df(spark, rows, schemas.DIM_HOLIDAY)


def build_airport_zone_lookup(spark: SparkSession) -> DataFrame:
    """Build the default airport time zone lookup, with columns ``iata`` and ``zone_name``."""
    rows = [
        (iata, zone)
        for zone, airports in MAJOR_AIRPORT_ZONES.items()
        for iata in airports
    ]
    return create_literal_df(spark, rows, schemas.AIRPORT_ZONES)
