"""Column expressions for flight dates and their calendar attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    dayofweek,
    dayofyear,
    expr,
    make_date,
    quarter,
    trunc,
    try_element_at,
    weekday,
    weekofyear,
    when,
)

from flightlake.functions.sql_text import identifier, string_literal

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def is_valid_date(
    year: str = "year", month: str = "month", day: str = "day_of_month"
) -> Column:
    """Check whether the columns form a valid date in the years 1 to 9999.

    Uses plain arithmetic because Spark's date constructors raise on invalid input.
    """
    y = identifier(year)
    m = identifier(month)
    d = identifier(day)
    return expr(
        f"""{y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND CASE
              WHEN {m} IN (4, 6, 9, 11) THEN 30
              WHEN {m} != 2 THEN 31
              WHEN {y} % 4 = 0 AND ({y} % 100 != 0 OR {y} % 400 = 0) THEN 29
              ELSE 28
            END"""
    )


def date_from_parts(
    year: str = "year", month: str = "month", day: str = "day_of_month"
) -> Column:
    """Build a date from year, month and day columns, returning null if it is invalid."""
    return when(is_valid_date(year, month, day), make_date(year, month, day))


def iso_weekday(date: str) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return weekday(date) + 1


def sunday_week(date: str) -> Column:
    """Return the week number (1 to 54), with weeks starting on Sunday and 1 January in week 1."""
    jan_first_offset = dayofweek(trunc(date, "year")) - 1
    return ceil((dayofyear(date) + jan_first_offset) / 7).cast("int")


def day_name(date: str) -> Column:
    """Return the full English name of the weekday."""
    return _lookup_name(DAY_NAMES, iso_weekday(date))


def month_name(date: str) -> Column:
    """Return the full English name of the month."""
    return _lookup_name(MONTH_NAMES, F.month(date))


def year_month(date: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def calendar_columns(date: str) -> dict[str, Column]:
    """Return calendar attribute expressions keyed by column name, for use with ``withColumns``."""
    return {
        "iso_week": weekofyear(date),
        "sunday_week": sunday_week(date),
        "quarter": quarter(date),
        "day_of_year": dayofyear(date),
        "day_name": day_name(date),
        "month_name": month_name(date),
        "year_month": year_month(date),
    }


def _lookup_name(names: Sequence[str], position: Column) -> Column:
    return try_element_at(
        expr(f"array({', '.join(map(string_literal, names))})"), position
    )
