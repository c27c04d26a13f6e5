"""Cleaning rules for known data quality issues in the raw flights."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, when

from flightlake.functions.calendar import is_valid_date
from flightlake.functions.clock import is_out_of_range
from flightlake.operators.selection import (
    STUDY_YEARS,
    filter_valid_dates,
    filter_operated,
)
from flightlake.schemas import ANALYSIS_COLUMNS, CAUSE_COLUMNS, CLOCK_COLUMNS


def has_time_out_of_range(time_cols: Sequence[str] = CLOCK_COLUMNS) -> Column:
    """Return whether any of a row's HHMM time columns is outside the range 1 to 2400."""
    return reduce(or_, map(is_out_of_range, time_cols))


def apply_cleaning_rules(flights: DataFrame) -> DataFrame:
    """List out-of-range time columns in ``offending_columns`` and fill null delay causes.

    Flagged rows are otherwise left unchanged for the caller to remove. In the remaining rows,
    ``offending_columns`` is null and null delay causes are set to 0.
    """
    has_invalid_time = has_time_out_of_range()
    invalid_col_names = concat_ws(
        ",", *(when(is_out_of_range(name), name) for name in CLOCK_COLUMNS)
    )
    filled_causes = {
        cause: coalesce(cause, when(~has_invalid_time, 0)) for cause in CAUSE_COLUMNS
    }
    return flights.withColumns(
        {
            **filled_causes,
            "offending_columns": when(has_invalid_time, invalid_col_names),
        }
    )


def study_flights(flights: DataFrame, years: Iterable[int] = STUDY_YEARS) -> DataFrame:
    """Return the deduplicated analysis columns and date of operated flights in the given years."""
    eligible_df = filter_operated(flights, years).filter(is_valid_date())
    return filter_valid_dates(eligible_df.select(*ANALYSIS_COLUMNS).distinct())
