"""Build the analysis table and its standard reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
)

from flightlake.functions.calendar import calendar_columns, day_name, month_name
from flightlake.functions.delays import CATEGORY_LABELS, delay_category
from flightlake.operators.cleaning import study_flights
from flightlake.operators.facts import with_delay_category
from flightlake.operators.features import (
    AirportZones,
    with_federal_holiday,
    with_local_times,
)
from flightlake.operators.selection import STUDY_YEARS, get_dated_delays
from flightlake.schemas import ANALYSIS_COLUMNS

# Derived columns in the analysis table. Most reports need only the main features.
MAIN_FEATURES = (
    "flight_date",
    "dep_local",
    "arr_local",
    "dep_utc",
    "arr_utc",
    "elapsed_minutes",
    "total_delay",
    "delay_category",
    "iso_week",
    "quarter",
    "day_of_year",
    "day_name",
    "month_name",
    "is_holiday",
)
ADDITIONAL_FEATURES = (
    "origin_tz",
    "dest_tz",
    "wall_clock_minutes",
    "holiday_name",
    "year_month",
)

# When categorizing by clock duration, a null duration falls into the most severe category.
MISSING_DURATION_LABEL = CATEGORY_LABELS[-1]


def with_clock_duration(flights: DataFrame, zones: AirportZones) -> DataFrame:
    """Add UTC times and ``elapsed_minutes`` from ``flight_date`` and the raw clock times.

    A null arrival time is treated as midnight, and overnight flights are detected by comparing
    local times. Use ``AirportZones.with_utc_times`` for actual durations.
    """
    filled = flights.fillna(0, ["arr_time", "arr_delay"])
    return zones.with_utc_times(filled, rollover="local")


def build_analysis_features(
    flights: DataFrame, zones: AirportZones, years: Iterable[int] = STUDY_YEARS
) -> DataFrame:
    """Build time, delay and calendar features for deduplicated operated flights in ``years``."""
    with_times = with_local_times(
        with_clock_duration(study_flights(flights, years), zones)
    )
    enriched = with_delay_category(with_times).withColumns(
        calendar_columns("flight_date")
    )
    return with_federal_holiday(enriched).select(
        *ANALYSIS_COLUMNS, *MAIN_FEATURES, *ADDITIONAL_FEATURES
    )


def build_standard_reports(
    flights: DataFrame,
    measure: str = "total_delay",
    top_origins: int = 10,
    null_label: str | None = None,
) -> DataFrame:
    """Compute the flight count and mean ``measure`` per ``report`` and ``label`` in one scan.

    The reports are carrier, origin (busiest only), category, month, weekday, year, year_month and
    holiday. The last five are rolled up from daily totals. ``null_label`` is the category assigned
    to flights whose measure is null.
    """
    group_cols = ("op_unique_carrier", "origin", "category", "flight_date")
    totals = (
        flights.withColumn("category", delay_category(measure, null_label=null_label))
        .groupingSets([[column] for column in group_cols], *group_cols)
        .agg(
            count("*").alias("flights"),
            count(measure).alias("measured"),
            F.sum(measure).alias("minutes"),
        )
    )
    reports = (
        with_federal_holiday(totals)
        .select("*", explode(_labels_by_report()).alias("report", "label"))
        .filter("label IS NOT NULL")
        .groupBy("report", "label")
        .agg(
            expr("sum(flights) AS flights"),
            expr("try_divide(sum(minutes), sum(measured))").alias(f"mean_{measure}"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("report").orderBy(desc("flights"), "label")
    )
    return (
        reports.withColumn("place", rank)
        .filter((col("report") != "origin") | (col("place") <= top_origins))
        .drop("place")
    )


def compare_delay_categories(flights: DataFrame, zones: AirportZones) -> DataFrame:
    """Count flights by clock duration category and total delay category."""
    duration_category = delay_category(
        "elapsed_minutes", null_label=MISSING_DURATION_LABEL
    )
    return (
        with_clock_duration(get_dated_delays(flights), zones)
        .groupBy(
            duration_category.alias("duration_category"),
            delay_category("total_delay").alias("delay_category"),
        )
        .agg(
            expr("count(*) AS flights"),
            expr("count_if(elapsed_minutes IS NULL) AS missing_duration"),
        )
    )


def _labels_by_report() -> Column:
    """Map each report name to an aggregate row's label, or null if the report does not apply."""
    labels = {
        "carrier": col("op_unique_carrier"),
        "origin": col("origin"),
        "category": col("category"),
        "month": month_name("flight_date"),
        "weekday": day_name("flight_date"),
        "year": expr("string(year(flight_date))"),
        "year_month": expr("substring_index(string(flight_date), '-', 2)"),
        "holiday": expr(
            "CASE WHEN is_holiday THEN 'Festivo' WHEN flight_date IS NOT NULL THEN 'No festivo' END"
        ),
    }
    return map_from_arrays(lit(list(labels)), array(*labels.values()))
