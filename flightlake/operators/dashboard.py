"""Denormalized extracts and dashboard aggregates built from the star schema.

Cancelled flights are stored with zero delay, so they are excluded from every mean.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, month, quarter, when, year

from flightlake.functions.delays import LATE_MINUTES, delay_category, total_delay
from flightlake.operators.facts import with_delay_category
from flightlake.schemas import CAUSE_COLUMNS
from flightlake.sources.lookups import build_holiday_dimension

StarSchema = Mapping[str, DataFrame]

_NOT_CANCELLED = "cancelled IS NOT TRUE"

# Grouping column for each dashboard tile.
_TILE_DIMENSIONS = {
    "year": "year",
    "month": "month",
    "airline": "airline_code",
    "origin_state": "origin_state",
    "delay_category": "category",
}


def join_dimensions(tables: StarSchema) -> DataFrame:
    """Left-join the facts to the date, airline and airport dimensions; unknown ids yield nulls."""

    def select_airports(role: str) -> DataFrame:
        return tables["dim_airport"].selectExpr(
            f"airport_id AS {role}_airport_id",
            f"city_name AS {role}_city",
            f"state_name AS {role}_state",
        )

    return (
        join_date_and_airline(tables)
        .join(select_airports("origin"), "origin_airport_id", "left")
        .join(select_airports("destination"), "destination_airport_id", "left")
    )


def join_date_and_airline(tables: StarSchema) -> DataFrame:
    """Add ``full_date``, ``airline_code`` and ``airline_name`` to the facts; null if unknown."""
    airlines_df = tables["dim_airline"].selectExpr(
        "airline_id", "code AS airline_code", "description AS airline_name"
    )
    dates_df = tables["dim_date"].select("date_id", "full_date")
    return (
        tables["fact_flights"]
        .join(dates_df, "date_id", "left")
        .join(airlines_df, "airline_id", "left")
    )


def wide_extract(tables: StarSchema) -> DataFrame:
    """Return one denormalized row per fact, for tools that cannot join."""
    return with_delay_category(join_dimensions(tables)).select(
        "flight_id",
        "full_date",
        "airline_code",
        "airline_name",
        "origin_city",
        "origin_state",
        "destination_city",
        "destination_state",
        "cancelled",
        "diverted",
        "total_delay",
        "delay_category",
    )


def drill_down(tables: StarSchema) -> DataFrame:
    """Roll up facts by year, quarter and airline. ``depth`` runs from 3 to 0 (grand total)."""
    derived_cols = {
        "year": year("full_date"),
        "quarter": quarter("full_date"),
        "total_delay": total_delay(),
    }
    rollup_cols = ("year", "quarter", "airline_code")
    base_agg_df = (
        join_date_and_airline(tables)
        .withColumns(derived_cols)
        .groupBy(*rollup_cols)
        .agg(*_base_aggregates())
    )
    return (
        base_agg_df.rollup(*rollup_cols)
        .agg(
            expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth"),
            *_rollup_aggregates(),
        )
        .select(
            "depth",
            *rollup_cols,
            "facts",
            "cancelled_facts",
            "diverted_facts",
            "mean_total_delay",
        )
    )


def holiday_comparison(tables: StarSchema) -> DataFrame:
    """Return day, fact and cancellation counts and the mean delay for each recurring holiday.

    Non-holidays are grouped under ``holiday_id`` 0.
    """
    facts_df = tables["fact_flights"].withColumn("total_delay", total_delay())
    spark = facts_df.sparkSession
    holidays_df = build_holiday_dimension(spark)
    dates_df = tables["dim_date"].selectExpr(
        "date_id", "full_date", "month(full_date) AS month", "day(full_date) AS day"
    )
    totals_df = (
        facts_df.groupBy("date_id")
        .agg(*_base_aggregates())
        .join(dates_df.filter("full_date IS NOT NULL"), "date_id")
        .join(holidays_df, ["month", "day"], "left")
        .groupBy(expr("coalesce(holiday_id, 0) AS holiday_id"))
        .agg(expr("count(DISTINCT full_date) AS days"), *_rollup_aggregates())
        .drop("diverted_facts")
    )
    labels_df = holidays_df.select("holiday_id", "description").union(
        spark.sql("VALUES (0, NULL)")
    )
    return labels_df.join(totals_df, "holiday_id", "left").fillna(
        0, ["days", "facts", "cancelled_facts"]
    )


def tile_measures(tables: StarSchema) -> DataFrame:
    """Compute KPIs overall and by year, month, airline, origin state and delay category."""
    facts_df = (
        join_dimensions(tables)
        .withColumn("total_delay", total_delay())
        .withColumns(
            {
                "year": year("full_date"),
                "month": month("full_date"),
                "category": when(expr(_NOT_CANCELLED), delay_category("total_delay")),
            }
        )
    )
    tile_cases = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{name}'"
        for name, column in _TILE_DIMENSIONS.items()
    )
    labels_sql = ", ".join(f"string({column})" for column in _TILE_DIMENSIONS.values())
    measure_exprs = [
        f"CASE {tile_cases} ELSE 'overall' END AS tile",
        f"coalesce({labels_sql}) AS label",
        "count(*) AS facts",
        "count_if(cancelled) / count(*) AS cancelled_share",
        "count_if(diverted) / count(*) AS diverted_share",
        f"""avg(int(arr_delay <= {LATE_MINUTES})) FILTER (WHERE {_NOT_CANCELLED} AND diverted IS NOT TRUE)
            AS punctual_arrival_share""",
        f"avg(total_delay) FILTER (WHERE {_NOT_CANCELLED}) AS mean_total_delay",
        *(f"coalesce(sum({cause}), 0) AS {cause}_minutes" for cause in CAUSE_COLUMNS),
    ]
    grouped = facts_df.groupingSets(
        [[], *([column] for column in _TILE_DIMENSIONS.values())],
        *_TILE_DIMENSIONS.values(),
    )
    return grouped.agg(*map(expr, measure_exprs)).drop(*_TILE_DIMENSIONS.values())


def _base_aggregates() -> list[Column]:
    return [
        expr("count(*) AS facts"),
        expr("count_if(cancelled) AS cancelled_facts"),
        expr("count_if(diverted) AS diverted_facts"),
        expr(f"sum(total_delay) FILTER (WHERE {_NOT_CANCELLED}) AS delay_minutes"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        expr("sum(facts) AS facts"),
        expr("sum(cancelled_facts) AS cancelled_facts"),
        expr("sum(diverted_facts) AS diverted_facts"),
        expr(
            "try_divide(sum(delay_minutes), sum(facts - cancelled_facts)) AS mean_total_delay"
        ),
    ]
