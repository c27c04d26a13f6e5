"""Build and maintain the airline, airport and date dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    nullif,
    row_number,
)

from flightlake import schemas
from flightlake.functions.calendar import iso_weekday
from flightlake.functions.text import city_name, trim_truncate
from flightlake.operators.keys import greatest_id, assign_dimension_keys
from flightlake.operators.selection import filter_valid_dates
from flightlake.sources.scratch import materialize

# Surrogate key of the Unknown member, referenced by facts with no matching dimension row.
UNKNOWN_ID = 0

# Airline codes and descriptions are truncated to these lengths on load.
AIRLINE_CODE_LENGTH = 10
AIRLINE_DESCRIPTION_LENGTH = 100


class Dimension(NamedTuple):
    """A dimension's table name, surrogate key, natural key and sort column for key assignment."""

    table: str
    key: str
    natural_key: str
    order: str
    has_unknown: bool = False


AIRLINE = Dimension("dim_airline", "airline_id", "code", "code", has_unknown=True)
AIRPORT = Dimension(
    "dim_airport", "airport_id", "code", "source_airport_id", has_unknown=True
)
DATE = Dimension("dim_date", "date_id", "full_date", "full_date")
HOLIDAY = Dimension("dim_holiday", "holiday_id", "holiday_date", "holiday_date")

DIMENSIONS = (AIRLINE, AIRPORT, DATE)

# Foreign keys of the fact table. Airport is a role-playing dimension (origin and destination).
FACT_KEYS = {
    "airline_id": AIRLINE,
    "origin_airport_id": AIRPORT,
    "destination_airport_id": AIRPORT,
    "date_id": DATE,
}


def clean_airlines(airlines: DataFrame) -> DataFrame:
    """Trim and truncate the raw lookup, drop blank codes and set empty descriptions to null."""
    description = trim_truncate("description", AIRLINE_DESCRIPTION_LENGTH)
    return airlines.select(
        trim_truncate("code", AIRLINE_CODE_LENGTH).alias("code"),
        nullif(description, lit("")).alias("description"),
    ).filter("code != ''")


def airline_members(airlines: DataFrame) -> DataFrame:
    """Return one row per cleaned airline code, keeping the description that sorts first."""
    return (
        clean_airlines(airlines)
        .groupBy("code")
        .agg(expr("min(description) AS description"))
    )


def take_census(flights: DataFrame) -> DataFrame:
    """Count flights per source date and per airport id and name in a single scan.

    The small, materialized result keeps the source column names, with nulls outside each grouping
    set, so it can replace ``flights`` as the input to ``date_members`` and ``airport_members``.
    """
    grouping_sets = [
        list(schemas.DATE_COLUMNS),
        ["origin_airport_id", "origin_city_name", "origin_state_nm"],
        ["dest_airport_id", "dest_city_name", "dest_state_nm"],
    ]
    columns = (column for grouping_set in grouping_sets for column in grouping_set)
    return materialize(flights.groupingSets(grouping_sets, *columns).count())


def date_members(flights: DataFrame) -> DataFrame:
    """Return one row per valid flight date. The weekday is derived, not read from the source."""
    return (
        filter_valid_dates(flights.select(*schemas.DATE_COLUMNS).distinct())
        .withColumn("day_of_week", iso_weekday("flight_date"))
        .withColumnRenamed("flight_date", "full_date")
    )


def unpivot_airports(flights: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each flight into an origin row and a destination row, retaining ``keep_cols``."""
    airports_df = flights.selectExpr(
        *keep_cols,
        """stack(2, origin_airport_id, origin_city_name, origin_state_nm,
                    dest_airport_id, dest_city_name, dest_state_nm)
           AS (source_airport_id, city_name, state_name)""",
    )
    return airports_df.withColumn("city_name", city_name("city_name"))


def airport_members(flights: DataFrame) -> DataFrame:
    """Return one row per airport id, so that a renamed city cannot cause join fan-out.

    If an airport has several names, the first when sorted by city and then state is kept.
    """
    names_df = (
        unpivot_airports(flights).filter("source_airport_id IS NOT NULL").distinct()
    )
    return _deduplicate_airport_names(
        names_df, asc_nulls_last("city_name"), asc_nulls_last("state_name")
    )


def assign_surrogate_keys(
    dimension: Dimension, members_df: DataFrame, after: int = 0
) -> DataFrame:
    """Convert members to dimension rows with surrogate keys starting at ``after + 1``."""
    keyed_df = assign_dimension_keys(members_df, dimension.key, dimension.order, after)
    return keyed_df.to(schemas.STAR_TABLES[dimension.table])


def unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Return the dimension's Unknown row, with every column null except the surrogate key."""
    unknown_df = spark.sql(f"SELECT {UNKNOWN_ID}L AS {dimension.key}")
    return unknown_df.to(schemas.STAR_TABLES[dimension.table])


def build_dimension(dimension: Dimension, members_df: DataFrame) -> DataFrame:
    """Build a dimension table with keys starting at 1, plus its Unknown row if it has one."""
    dimension_df = assign_surrogate_keys(dimension, members_df)
    if dimension.has_unknown:
        return dimension_df.unionByName(
            unknown_member(members_df.sparkSession, dimension)
        )
    return dimension_df


def build_dimensions(flights: DataFrame, airlines: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimensions for a full load, keyed by table name.

    ``flights`` may be either the flight records or the output of ``take_census``.
    """
    return {
        AIRLINE.table: build_dimension(AIRLINE, airline_members(airlines)),
        AIRPORT.table: build_dimension(AIRPORT, airport_members(flights)),
        DATE.table: build_dimension(DATE, date_members(flights)),
    }


def build_new_dimension_rows(
    dimension: Dimension, members_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Build rows for members not yet in the dimension, with keys continuing from its maximum."""
    new_members_df = members_df.join(existing_df, dimension.natural_key, "left_anti")
    return assign_surrogate_keys(
        dimension, new_members_df, after=greatest_id(existing_df, dimension.key)
    )


def merge_airport_names(existing_df: DataFrame, flights: DataFrame) -> DataFrame:
    """Upsert each airport's latest names into the dimension, preserving its keys (SCD Type 1).

    ``action`` indicates whether a row is inserted, updated or unchanged.
    """
    last_seen_df = (
        unpivot_airports(filter_valid_dates(flights), "flight_date")
        .groupBy("source_airport_id", "city_name", "state_name")
        .agg(expr("max(flight_date) AS last_seen"))
        .dropna()
    )
    latest_df = _deduplicate_airport_names(
        last_seen_df, desc("last_seen"), "city_name", "state_name"
    )
    updates_df = latest_df.withColumnsRenamed(
        {"city_name": "new_city", "state_name": "new_state"}
    )
    next_id_sql = """coalesce(max(airport_id) OVER (), 0)
                 + row_number() OVER (ORDER BY airport_id NULLS FIRST, source_airport_id)"""
    return existing_df.join(updates_df, "code", "full").selectExpr(
        f"coalesce(airport_id, {next_id_sql}) AS airport_id",
        "code",
        "coalesce(new_city, city_name) AS city_name",
        "coalesce(new_state, state_name) AS state_name",
        """CASE WHEN airport_id IS NULL THEN 'inserted'
                WHEN new_city IS NULL OR (new_city <=> city_name AND new_state <=> state_name)
                THEN 'unchanged' ELSE 'updated' END AS action""",
    )


def build_airport_name_history(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of airport city names, with ``valid_from`` and ``valid_to``.

    Same-day conflicts resolve to the name that sorts first. Reverting to an earlier name creates
    a new version.
    """
    airport_window = Window.partitionBy("source_airport_id").orderBy(
        "flight_date", "city_name"
    )

    def filter_changed(df: DataFrame, column: str) -> DataFrame:
        has_changed = ~lag(column).over(airport_window).eqNullSafe(col(column))
        return df.withColumn("changed", has_changed).filter("changed")

    names_df = unpivot_airports(filter_valid_dates(flights), "flight_date").drop(
        "state_name"
    )
    daily_names_df = filter_changed(names_df.dropna().distinct(), "flight_date")
    return filter_changed(daily_names_df, "city_name").select(
        "source_airport_id",
        row_number().over(airport_window).alias("version"),
        "city_name",
        col("flight_date").alias("valid_from"),
        lead("flight_date").over(airport_window).alias("valid_to"),
    )


def get_min_id_per_key(dimension: Dimension, existing_df: DataFrame) -> DataFrame:
    """Return the minimum id per natural key, for lookups in a dimension that may have duplicates."""
    return existing_df.groupBy(dimension.natural_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def map_duplicate_ids(dimension: Dimension, existing_df: DataFrame) -> DataFrame:
    """Map each ``removed_id`` to its ``surviving_id``, the minimum id with the same natural key."""
    min_id = F.min(dimension.key).over(Window.partitionBy(dimension.natural_key))
    return (
        existing_df.dropna(subset=dimension.natural_key)
        .select(
            lit(dimension.table).alias("table_name"),
            col(dimension.key).alias("removed_id"),
            min_id.alias("surviving_id"),
        )
        .filter("removed_id != surviving_id")
    )


def _deduplicate_airport_names(
    names_df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Keep the first name per airport by ``order_by``, adding the id as a string ``code``."""
    row_num = row_number().over(
        Window.partitionBy("source_airport_id").orderBy(*order_by)
    )
    return (
        names_df.withColumn("place", row_num)
        .filter("place = 1")
        .selectExpr(
            "source_airport_id",
            "string(source_airport_id) AS code",
            "city_name",
            "state_name",
        )
    )
