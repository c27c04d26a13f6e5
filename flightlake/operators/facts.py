"""Build and enrich the fact table and remap its foreign keys. Lookups never add or drop rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, quarter

from flightlake import schemas
from flightlake.functions.calendar import sunday_week
from flightlake.functions.delays import delay_category, is_set, total_delay
from flightlake.operators.dimensions import (
    AIRLINE,
    AIRPORT,
    DATE,
    FACT_KEYS,
    UNKNOWN_ID,
)
from flightlake.operators.keys import (
    count_distinct_in_block,
    id_block,
    assign_sequential_ids,
)
from flightlake.operators.selection import filter_valid_dates


def build_facts(
    flights: DataFrame,
    dimensions: Mapping[str, DataFrame],
    key_counts: DataFrame,
    after: int = 0,
) -> DataFrame:
    """Build one fact per flight with a valid date, with ids from ``after + 1`` in date order.

    Unmatched keys reference the Unknown row and null measures default to 0. Natural keys must be
    unique in ``dimensions``. Pass materialized tables so Spark can tell whether to broadcast them.
    ``key_counts`` is the output of ``dimensions.take_census`` for the same flights.
    """
    airlines = dimensions[AIRLINE.table].selectExpr(
        "code AS op_unique_carrier", "airline_id"
    )
    dates = dimensions[DATE.table].selectExpr("full_date AS flight_date", "date_id")
    # Cast the join key on the small dimension to avoid casting two ids per flight to strings.
    airports = (
        dimensions[AIRPORT.table]
        .filter("string(try_cast(code AS bigint)) = code")
        .selectExpr("try_cast(code AS bigint)", "airport_id")
    )
    source_ids = {
        "origin_airport_id": "origin_source_id",
        "dest_airport_id": "dest_source_id",
    }
    joined = (
        filter_valid_dates(flights.withColumnsRenamed(source_ids))
        .join(airlines, "op_unique_carrier", "left")
        .join(
            airports.toDF("origin_source_id", "origin_airport_id"),
            "origin_source_id",
            "left",
        )
        .join(
            airports.toDF("dest_source_id", "destination_airport_id"),
            "dest_source_id",
            "left",
        )
        .join(dates, "flight_date", "left")
    )
    facts = (
        joined.withColumns({flag: is_set(flag) for flag in ("cancelled", "diverted")})
        .select(*schemas.FACT_FLIGHTS.names[1:])
        .fillna(UNKNOWN_ID, list(FACT_KEYS))
        .fillna(0)
    )
    counts = (
        filter_valid_dates(key_counts)
        .join(dates, "flight_date")
        .select("date_id", "count")
    )
    return assign_sequential_ids(facts, "flight_id", counts, after)


def with_delay_category(df: DataFrame) -> DataFrame:
    """Add ``total_delay``, cast to int to match the table schemas, and ``delay_category``."""
    return df.withColumn("total_delay", total_delay()).withColumns(
        {
            "total_delay": F.expr("try_cast(total_delay AS int)"),
            "delay_category": delay_category("total_delay"),
        }
    )


def enrich_facts(facts: DataFrame, dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute the derived columns, overwriting existing values. Facts without a date are kept."""
    join_condition = F.expr("month(full_date) = month AND day(full_date) = day")
    date_attributes = (
        dates.select("date_id", "full_date")
        .join(holidays, join_condition, "left")
        .select(
            "date_id",
            sunday_week("full_date").alias("week"),
            quarter("full_date").alias("quarter"),
            "holiday_id",
        )
    )
    base = facts.drop(*schemas.FACT_DERIVED.names)
    enriched = with_delay_category(base).join(date_attributes, "date_id", "left")
    return enriched.select(*base.columns, *schemas.FACT_DERIVED.names)


def remap_foreign_keys(facts: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace removed dimension ids with surviving ids and flag changed rows as ``repointed``."""
    result = facts.withColumn("repointed", lit(False))
    for column, dimension in FACT_KEYS.items():
        id_lookup = id_map.filter(col("table_name") == dimension.table).selectExpr(
            f"removed_id AS {column}", "surviving_id"
        )
        updates = {
            column: coalesce("surviving_id", column),
            "repointed": F.expr("repointed OR surviving_id IS NOT NULL"),
        }
        result = (
            result.join(id_lookup, column, "left")
            .withColumns(updates)
            .drop("surviving_id")
        )
    return result.select(*facts.columns, "repointed")


def with_natural_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the fact table's surrogate keys with the natural keys used in the source."""
    facts = tables["fact_flights"]
    natural_key_cols = ("airline_code", "origin_code", "destination_code", "full_date")
    rename_map = dict(zip(FACT_KEYS, natural_key_cols, strict=True))
    columns = [rename_map.get(column, column) for column in facts.columns]
    for column, dimension in FACT_KEYS.items():
        lookup = tables[dimension.table].select(dimension.key, dimension.natural_key)
        facts = facts.join(lookup.toDF(column, rename_map[column]), column, "left")
    return facts.select(*columns)


def compute_monthly_control_totals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute monthly counts and sums for reconciling a loaded fact table with its source."""
    aggregates = {
        "facts": count("*"),
        "distinct_flight_ids": count_distinct_in_block("flight_id"),
        "cancelled_facts": count_if("cancelled"),
        "unknown_airline_facts": F.expr(f"count_if(airline_id = {UNKNOWN_ID})"),
        "dep_delay_sum": F.sum("dep_delay"),
        "arr_delay_sum": F.sum("arr_delay"),
    }
    return (
        facts.join(dates, "date_id", "left")
        .groupBy("year", "month", id_block("flight_id"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("year", "month")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
