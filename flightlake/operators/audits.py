"""Data quality checks on raw flights: duplicates, key conflicts, unmatched codes, consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, xxhash64

from flightlake.functions.calendar import date_from_parts, iso_weekday
from flightlake.functions.clock import MINUTES_PER_DAY, parse_hhmm
from flightlake.operators.dimensions import unpivot_airports, clean_airlines
from flightlake.operators.summaries import count_by
from flightlake.schemas import ANALYSIS_COLUMNS, CAUSE_COLUMNS, DATE_COLUMNS
from flightlake.sources.scratch import materialize


def find_duplicate_groups(flights: DataFrame) -> DataFrame:
    """Return groups of flights that are duplicates on the analysis columns.

    ``copies`` is the group's row count and ``variants`` its distinct row count over all columns.
    Duplicates are rare, so only hashes are shuffled first to find candidates for full comparison.
    """
    hashed_df = flights.withColumn("hash", xxhash64(*ANALYSIS_COLUMNS))
    duplicate_hashes_df = materialize(
        count_by(hashed_df, "hash").filter("flights > 1").select("hash")
    )
    return (
        count_by(
            hashed_df.join(duplicate_hashes_df, "hash", "left_semi"), *flights.columns
        )
        .groupBy(*ANALYSIS_COLUMNS)
        .agg(expr("sum(flights) AS copies"), expr("count(*) AS variants"))
        .filter("copies > 1")
    )


def count_key_conflicts(flights: DataFrame) -> DataFrame:
    """Count distinct tuples, distinct keys and keys with multiple tuples for dates and airports."""

    def count_conflicts(dimension: str, df: DataFrame, *key_cols: str) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*key_cols)
            .agg(expr("count(*) AS tuples"))
            .selectExpr(
                f"'{dimension}' AS dimension",
                "coalesce(sum(tuples), 0) AS distinct_tuples",
                "count(*) AS distinct_keys",
                "count_if(tuples > 1) AS conflicting_keys",
            )
        )

    date_conflicts_df = count_conflicts(
        "date", flights.select(*DATE_COLUMNS, "day_of_week"), *DATE_COLUMNS
    )
    return date_conflicts_df.unionByName(
        count_conflicts("airport", unpivot_airports(flights), "source_airport_id")
    )


def find_unmatched_codes(
    flights: DataFrame, airlines: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return carriers not in ``airlines`` and airports not in ``zones``, with flight counts."""
    code_counts_df = count_by(
        flights, "op_unique_carrier", "origin", "dest"
    ).selectExpr(
        """stack(3, 'airlines', op_unique_carrier,
                    'airport_zones', origin,
                    'airport_zones', nullif(dest, origin)) AS (lookup, code)""",
        "flights",
    )
    lookup_codes_df = (
        clean_airlines(airlines)
        .selectExpr("'airlines' AS lookup", "code")
        .unionByName(zones.selectExpr("'airport_zones' AS lookup", "iata AS code"))
    )
    # Every flight has exactly one carrier, so the carrier counts sum to the total flight count.
    share = expr("flights / sum(if(lookup = 'airlines', flights, 0)) OVER ()")
    return (
        code_counts_df.groupBy("lookup", "code")
        .agg(expr("sum(flights) AS flights"))
        .withColumn("share", share)
        .filter("code IS NOT NULL")
        .join(lookup_codes_df, ["lookup", "code"], "left_anti")
    )


def check_consistency(
    flights: DataFrame, group_col: str = "op_unique_carrier"
) -> DataFrame:
    """Count the ``checked`` and ``failed`` rows for each group and consistency rule."""
    rules = _consistency_rules()
    results_df = flights.withColumn("flight_date", date_from_parts()).select(
        group_col, *(condition.alias(name) for name, condition in rules.items())
    )
    rule_counts_sql = ", ".join(
        f"struct('{name}' AS rule, count({name}) AS checked, count_if(NOT {name}) AS failed)"
        for name in rules
    )
    counts_df = results_df.groupBy(group_col).agg(
        expr(f"array({rule_counts_sql}) AS tallies")
    )
    return counts_df.select(group_col, inline("tallies"))


def _consistency_rules() -> dict[str, Column]:
    """Return rule conditions by name: true on pass, false on failure, null if not applicable."""
    has_cause_sql = f"coalesce({', '.join(CAUSE_COLUMNS)}) IS NOT NULL"
    cause_sum_sql = " + ".join(f"coalesce({cause}, 0L)" for cause in CAUSE_COLUMNS)
    return {
        "real_date": expr("flight_date IS NOT NULL"),
        "weekday": iso_weekday("flight_date") == col("day_of_week"),
        "dep_clock": _times_match_delay("crs_dep_time", "dep_delay", "dep_time"),
        "arr_clock": _times_match_delay("crs_arr_time", "arr_delay", "arr_time"),
        "cause_sum": expr(
            f"CASE WHEN {has_cause_sql} THEN ({cause_sum_sql}) <=> arr_delay END"
        ),
        "cancellation_code": expr("(cancellation_code IS NULL) = (cancelled = 0)"),
        "status": expr("cancelled = 0 OR diverted = 0"),
    }


def _times_match_delay(scheduled_col: str, delay_col: str, actual_col: str) -> Column:
    diff_minutes = (
        col(delay_col).cast("bigint")
        + parse_hhmm(scheduled_col)
        - parse_hhmm(actual_col)
    )
    return diff_minutes % MINUTES_PER_DAY == 0
