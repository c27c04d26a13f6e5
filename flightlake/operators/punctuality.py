"""On-time performance metrics for carriers, routes and airports."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, row_number, when

from flightlake.functions.delays import (
    CATEGORY_COLUMNS,
    CATEGORY_LABELS,
    LATE_MINUTES,
    delay_category,
)
from flightlake.operators.features import AirportZones
from flightlake.operators.selection import (
    filter_valid_dates,
    filter_operated,
    get_operated_delays,
)
from flightlake.operators.summaries import count_by, aggregate_delay_totals, with_share
from flightlake.schemas import CAUSE_COLUMNS
from flightlake.sources.literals import create_literal_df


def build_category_crosstab(
    flights: DataFrame, key: str, measure: str = "total_delay"
) -> DataFrame:
    """Return one row per key, with a count column for each category of ``measure``."""
    categorized = flights.withColumn(
        "category", delay_category(measure, labels=CATEGORY_COLUMNS)
    )
    return categorized.groupBy(key).agg(
        *(expr(f"count_if(category = '{name}') AS {name}") for name in CATEGORY_COLUMNS)
    )


def compute_category_transitions(flights: DataFrame) -> DataFrame:
    """Compute the distribution of arrival delay categories per departure delay category."""
    join_keys = ["departure_category", "arrival_category"]
    counts = count_by(
        filter_operated(flights).filter(
            "dep_delay IS NOT NULL AND arr_delay IS NOT NULL"
        ),
        delay_category("dep_delay").alias("departure_category"),
        delay_category("arr_delay").alias("arrival_category"),
    )
    category_pairs = create_literal_df(
        flights.sparkSession,
        product(CATEGORY_LABELS, repeat=2),
        "departure_category string, arrival_category string",
    )
    filled_counts = category_pairs.join(counts, join_keys, "left").fillna(0, "flights")
    return with_share(filled_counts, within=["departure_category"])


def compute_cause_shares(flights: DataFrame, *keys: str) -> DataFrame:
    """Break down each group's delay minutes by the five reported causes."""
    cause_structs = ", ".join(
        f"""struct('{cause}' AS cause, count_if({cause} > 0) AS affected_flights,
                   coalesce(sum({cause}), 0) AS delay_minutes)"""
        for cause in CAUSE_COLUMNS
    )
    totals = (
        filter_operated(flights)
        .groupBy(*keys)
        .agg(expr(f"array({cause_structs}) AS causes"))
    )
    return with_share(totals.select(*keys, inline("causes")), "delay_minutes", keys)


def find_most_delayed_routes(
    flights: DataFrame, top_n: int = 5, min_flights: int = 10
) -> DataFrame:
    """Return each carrier's ``top_n`` most delayed routes, with competitors' mean delay on each."""
    over_route = "OVER (PARTITION BY origin, dest)"
    rank_window = Window.partitionBy("op_unique_carrier").orderBy(
        desc("mean_total_delay"), "origin", "dest"
    )
    route_totals = aggregate_delay_totals(
        get_operated_delays(flights), "op_unique_carrier", "origin", "dest"
    )
    route_means = route_totals.selectExpr(
        "op_unique_carrier",
        "origin",
        "dest",
        "flights",
        "delay_minutes / flights AS mean_total_delay",
        f"""try_divide(sum(delay_minutes) {over_route} - delay_minutes, sum(flights) {over_route} - flights)
            AS rival_mean_total_delay""",
    )
    return (
        route_means.filter(col("flights") >= min_flights)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("op_unique_carrier", "position", *route_means.columns[1:])
    )


def score_airports(flights: DataFrame, min_departures: int = 30) -> DataFrame:
    """Compute each airport's traffic and its cancellation, late departure and late arrival rates.

    ``problem_rank`` ranks airports by late departure rate, highest first. Only airports with at
    least ``min_departures`` operated departures with a non-null delay are ranked.
    """
    movements = flights.selectExpr(
        "stack(2, origin, true, dep_delay, dest, false, arr_delay) AS (airport, departs, delay)",
        "cancelled",
    ).withColumn(
        "late", expr(f"CASE WHEN cancelled = 0 THEN int(delay > {LATE_MINUTES}) END")
    )
    airport_stats = movements.groupBy("airport").agg(
        expr("count_if(departs) AS departures"),
        expr("count_if(NOT departs) AS arrivals"),
        expr("avg(int(cancelled != 0)) FILTER (WHERE departs) AS cancelled_share"),
        expr("avg(late) FILTER (WHERE departs) AS late_departure_share"),
        expr("avg(late) FILTER (WHERE NOT departs) AS late_arrival_share"),
        (expr("count(late) FILTER (WHERE departs)") >= min_departures).alias("ranked"),
    )
    rank = F.rank().over(
        Window.partitionBy("ranked").orderBy(desc("late_departure_share"))
    )
    return airport_stats.withColumn("problem_rank", when(col("ranked"), rank)).drop(
        "ranked"
    )


def compute_route_overruns(flights: DataFrame, zones: AirportZones) -> DataFrame:
    """Compare scheduled and actual UTC durations per carrier and route, for flights with both."""
    with_scheduled = zones.with_utc_times(
        filter_valid_dates(filter_operated(flights)), "crs_dep_time", "crs_arr_time"
    )
    # The inline() generator splits the whole-stage codegen output in two. A single method would be
    # too large for the JVM to JIT-compile, and several times slower.
    with_actual = zones.with_utc_times(
        with_scheduled.selectExpr(
            """inline(array(struct(op_unique_carrier, origin, dest, origin_zone, dest_zone,
                                   flight_date, dep_time, arr_time, elapsed_minutes scheduled)))"""
        )
    )
    non_null_filter = "FILTER (WHERE overrun IS NOT NULL)"
    return (
        with_actual.withColumn("overrun", expr("elapsed_minutes - scheduled"))
        .groupBy("op_unique_carrier", "origin", "dest")
        .agg(
            expr("count(overrun) AS flights"),
            expr("count_if(overrun > 0) AS overrun_flights"),
            expr(f"avg(scheduled) {non_null_filter} AS mean_scheduled_minutes"),
            expr(f"avg(elapsed_minutes) {non_null_filter} AS mean_elapsed_minutes"),
            expr("avg(overrun) AS mean_overrun_minutes"),
        )
        .filter("flights > 0")
    )
