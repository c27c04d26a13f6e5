"""Reusable aggregations for reports: counts, means and shares by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lead,
    sequence,
    try_divide,
    when,
)

from flightlake.operators.ordering import get_top_rows, with_position


def count_by(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows in each group as ``flights``."""
    return flights.groupBy(*keys).agg(expr("count(*) AS flights"))


def mean_by(
    flights: DataFrame, *keys: Column | str, measure: str = "total_delay"
) -> DataFrame:
    """Return each group's ``flights`` count and ``mean_<measure>``. The mean ignores nulls."""
    return flights.groupBy(*keys).agg(
        expr("count(*) AS flights"), avg(measure).alias(f"mean_{measure}")
    )


def rank_by_mean(
    flights: DataFrame, key: str, measure: str = "total_delay"
) -> DataFrame:
    """Return ``mean_by`` with a ``position`` ranked by descending mean, then ascending key."""
    means = mean_by(flights, key, measure=measure)
    return with_position(means, desc_nulls_last(f"mean_{measure}"), key)


def get_most_frequent_values(
    flights: DataFrame, key: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequent values of ``key`` with their ``share`` of all flights."""
    return get_top_rows(with_share(count_by(flights, key)), top_n, desc("flights"), key)


def filter_most_frequent(flights: DataFrame, key: str, top_n: int = 10) -> DataFrame:
    """Return the flights whose ``key`` is among its ``top_n`` most frequent values."""
    top_keys = get_most_frequent_values(flights, key, top_n).select(key)
    # Safe to broadcast: at most ``top_n`` rows.
    return flights.join(broadcast(top_keys), key, "left_semi")


def with_share(
    summary: DataFrame, value_column: str = "flights", within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``share`` of its group's ``value_column`` total; null if the total is 0."""
    total = F.sum(value_column).over(Window.partitionBy(*within))
    return summary.withColumn("share", try_divide(value_column, total))


def aggregate_delay_totals(delays: DataFrame, *keys: Column | str) -> DataFrame:
    """Return additive ``flights`` and ``delay_minutes`` totals per group, suitable for rollups."""
    return delays.groupBy(*keys).agg(
        expr("count(*) AS flights"), expr("sum(total_delay) AS delay_minutes")
    )


def daily_rollup_aggregates() -> list[Column]:
    """Return day count, flight count and mean delay rollups of daily ``aggregate_delay_totals``."""
    return [
        expr("count(*) AS days"),
        expr("sum(flights) AS flights"),
        expr("sum(delay_minutes) / sum(flights) AS mean_total_delay"),
    ]


def fill_missing_dates(daily: DataFrame, date_column: str = "flight_date") -> DataFrame:
    """Fill date gaps in a one-row-per-day series with rows whose other columns are null."""
    day_before_next = date_sub(lead(date_column).over(Window.orderBy(date_column)), 1)
    date_ranges = daily.withColumn("_until", coalesce(day_before_next, date_column))
    all_dates = date_ranges.withColumn("_day", explode(sequence(date_column, "_until")))
    is_original = col("_day") == col(date_column)
    values = [
        when(is_original, col(c)).alias(c) for c in daily.columns if c != date_column
    ]
    return all_dates.select(col("_day").alias(date_column), *values)
