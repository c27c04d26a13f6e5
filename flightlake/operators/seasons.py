"""Traffic and delay over time: holidays, seasonality, trends and cancellations.

Operators pre-aggregate flights by day or month where possible, then apply their calendar logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode, try_divide, unix_date, when

from flightlake.functions.calendar import year_month
from flightlake.functions.delays import total_delay
from flightlake.operators.features import join_recurring_days, with_federal_holiday
from flightlake.operators.selection import (
    filter_valid_dates,
    get_dated_delays,
    filter_operated,
)
from flightlake.operators.summaries import (
    count_by,
    aggregate_delay_totals,
    fill_missing_dates,
    daily_rollup_aggregates,
)
from flightlake.sources.lookups import build_travel_window_lookup


def compare_holidays_to_other_days(flights: DataFrame) -> DataFrame:
    """Compare day and flight counts and total delay mean and stddev on and off federal holidays."""
    return (
        with_federal_holiday(get_dated_delays(flights))
        .groupBy("is_holiday")
        .agg(
            expr("count(DISTINCT flight_date) AS days"),
            expr("count(*) AS flights"),
            expr("avg(total_delay) AS mean_total_delay"),
            expr("stddev_samp(total_delay) AS std_total_delay"),
        )
    )


def summarize_holiday_traffic(flights: DataFrame) -> DataFrame:
    """Summarize each federal holiday in the data's date range, including those with no flights."""
    daily = (
        filter_valid_dates(flights)
        .withColumn("total_delay", when(expr("cancelled = 0"), total_delay()))
        .groupBy("flight_date")
        .agg(expr("count(total_delay) AS flights"), expr("avg(total_delay) AS mean"))
    )
    return (
        with_federal_holiday(fill_missing_dates(daily))
        .filter("is_holiday")
        .selectExpr(
            "flight_date AS holiday_date",
            "holiday_name",
            "observed",
            "coalesce(flights, 0) AS flights",
            "mean AS mean_total_delay",
        )
    )


def compute_travel_window_delays(flights: DataFrame) -> DataFrame:
    """Compute ``excess_delay`` for each holiday travel window day, relative to non-window days."""
    daily = aggregate_delay_totals(get_dated_delays(flights), "flight_date")
    baseline_delay = (
        "max(CASE WHEN holiday_name IS NULL THEN mean_total_delay END) OVER ()"
    )
    return (
        join_recurring_days(daily, build_travel_window_lookup(flights.sparkSession))
        .groupBy("holiday_name", "day_offset")
        .agg(*daily_rollup_aggregates())
        .withColumn("excess_delay", expr(f"mean_total_delay - {baseline_delay}"))
        .filter("holiday_name IS NOT NULL")
    )


def compute_seasonal_index(flights: DataFrame) -> DataFrame:
    """Compute traffic per ISO week and quarter, relative to the same year's daily average."""
    daily_index = aggregate_delay_totals(
        get_dated_delays(flights), "flight_date"
    ).selectExpr(
        "*", "flights / avg(flights) OVER (PARTITION BY year(flight_date)) AS day_index"
    )
    periods = daily_index.selectExpr(
        "*",
        """stack(2, 'week', weekofyear(flight_date), 'quarter', quarter(flight_date))
           AS (period_type, period_no)""",
    )
    return (
        periods.groupBy("period_type", "period_no")
        .agg(*daily_rollup_aggregates(), expr("avg(day_index) AS traffic_index"))
        .select(
            "period_type",
            "period_no",
            "days",
            "flights",
            "traffic_index",
            "mean_total_delay",
        )
    )


def compare_year_over_year(flights: DataFrame, key: str = "origin") -> DataFrame:
    """Compare each key's flight count year over year, for every month in the data's date range."""
    monthly = count_by(
        filter_valid_dates(filter_operated(flights)),
        key,
        year_month("flight_date").alias("year_month"),
    )
    month_range = "sequence(min(min(year_month)) OVER (), max(max(year_month)) OVER (), INTERVAL 1 MONTH)"
    # Collect each key's counts into a map (12 entries a year) to avoid a second scan for the range.
    series = monthly.groupBy(key).agg(
        expr("map_from_entries(collect_list(struct(year_month, flights))) AS by_month"),
        expr(f"{month_range} AS months"),
    )
    return (
        # The global window leaves all keys in a single partition, so repartition before exploding.
        series.repartition(flights.sparkSession.sparkContext.defaultParallelism, key)
        .select(key, "by_month", posexplode("months").alias("month_no", "year_month"))
        .selectExpr(
            key,
            "year_month",
            "coalesce(by_month[year_month], 0) AS flights",
            """CASE WHEN month_no >= 12 THEN coalesce(by_month[add_months(year_month, -12)], 0) END
               AS prior_flights""",
        )
        .withColumn("growth_ratio", try_divide("flights", "prior_flights"))
    )


def compute_rolling_mean_delay(
    flights: DataFrame, key: str, days: int = 28
) -> DataFrame:
    """Compute the trailing mean delay over ``days`` calendar days, per key and day with flights."""
    window = (
        Window.partitionBy(key)
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )
    window_flights = F.sum("flights").over(window)
    return aggregate_delay_totals(get_dated_delays(flights), key, "flight_date").select(
        key,
        "flight_date",
        "flights",
        window_flights.alias("window_flights"),
        (F.sum("delay_minutes").over(window) / window_flights).alias(
            "window_mean_total_delay"
        ),
    )


def count_monthly_cancellations(flights: DataFrame) -> DataFrame:
    """Count cancellations by month and reason, with their ``share`` of the month's flights."""
    reason = "CASE WHEN cancelled != 0 THEN coalesce(cancellation_code, 'unknown') END AS reason"
    return (
        count_by(
            filter_valid_dates(flights),
            year_month("flight_date").alias("year_month"),
            expr(reason),
        )
        .selectExpr(
            "year_month",
            "reason",
            "flights AS cancelled_flights",
            "sum(flights) OVER (PARTITION BY year_month) AS scheduled_flights",
        )
        .filter("reason IS NOT NULL")
        .withColumn("share", expr("cancelled_flights / scheduled_flights"))
    )
