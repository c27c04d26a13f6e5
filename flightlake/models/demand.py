"""Forecast daily scheduled departures for each airport.

The forecast is the airport's recent level times the day's calendar factor. The factors (weekday,
month and holiday) are estimated across the whole network, since pooling gives a clear signal even
for small airports. The level is a seasonally adjusted, exponentially weighted mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.operators.features import with_federal_holiday
from flightlake.operators.selection import filter_valid_dates
from flightlake.operators.summaries import count_by, fill_missing_dates
from flightlake.sources.scratch import materialize, materialize_with_metrics

# Pseudo-count of flights that shrinks each calendar factor towards 1 (no effect).
_PRIOR_FLIGHTS = 20


def backtest_departures(
    flights: DataFrame, days: int = 28, half_life: float = 60
) -> DataFrame:
    """Hold out the last ``days`` days of the data and forecast them from the earlier history.

    Returns one row per forecast day for each origin in the training period, with
    ``actual_flights``, ``forecast_flights`` and ``baseline_flights``, a seasonal naive forecast
    that repeats the last training week.
    """
    daily, metrics = materialize_with_metrics(
        count_by(filter_valid_dates(flights), "origin", "flight_date"),
        last_day=expr("coalesce(max(unix_date(flight_date)), 0)"),
    )
    # Age 0 is the last training day; forecast days have negative ages.
    cutoff_day = metrics["last_day"] - days
    daily = daily.withColumn("age", expr(f"{cutoff_day} - unix_date(flight_date)"))
    calendar = materialize(_calendar_factors(daily, cutoff_day, half_life))

    last_week = ", ".join(f"sum(if(age = {age}, flights, 0))" for age in range(7))
    origins = (
        daily.filter("age >= 0")
        .join(calendar, "flight_date")
        .groupBy("origin")
        .agg(
            expr("sum(flights * weight) AS level"),
            expr(f"array({last_week}) AS last_week"),
        )
    )
    return (
        origins.withColumn("ahead", expr(f"explode(sequence(1, {days}))"))
        .withColumn("flight_date", expr(f"date_from_unix_date({cutoff_day} + ahead)"))
        .join(calendar, "flight_date")
        .join(daily.filter("age < 0"), ["origin", "flight_date"], "left")
        .selectExpr(
            "origin",
            "flight_date",
            "coalesce(flights, 0) AS actual_flights",
            "level * factor AS forecast_flights",
            "last_week[pmod(-ahead, 7)] AS baseline_flights",
        )
    )


def squared_errors(backtest: DataFrame) -> dict[str, float | None]:
    """Return the sum of squared errors for the forecast and for the baseline."""
    errors = backtest.selectExpr(
        "sum(pow(forecast_flights - actual_flights, 2)) AS forecast",
        "sum(pow(baseline_flights - actual_flights, 2)) AS baseline",
    )
    return errors.collect()[0].asDict()


def _calendar_factors(daily: DataFrame, cutoff_day: int, half_life: float) -> DataFrame:
    """Return each day's calendar ``factor`` and its ``weight`` in an airport's level estimate."""

    def build_ratio_sql(*partition_by: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(partition_by)})"
        return f"""(sum(flights) {window} + {_PRIOR_FLIGHTS})
                   / (sum(typical * factor) {window} + {_PRIOR_FLIGHTS})"""

    def apply_effect(df: DataFrame, effect: str) -> DataFrame:
        return df.withColumn("factor", expr(f"factor * coalesce({effect}, 1)"))

    daily_totals = fill_missing_dates(
        daily.groupBy("flight_date").agg(expr("sum(flights) AS flights"))
    )
    calendar = (
        with_federal_holiday(daily_totals)
        .withColumn("age", expr(f"{cutoff_day} - unix_date(flight_date)"))
        .withColumn("flights", expr("CASE WHEN age >= 0 THEN coalesce(flights, 0) END"))
        .selectExpr(
            "*",
            "1D AS factor",
            """CASE WHEN age >= 0 THEN avg(flights) OVER (PARTITION BY year(flight_date)) END
               AS typical""",
        )
    )
    calendar = apply_effect(calendar, build_ratio_sql("weekday(flight_date)"))
    # Take the median across years so one outlier year doesn't distort the seasonality.
    calendar = calendar.withColumn(
        "this_month", expr(build_ratio_sql("trunc(flight_date, 'month')"))
    )
    calendar = apply_effect(
        calendar, "median(this_month) OVER (PARTITION BY month(flight_date))"
    )
    calendar = apply_effect(calendar, build_ratio_sql("holiday_name", "observed"))
    recency = expr(f"CASE WHEN age >= 0 THEN pow(0.5D, age / double({half_life})) END")
    return calendar.withColumn("recency", recency).selectExpr(
        "flight_date", "factor", "recency / sum(recency * factor) OVER () AS weight"
    )
