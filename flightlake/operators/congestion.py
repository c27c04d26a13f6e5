"""Airport and airborne congestion metrics, computed from per-minute counts without a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flightlake.functions.clock import (
    SECONDS_PER_DAY,
    epoch_minute,
    is_valid_hhmm,
    utc_timestamp,
)
from flightlake.operators.features import AirportZones
from flightlake.operators.selection import filter_valid_dates, filter_operated
from flightlake.operators.timelines import assign_time_blocks


def delay_by_congestion(flights: DataFrame, minutes: int = 30) -> DataFrame:
    """Return mean departure delay by origin and number of other departures within ``minutes``."""
    per_minute_df = (
        filter_valid_dates(flights)
        .filter(is_valid_hhmm("crs_dep_time"))
        .groupBy("origin", epoch_minute("flight_date", "crs_dep_time").alias("minute"))
        .agg(
            expr("count(*) AS flights"),
            expr("count(dep_delay) FILTER (WHERE cancelled = 0) AS timed"),
            expr("sum(dep_delay) FILTER (WHERE cancelled = 0) AS delay_minutes"),
        )
    )
    sliding_window = (
        Window.partitionBy("origin", "block")
        .orderBy("minute")
        .rangeBetween(-minutes, minutes)
    )
    return (
        assign_time_blocks(per_minute_df, look_back=minutes, look_ahead=minutes)
        .withColumn("nearby_departures", F.sum("flights").over(sliding_window) - 1)
        .filter("at_home")
        .groupBy("origin", "nearby_departures")
        .agg(
            expr("sum(flights) AS flights"),
            expr("try_divide(sum(delay_minutes), sum(timed)) AS mean_dep_delay"),
        )
    )


def daily_airborne_peaks(flights: DataFrame, zones: AirportZones) -> DataFrame:
    """Return the peak number of concurrent flights per UTC day and when it was first reached.

    Flights are split at each midnight they cross, so each day's running total is independent.
    """
    first_midnight_sql = f"dep_unix - pmod(dep_unix, {SECONDS_PER_DAY})"
    midnights_sql = f"""CASE WHEN arr_unix > dep_unix
                    THEN sequence({first_midnight_sql}, arr_unix - 1, {SECONDS_PER_DAY}) END"""
    changes_df = (
        zones.with_utc_times(filter_valid_dates(filter_operated(flights)))
        .selectExpr("dep_unix", "arr_unix", f"explode({midnights_sql}) AS midnight")
        .selectExpr("*", "explode(array(1, -1)) AS change")
        .withColumn(
            "moment", expr("if(change = 1, greatest(dep_unix, midnight), arr_unix)")
        )
        .filter(f"moment < midnight + {SECONDS_PER_DAY}")
        .groupBy("moment")
        .agg(expr("sum(change) AS change"))
        .withColumn("moment", utc_timestamp("moment"))
        .withColumn("utc_date", expr("date(moment)"))
    )
    day_window = Window.partitionBy("utc_date")
    return (
        changes_df.withColumn(
            "airborne", F.sum("change").over(day_window.orderBy("moment"))
        )
        .withColumn("peak_flights", F.max("airborne").over(day_window))
        .filter("airborne = peak_flights")
        .groupBy("utc_date", "peak_flights")
        .agg(expr("min(moment) AS peak_at"))
    )
