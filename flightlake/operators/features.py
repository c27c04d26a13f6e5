"""Local time, UTC time and holiday features, computed without shuffling the flights."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, map_from_arrays, when

from flightlake.functions.clock import (
    MINUTES_PER_DAY,
    SECONDS_PER_DAY,
    wall_clock_time,
    local_timestamp,
    local_to_utc,
    overnight_rollover,
    parse_hhmm,
    utc_timestamp,
)
from flightlake.functions.sql_text import identifier
from flightlake.sources.lookups import build_federal_holiday_lookup

Rollover = Literal["utc", "local"]

# Number of most frequent time zones to inline in the query plan; see ``clock.local_to_utc``.
_EXPECTED_ZONE_COUNT = 6


def with_local_times(
    flights: DataFrame, departure_col: str = "dep_time", arrival_col: str = "arr_time"
) -> DataFrame:
    """Combine ``flight_date`` with hhmm departure and arrival times into local timestamps.

    An arrival earlier than the departure rolls over to the next day.
    Adds ``dep_minute``, ``arr_minute``, ``dep_local``, ``arr_local`` and ``wall_clock_minutes``.
    """
    minutes = {
        "dep_minute": parse_hhmm(departure_col),
        "arr_minute": parse_hhmm(arrival_col),
    }
    local_times = {
        "dep_local": local_timestamp("flight_date", "dep_minute"),
        "arr_local": local_timestamp("flight_date", "arr_minute"),
    }
    clock_duration = expr(f"pmod(arr_minute - dep_minute, {MINUTES_PER_DAY}L)")
    return (
        flights.withColumns(minutes)
        .withColumns(local_times)
        .withColumn("arr_local", overnight_rollover("dep_local", "arr_local"))
        .withColumn(
            "wall_clock_minutes", when(isnotnull("flight_date"), clock_duration)
        )
    )


class AirportZones:
    """Airport time zone lookup, built from a table with one ``zone_name`` per ``iata``.

    Invalid time zone names are treated as missing. ``lookups.build_airport_zone_lookup`` provides
    a small starter table.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = table.selectExpr(
            "iata",
            "zone_name",
            "try_reflect('java.time.ZoneId', 'of', zone_name) AS zone",
        )
        # Safe to collect: there are only a few hundred valid time zones.
        rows = (
            self._table.filter("zone IS NOT NULL")
            .groupBy("zone_name", "zone")
            .count()
            .collect()
        )
        rows.sort(key=lambda row: (-row["count"], row.zone_name))
        self._zone_of = {row.zone_name: row.zone for row in rows}
        self.commonest = list(dict.fromkeys(self._zone_of.values()))[
            :_EXPECTED_ZONE_COUNT
        ]

    def valid_names(self) -> Column:
        """Return a literal map from each valid zone name in the lookup to its validated zone id."""
        arrays = (self._zone_of.keys(), self._zone_of.values())
        return map_from_arrays(
            *(lit(list(items)).cast("array<string>") for items in arrays)
        )

    def attach(self, flights: DataFrame) -> DataFrame:
        """Join the origin and destination time zones: raw in ``*_tz``, validated in ``*_zone``."""
        for role in ("origin", "dest"):
            lookup = self._table.toDF(role, f"{role}_tz", f"{role}_zone")
            flights = flights.join(lookup, role, "left")
        return flights

    def with_utc_times(
        self,
        flights: DataFrame,
        departure_col: str = "dep_time",
        arrival_col: str = "arr_time",
        rollover: Rollover = "utc",
    ) -> DataFrame:
        """Add ``dep_utc``, ``arr_utc``, their Unix times ``*_unix``, and ``elapsed_minutes``.

        Requires a ``flight_date`` column. Time zones are joined if not already present.
        ``rollover`` controls how overnight arrivals are detected. "utc" compares UTC instants when
        both zones are known. "local" compares wall-clock times, so it also adds a day to a short
        westbound flight whose local arrival time is earlier than its local departure time.
        """
        if rollover not in ("utc", "local"):
            raise ValueError(f"rollover must be 'utc' or 'local', not {rollover!r}")
        if "origin_zone" not in flights.columns:
            flights = self.attach(flights)
        local_times = {
            "_leaves": wall_clock_time("flight_date", departure_col),
            "_lands": wall_clock_time("flight_date", arrival_col),
        }
        unix_times = {
            "dep_unix": local_to_utc("_leaves", "origin_zone", self.commonest),
            "arr_unix": local_to_utc("_lands", "dest_zone", self.commonest),
        }
        # Add the day before converting to UTC, since a DST transition may fall in between.
        next_day = f"timestamp_seconds(unix_seconds(_lands) + {SECONDS_PER_DAY})"
        with_times = flights.withColumns(local_times)
        if rollover == "local":
            adjusted_arrival = expr(f"if(_lands < _leaves, {next_day}, _lands)")
            with_times = with_times.withColumn("_lands", adjusted_arrival).withColumns(
                unix_times
            )
        else:
            is_overnight = "coalesce(arr_unix < dep_unix, _lands < _leaves)"
            with_times = (
                with_times.withColumns(unix_times)
                .withColumn(
                    "_lands", expr(f"CASE WHEN {is_overnight} THEN {next_day} END")
                )
                .withColumn(
                    "arr_unix",
                    coalesce(local_to_utc("_lands", "dest_zone"), "arr_unix"),
                )
            )
        output_cols = {
            "dep_utc": utc_timestamp("dep_unix"),
            "arr_utc": utc_timestamp("arr_unix"),
            "elapsed_minutes": expr("(arr_unix - dep_unix) DIV 60"),
        }
        return with_times.withColumns(output_cols).drop(*local_times)


def is_missing_zone() -> Column:
    """Check whether either airport lacks a valid time zone, after ``AirportZones.attach``."""
    return expr("origin_zone IS NULL OR dest_zone IS NULL")


def join_recurring_days(
    df: DataFrame, days: DataFrame, date_col: str = "flight_date"
) -> DataFrame:
    """Left-join annually recurring days, such as ``lookups.build_federal_holiday_lookup``."""
    day = identifier(date_col)
    join_condition = expr(
        f"""month({day}) = on_month AND day({day}) = on_day AND weekday({day}) = on_weekday
            AND year({day}) >= from_year"""
    )
    return df.join(days, join_condition, "left").drop(
        "on_month", "on_day", "on_weekday", "from_year"
    )


def with_federal_holiday(df: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Add ``holiday_name``, ``observed`` and ``is_holiday`` from the US federal calendar."""
    joined = join_recurring_days(
        df, build_federal_holiday_lookup(df.sparkSession), date_col
    )
    return joined.withColumn("is_holiday", expr("holiday_name IS NOT NULL"))
