"""Column expressions for hhmm times, local timestamps and UTC conversion.

Timestamps use ``timestamp_ntz``, so results are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros, when

from flightlake.functions.sql_text import identifier, string_literal

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86_400


def is_valid_hhmm(clock: str) -> Column:
    """Check whether an hhmm value is a valid time: 0 to 2459, with minutes below 60."""
    hhmm = identifier(clock)
    return expr(f"{hhmm} BETWEEN 0 AND 2459 AND {hhmm} % 100 < 60")


def is_out_of_range(clock: str) -> Column:
    """Check whether an hhmm value is outside the feed's documented range of 1 to 2400.

    Returns false for null.
    """
    return expr(f"coalesce({identifier(clock)} NOT BETWEEN 1 AND 2400, false)")


def parse_hhmm(clock: str) -> Column:
    """Convert hhmm to minutes after midnight, treating hour 24 as 0. Returns null if invalid."""
    hhmm = identifier(clock)
    return when(
        is_valid_hhmm(clock), expr(f"int({hhmm} DIV 100 % 24 * 60 + {hhmm} % 100)")
    )


def hhmm_hour(clock: str) -> Column:
    """Extract the hour (0 to 23) from an hhmm value. Returns null if invalid."""
    return when(is_valid_hhmm(clock), expr(f"int({identifier(clock)} DIV 100 % 24)"))


def local_timestamp(date: str, minute: str) -> Column:
    """Build a timestamp from a date and minutes after midnight. Returns null if either is null."""
    return expr(
        f"timestampadd(MINUTE, {identifier(minute)}, CAST({identifier(date)} AS timestamp_ntz))"
    )


def overnight_rollover(departure: str, arrival: str) -> Column:
    """Return the arrival timestamp, adding one day if it is strictly before the departure."""
    dep_ts = identifier(departure)
    arr_ts = identifier(arrival)
    return expr(f"if({arr_ts} < {dep_ts}, {arr_ts} + INTERVAL 1 DAY, {arr_ts})")


def minutes_between(start: str, end: str) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    # timestampdiff would interpret both in the session time zone and apply its DST transitions.
    return expr(f"({identifier(end)} - {identifier(start)}) DIV INTERVAL 1 MINUTE")


def epoch_minute(date: str, clock: str) -> Column:
    """Convert a date and hhmm time to minutes since the Unix epoch, ignoring time zones."""
    return expr(
        f"bigint(unix_date({identifier(date)})) * {MINUTES_PER_DAY}"
    ) + parse_hhmm(clock)


def wall_clock_time(date: str, clock: str) -> Column:
    """Encode a local date and hhmm time as if they were in UTC, for input to ``local_to_utc``."""
    return timestamp_micros(epoch_minute(date, clock) * 60_000_000)


def local_to_utc(
    local_time: str, zone: str, expected_zones: Sequence[str] = ()
) -> Column:
    """Convert a ``wall_clock_time`` value in the row's time zone to Unix seconds.

    Ambiguous or nonexistent local times, such as at a DST transition, use the offset from before
    the transition. A null zone returns null. Spark parses a non-constant zone name for every row,
    so rows in one of the ``expected_zones`` convert about ten times faster than the others.
    """
    local_ts = identifier(local_time)
    tz = identifier(zone)
    utc_expr = f"to_utc_timestamp({local_ts}, {tz})"
    if expected_zones:
        when_clauses = " ".join(
            f"WHEN {tz_literal} THEN to_utc_timestamp({local_ts}, {tz_literal})"
            for tz_literal in map(string_literal, expected_zones)
        )
        utc_expr = f"CASE {tz} {when_clauses} ELSE {utc_expr} END"
    return expr(f"unix_seconds({utc_expr})")


def utc_timestamp(unix_time: str) -> Column:
    """Convert Unix seconds to a ``timestamp_ntz`` in UTC."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + {identifier(unix_time)} * INTERVAL 1 SECOND"
    )
