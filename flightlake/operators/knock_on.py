"""Trace late-aircraft delays back to the originating flight.

The source has no tail numbers, so the inbound aircraft is inferred as the carrier's most recent
late arrival at the airport that allows a plausible turnaround before the departure. Both times are
local to the same airport, so no time zone conversion is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    last,
    monotonically_increasing_id,
    pmod,
    when,
)

from flightlake.functions.clock import MINUTES_PER_DAY, epoch_minute, parse_hhmm
from flightlake.functions.delays import LATE_MINUTES
from flightlake.operators.selection import filter_valid_dates, filter_operated
from flightlake.operators.timelines import assign_time_blocks
from flightlake.schemas import CAUSE_COLUMNS
from flightlake.sources.scratch import materialize, materialize_with_metrics

UNTRACED = "untraced"

_FLIGHT_KEY_COLUMNS = (
    "flight_date",
    "op_unique_carrier",
    "origin",
    "dest",
    "crs_dep_time",
)
_PRIMARY_CAUSE_COLUMNS = tuple(
    cause for cause in CAUSE_COLUMNS if cause != "late_aircraft_delay"
)

# A local arrival time up to this many minutes before departure means westbound, not overnight.
_WESTBOUND_MINUTES = 120


def trace_knock_on_delays(
    flights: DataFrame, min_turnaround: int = 15, max_turnaround: int = 240
) -> DataFrame:
    """Return each distinct flight with late-aircraft delay and the root flight of its delay chain.

    ``links`` counts the upstream flights in the chain; if 0, no inbound flight was found and the
    root flight columns are null. ``root_cause`` is the root flight's ``root_delay_cause``. An
    arrival can feed only one departure, so when several departures match the same arrival, at most
    one match is correct. ``inbound_shared`` flags every chain containing such a match.
    """
    if not 0 < min_turnaround <= max_turnaround:
        raise ValueError("turnaround bounds must be positive and in order")
    # Materialize to make the generated ids stable, so the joins below only need to carry ids.
    late = materialize(
        _select_late_flights(flights).withColumn(
            "flight", monotonically_increasing_id()
        )
    )
    knock_on = late.filter("late_aircraft_delay > 0")
    chains = _resolve_chain_roots(
        _match_inbound_flights(late, knock_on, min_turnaround, max_turnaround)
    )
    roots = late.selectExpr(
        "flight AS earlier",
        "flight_date AS root_flight_date",
        "origin AS root_origin",
        "dest AS root_dest",
        "crs_dep_time AS root_crs_dep_time",
        "own_cause AS root_cause",
    )
    return (
        knock_on.join(chains.join(roots, "earlier"), "flight", "left")
        .select(
            *_FLIGHT_KEY_COLUMNS,
            "late_aircraft_delay",
            "links",
            *roots.columns[1:],
            "inbound_shared",
        )
        .fillna({"links": 0, "root_cause": UNTRACED, "inbound_shared": False})
    )


def root_delay_cause() -> Column:
    """Return the largest primary delay cause, or "untraced" if most of the delay is inherited."""
    primary_total = " + ".join(
        f"coalesce({cause}, 0L)" for cause in _PRIMARY_CAUSE_COLUMNS
    )
    max_delay = f"greatest({', '.join(_PRIMARY_CAUSE_COLUMNS)}, 1)"
    branches = " ".join(
        f"WHEN {cause} = {max_delay} THEN '{cause}'" for cause in _PRIMARY_CAUSE_COLUMNS
    )
    return expr(
        f"CASE WHEN late_aircraft_delay > {primary_total} THEN '{UNTRACED}' {branches} ELSE '{UNTRACED}' END"
    )


def _select_late_flights(flights: DataFrame) -> DataFrame:
    """Select flights that can propagate or inherit delay, with departure and arrival epoch minutes.

    Arrival is clamped to no earlier than departure, which keeps the delay chains acyclic.
    """
    shifted_duration = parse_hhmm("arr_time") - col("left_at") + _WESTBOUND_MINUTES
    duration = pmod(shifted_duration, MINUTES_PER_DAY) - _WESTBOUND_MINUTES
    landed_at = col("left_at") + when(duration < 0, 0).otherwise(duration)
    is_late_arrival = expr(f"diverted = 0 AND arr_delay >= {LATE_MINUTES}")
    return (
        filter_valid_dates(filter_operated(flights))
        .filter(is_late_arrival | expr("late_aircraft_delay > 0"))
        .withColumn(
            "left_at", epoch_minute("flight_date", "crs_dep_time") + col("dep_delay")
        )
        .select(
            *_FLIGHT_KEY_COLUMNS,
            "left_at",
            when(is_late_arrival, landed_at).alias("landed_at"),
            expr("coalesce(late_aircraft_delay, 0) AS late_aircraft_delay"),
            root_delay_cause().alias("own_cause"),
        )
        .distinct()
    )


def _match_inbound_flights(
    late: DataFrame, knock_on: DataFrame, min_turnaround: int, max_turnaround: int
) -> DataFrame:
    """As-of join each ``flight`` with late-aircraft delay to its inbound flight (``earlier``).

    Arrivals and departures are first aggregated to one row per minute to bound the window size.
    Ties between arrivals in the same minute are broken deterministically by row hash.
    """
    partition_keys = ["op_unique_carrier", "airport"]
    arrivals = late.filter("landed_at IS NOT NULL").selectExpr(
        "op_unique_carrier",
        "dest AS airport",
        f"landed_at + {min_turnaround} AS minute",
        "flight AS ready",
        "xxhash64(* EXCEPT (flight)) AS draw",
    )
    departures = knock_on.filter("left_at IS NOT NULL").selectExpr(
        "op_unique_carrier", "origin AS airport", "left_at AS minute", "flight"
    )
    events_by_minute = (
        arrivals.unionByName(departures.drop("flight"), allowMissingColumns=True)
        .groupBy(*partition_keys, "minute")
        .agg(
            expr("min_by(ready, draw) AS ready"),
            expr("count_if(draw IS NULL) AS departures"),
        )
    )
    running_window = Window.partitionBy(*partition_keys, "block").orderBy("minute")
    latest_arrival_cols = {
        "earlier": last("ready", ignorenulls=True).over(running_window),
        "ready_at": F.max(expr("if(ready IS NULL, NULL, minute)")).over(running_window),
    }
    latest_arrivals = (
        assign_time_blocks(events_by_minute, look_back=max_turnaround)
        .withColumns(latest_arrival_cols)
        .filter(f"at_home AND minute - ready_at <= {max_turnaround - min_turnaround}")
    )
    departure_count = F.sum("departures").over(Window.partitionBy("earlier"))
    latest_arrivals = latest_arrivals.withColumn("inbound_shared", departure_count > 1)
    matched = departures.join(latest_arrivals, [*partition_keys, "minute"])
    return matched.selectExpr("flight", "earlier", "1 AS links", "inbound_shared")


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve each flight's chain root by pointer jumping, doubling the depth on each pass."""
    depth = 1
    while True:
        links, metrics = materialize_with_metrics(
            links, open=expr(f"count_if(links = {depth})")
        )
        if not metrics["open"]:
            return links
        ancestors = links.toDF("earlier", "earliest", "more_links", "shared_earlier")
        links = links.join(ancestors, "earlier", "left").selectExpr(
            "flight",
            "coalesce(earliest, earlier) AS earlier",
            "links + coalesce(more_links, 0) AS links",
            "inbound_shared OR shared_earlier IS TRUE AS inbound_shared",
        )
        depth *= 2
