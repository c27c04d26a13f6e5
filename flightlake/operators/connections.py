"""Count scheduled and lost flight connections without a self-join.

Flights are aggregated by airport, carrier and scheduled minute. A range window collects the
candidate departures for each minute's arrivals, and a sweep-line pass in actual time order counts
those that departed too early. A return flight to the passenger's origin is not a connection, so the
same counts are computed per neighbouring airport and subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    isnull,
    row_number,
    when,
)

from flightlake.functions.clock import MINUTES_PER_DAY, epoch_minute, is_valid_hhmm
from flightlake.operators.selection import filter_valid_dates
from flightlake.operators.timelines import assign_time_blocks

# A local arrival time up to this many minutes before departure means westbound, not overnight.
_WESTBOUND_MINUTES = 180

_TIMELINE_KEY = ("airport", "op_unique_carrier", "neighbour")

# On a tie the arrival sorts first because its `left` is 0, so the connection is not missed.
_SWEEP_SQL = """aggregate(
    sort_array(concat(arrivals, onward)),
    named_struct('arrived', 0L, 'left', 0L, 'missed', 0L),
    (sums, event) -> named_struct('arrived', sums.arrived + event.arrived,
                                  'left', sums.left + event.left,
                                  'missed', sums.missed + event.arrived * sums.left))"""


def count_lost_connections(
    flights: DataFrame, min_layover: int = 30, max_layover: int = 180
) -> DataFrame:
    """Count total, ``disrupted`` and ``missed`` connections per airport, carrier and year.

    A connection is an arrival and a same-carrier departure scheduled ``min_layover`` to
    ``max_layover`` minutes later. It is disrupted if either flight is cancelled or the arrival is
    diverted, and otherwise missed if delays leave fewer than ``min_layover`` minutes. The year is
    taken from the inbound flight.
    """
    if not 0 <= min_layover <= max_layover:
        raise ValueError("connection times must be in order and not negative")
    events_df = assign_time_blocks(
        _build_events(flights, min_layover, max_layover),
        look_back=max_layover - min_layover,
    )
    events_df = events_df.repartition(*_TIMELINE_KEY, "block")
    # Each step's keys are a prefix of the previous step's, so all three steps share one sort.
    minute_keys = (*_TIMELINE_KEY, "block", "minute", "year")
    event_counts_df = _merge_sorted(
        events_df, *minute_keys, "actual", count=F.sum("count")
    )
    event_sql = (
        "struct(actual, nvl2(year, 0, count) AS left, nvl2(year, count, 0) AS arrived)"
    )
    operated_events = collect_list(expr(f"if(actual IS NOT NULL, {event_sql}, NULL)"))
    per_minute_df = _merge_sorted(
        event_counts_df, *minute_keys, flights=F.sum("count"), events=operated_events
    )
    timeline_window = Window.partitionBy(*_TIMELINE_KEY, "block").orderBy("minute")
    layover_window = timeline_window.rangeBetween(min_layover - max_layover, 0)
    is_departure = isnull("year")
    departure_aggs = {
        "offered": F.sum(when(is_departure, col("flights"))).over(layover_window),
        "onward": flatten(
            collect_list(when(is_departure, col("events"))).over(layover_window)
        ),
    }
    connections_df = (
        per_minute_df.withColumns(departure_aggs)
        .filter("at_home AND year IS NOT NULL AND offered > 0")
        .withColumnRenamed("events", "arrivals")
        .selectExpr(
            "*", "if(neighbour IS NULL, 1, -1) AS sign", f"inline(array({_SWEEP_SQL}))"
        )
    )
    return (
        connections_df.groupBy("airport", "op_unique_carrier", "year")
        .agg(
            expr("sum(sign * flights * offered) AS connections"),
            expr("sum(sign * (flights * offered - arrived * left)) AS disrupted"),
            expr("sum(sign * missed) AS missed"),
        )
        .filter("connections > 0")
        .withColumn("lost_share", expr("(disrupted + missed) / connections"))
    )


def _merge_sorted(df: DataFrame, *keys: str, **aggs: Column) -> DataFrame:
    """Return one row per combination of ``keys``, with ``aggs`` computed over the group.

    Unlike ``groupBy``, which would hash or sort the whole partition again, a window reuses the
    existing sort order and buffers one group at a time.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("actual")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = {name: agg.over(unbounded_window) for name, agg in aggs.items()}
    ranked_df = df.withColumns({**agg_cols, "place": row_number().over(ordered_window)})
    return ranked_df.filter("place = 1").drop("place")


def _build_events(flights: DataFrame, min_layover: int, max_layover: int) -> DataFrame:
    """Build departure and arrival events for each flight.

    Each event is emitted twice: with the route's other airport as ``neighbour``, and with null.
    Only arrivals have a ``year``. For an arrival, ``minute`` is the latest allowed scheduled time
    of a connecting departure and ``actual`` is its earliest allowed actual time. Disrupted events
    have a null ``actual``. Identical flights are pre-aggregated into a ``count`` before each row
    is exploded into four.
    """
    scheduled_df = (
        filter_valid_dates(flights)
        .filter(is_valid_hhmm("crs_dep_time") & is_valid_hhmm("crs_arr_time"))
        .dropna(subset=["op_unique_carrier", "origin", "dest"])
        .withColumn("leaves", epoch_minute("flight_date", "crs_dep_time"))
        .withColumn("lands", epoch_minute("flight_date", "crs_arr_time"))
    )
    scheduled_arr_sql = (
        f"lands + if(lands < leaves - {_WESTBOUND_MINUTES}, {MINUTES_PER_DAY}, 0)"
    )
    actual_dep_sql = "if(cancelled = 0, leaves + coalesce(dep_delay, 0), NULL)"
    earliest_connection_sql = f"if(cancelled = 0 AND diverted = 0, {scheduled_arr_sql} + coalesce(arr_delay, 0) + {min_layover}, NULL)"
    time_exprs = (
        "year",
        "leaves",
        f"{actual_dep_sql} AS left",
        f"{scheduled_arr_sql} AS lands",
        f"{earliest_connection_sql} AS ready",
    )
    legs_df = scheduled_df.selectExpr(
        "op_unique_carrier", "origin", "dest", *time_exprs
    )
    leg_counts_df = legs_df.groupBy(*legs_df.columns).count()
    return leg_counts_df.selectExpr(
        "op_unique_carrier",
        "count",
        f"""stack(2, origin, dest, int(NULL), leaves, left,
                     dest, origin, year, lands + {max_layover}, ready)
            AS (airport, other_end, year, minute, actual)""",
    ).selectExpr("*", "explode(array(other_end, NULL)) AS neighbour")
