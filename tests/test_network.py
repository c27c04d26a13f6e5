"""Test graph algorithms against reference solutions on graphs that need many iterations."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from flightlake.operators import network
from flightlake.operators.congestion import delay_by_congestion
from flightlake.operators.knock_on import trace_knock_on_delays
from flightlake.operators.selection import filter_operated
from flightlake.session import session_settings
from flightlake.sources.tables import read_flights
from tests.builders import flight, make_flights_df, to_hhmm
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plan_inspection import NO_BROADCASTS

# The last day of one of the week-long blocks used to partition timelines.
BLOCK_END = date(2019, 3, 6)


def make_routes_df(spark, routes):
    return make_flights_df(
        spark, [flight(origin=origin, dest=dest) for origin, dest in routes]
    )


def assert_stationary(scores_df, routes):
    airport_index = {
        name: n
        for n, name in enumerate(
            sorted({airport for route in routes for airport in route})
        )
    }
    num_airports = len(airport_index)
    adjacency = np.zeros((num_airports, num_airports))
    for origin, dest in routes:
        adjacency[airport_index[origin], airport_index[dest]] += 1
    departures = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, adjacency / departures.clip(1), 1 / num_airports
    )
    expected = np.linalg.solve(
        np.eye(num_airports) - 0.85 * transition_matrix.T,
        np.full(num_airports, 0.15 / num_airports),
    )
    actual = collect_sorted_rows(scores_df)
    assert [row[:2] for row in actual] == list(
        zip(airport_index, departures[:, 0], strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_pagerank_matches_stationary_distribution(spark, request, folder):
    flights_df = read_flights(spark, request.getfixturevalue(folder))
    assert_stationary(
        network.compute_airport_pagerank(flights_df),
        collect_sorted_rows(filter_operated(flights_df), "origin", "dest"),
    )


@pytest.mark.parametrize("routes", [["AA"], ["AB"], ["AB", "BA"]])
def test_pagerank_on_minimal_graphs(spark, routes):
    null_endpoint_routes = [("A", None), (None, "C")]
    assert_stationary(
        network.compute_airport_pagerank(
            make_routes_df(spark, routes + null_endpoint_routes)
        ),
        routes,
    )


def test_pagerank_with_shuffle_joins_handles_self_loops_disconnected_and_dangling_nodes(
    spark,
):
    routes = ["AB", "AB", "AA", "AC", "BA", "BX", "XY", "YX", "PQ"]
    with session_settings(spark, NO_BROADCASTS):
        assert_stationary(
            network.compute_airport_pagerank(make_routes_df(spark, routes)), routes
        )


def test_finds_shortest_paths_of_any_length(spark):
    size = 16
    ring = [(f"{n:02}", f"{(n + 1) % size:02}") for n in range(size)]
    assert collect_sorted_rows(
        network.find_shortest_paths(make_routes_df(spark, ring))
    ) == [
        (f"{src:02}", f"{dst:02}", (dst - src) % size)
        for src in range(size)
        for dst in range(size)
        if src != dst
    ]


def test_earlier_arrival_via_more_legs_enables_onward_connections(spark):
    legs = [
        ("H", 600, "C", 1500),
        ("H", 600, "A", 700),
        ("A", 730, "B", 800),
        ("B", 830, "C", 900),
        ("C", 930, "D", 1000),
        ("D", 1029, "TOO TIGHT", 1100),
        ("D", 2300, "OVERNIGHT", 100),
        ("D", 1100, "H", 1200),
    ]
    rows = [
        flight(origin=origin, dep_time=dep, dest=dest, arr_time=arr)
        for origin, dep, dest, arr in legs
    ]
    arrivals_df = network.find_earliest_arrivals(make_flights_df(spark, rows), "H")
    expected = [("A", 420), ("B", 480), ("C", 540), ("D", 600)]
    assert collect_sorted_rows(arrivals_df, "airport", "arrival_minute") == expected


def test_nearby_departures_are_counted_across_block_boundary(spark):
    next_day = BLOCK_END + timedelta(1)
    departure_times = [
        (BLOCK_END, 2345),
        (BLOCK_END, 2345),
        (next_day, 15),
        (next_day, 16),
    ]
    rows = [flight(day, crs_dep_time=hhmm) for day, hhmm in departure_times]
    congestion_df = delay_by_congestion(make_flights_df(spark, rows))
    assert collect_sorted_rows(congestion_df, "nearby_departures", "flights") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def make_delayed_flight(
    origin, dest, scheduled_minute, cause="late_aircraft_delay", aloft=60, **overrides
):
    """Build a flight delayed by 40 minutes.

    ``scheduled_minute`` is the scheduled departure in minutes since the start of BLOCK_END.
    ``aloft`` is the local arrival time minus the local departure time, in minutes.
    """
    return flight(
        BLOCK_END + timedelta(scheduled_minute // 1440),
        origin=origin,
        dest=dest,
        crs_dep_time=to_hhmm(scheduled_minute),
        dep_time=to_hhmm(scheduled_minute + 40),
        arr_time=to_hhmm(scheduled_minute + 40 + aloft),
        dep_delay=40,
        arr_delay=40,
        **{cause: 40, **overrides},
    )


def test_knock_on_delay_is_traced_to_root_cause_across_midnight(spark):
    root_flight = make_delayed_flight("S0", "S1", 720, "weather_delay", nas_delay=5)
    downstream_flights = [
        make_delayed_flight(f"S{n}", f"S{n + 1}", 720 + 120 * n) for n in range(1, 10)
    ]
    traced_df = trace_knock_on_delays(
        make_flights_df(spark, [root_flight, *downstream_flights, *downstream_flights])
    )
    assert collect_sorted_rows(
        traced_df, "links", "origin", "root_origin", "root_cause"
    ) == [(n, f"S{n}", "S0", "weather_delay") for n in range(1, 10)]


def test_inbound_flight_must_match_carrier_and_turnaround_window(spark):
    rows = [
        make_delayed_flight("OLDER", "HUB", 500, "nas_delay"),
        make_delayed_flight("WESTBOUND", "HUB", 600, "carrier_delay", aloft=-5),
        make_delayed_flight("HUB", "before turnaround", 614),
        make_delayed_flight("HUB", "first in time", 615),
        make_delayed_flight("HUB", "last in time", 840),
        make_delayed_flight("HUB", "other carrier", 700, op_unique_carrier="K2"),
        make_delayed_flight("HUB", "too late", 841),
        make_delayed_flight("HUB", "without clock", 700) | {"crs_dep_time": None},
    ]
    traced_df = trace_knock_on_delays(make_flights_df(spark, rows))
    assert collect_sorted_rows(traced_df, "dest", "root_origin", "root_cause") == [
        ("before turnaround", "OLDER", "nas_delay"),
        ("first in time", "WESTBOUND", "carrier_delay"),
        ("last in time", "WESTBOUND", "carrier_delay"),
        ("other carrier", None, "untraced"),
        ("too late", None, "untraced"),
        ("without clock", None, "untraced"),
    ]


def test_late_aircraft_roots_are_untraced_and_shared_inbound_flights_are_flagged(spark):
    rows = [
        make_delayed_flight("A", "HUB", 500, late_aircraft_delay=39, nas_delay=1),
        make_delayed_flight("HUB", "B", 600),
        make_delayed_flight("HUB", "C", 600),
        make_delayed_flight("C", "D", 700),
        make_delayed_flight(
            "X", "Y", 500, late_aircraft_delay=19, nas_delay=11, weather_delay=10
        ),
        make_delayed_flight("Y", "Z", 600),
    ]
    traced_df = trace_knock_on_delays(make_flights_df(spark, rows)).filter("links > 0")
    assert collect_sorted_rows(
        traced_df, "dest", "root_origin", "root_cause", "inbound_shared"
    ) == [
        ("B", "A", "untraced", True),
        ("C", "A", "untraced", True),
        ("D", "A", "untraced", True),
        ("Z", "X", "nas_delay", False),
    ]


def test_delay_chains_match_brute_force_search(spark):
    rng = Random(3)
    causes = ["late_aircraft_delay"] * 4 + ["weather_delay", "carrier_delay"]
    legs = [
        (minute, *rng.choices("ABa", k=2), rng.choice(["K1", "k1"]), rng.choice(causes))
        for minute in rng.sample(range(2880), 300)
    ]

    def trace_chain(leg):
        """Return the leg and its upstream legs. All legs last an hour and have the same delay."""
        minute, origin, _, carrier, cause = leg
        inbound_legs = [
            candidate
            for candidate in legs
            if candidate[2:4] == (origin, carrier)
            and 15 <= minute - (candidate[0] + 60) <= 240
        ]
        is_knock_on = cause == "late_aircraft_delay"
        return [
            leg,
            *(trace_chain(max(inbound_legs)) if is_knock_on and inbound_legs else []),
        ]

    expected = []
    for leg in (leg for leg in legs if leg[4] == "late_aircraft_delay"):
        *downstream_legs, root = trace_chain(leg)
        cause = "untraced" if root[4] == "late_aircraft_delay" else root[4]
        expected.append(
            (
                to_hhmm(leg[0]),
                len(downstream_legs),
                to_hhmm(root[0]) if downstream_legs else None,
                cause,
            )
        )

    rows = [
        make_delayed_flight(origin, dest, minute, cause, op_unique_carrier=carrier)
        for minute, origin, dest, carrier, cause in legs
    ]
    ignored_rows = [
        row | overrides
        for row in rows[:40]
        for overrides in ({"cancelled": 1}, {"month": 13}, {})
    ]
    traced_df = trace_knock_on_delays(make_flights_df(spark, rows + ignored_rows))
    actual = collect_sorted_rows(
        traced_df, "crs_dep_time", "links", "root_crs_dep_time", "root_cause"
    )
    assert_same_rows(actual, expected)
