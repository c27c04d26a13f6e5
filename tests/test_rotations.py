"""Tests for turnarounds, delay chains and connections using small synthetic schedules."""

from __future__ import annotations

import random
import re
from datetime import date

from flightlake import schemas
from flightlake.operators.connections import count_lost_connections
from flightlake.operators.rotations import (
    trace_aircraft_delay_chains,
    compute_recovery_by_ground_time,
)
from flightlake.plans.registry import load_reference_sql
from flightlake.sources.literals import create_literal_df
from tests.builders import make_aircraft_leg, flight, make_flights_df, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.plan_inspection import explain

# Each leg is scheduled to depart at the given minute and last one hour.
ROTATION = [
    make_aircraft_leg(50, 0, "A", "B", arr_delay=40, weather_delay=30, nas_delay=10),
    make_aircraft_leg(
        40, 89, "B", "C", dep_delay=30, arr_delay=30, late_aircraft_delay=30
    ),
    make_aircraft_leg(
        41, 89, "B", "C", dep_delay=999, arr_delay=999, late_aircraft_delay=30
    ),
    make_aircraft_leg(35, 160, "C", "X", cancelled=1),
    make_aircraft_leg(
        30, 400, "C", "B", dep_delay=15, arr_delay=16, late_aircraft_delay=16
    ),
    make_aircraft_leg(
        20, 500, "Z", "B", arr_delay=40, late_aircraft_delay=39, nas_delay=1
    ),
    make_aircraft_leg(
        10, 575, "B", "A", dep_delay=0, arr_delay=20, late_aircraft_delay=20
    ),
    make_aircraft_leg(5, 700, "A", "B", aircraft_id=None, late_aircraft_delay=20),
]


def make_legs_df(spark, legs):
    return create_literal_df(
        spark, (tuple(leg.values()) for leg in legs), schemas.AIRCRAFT_LEGS
    )


def test_turnarounds_skip_cancelled_duplicate_and_repositioned_legs(spark):
    assert collect_sorted_rows(
        compute_recovery_by_ground_time(make_legs_df(spark, ROTATION))
    ) == [
        ("B", "K1", 15, 2, 2, 1, 25.0),
        ("C", "K1", 180, 1, 1, 0, 15.0),
    ]


def test_delay_chains_stop_at_gaps_in_aircraft_rotation(spark):
    chains_df = trace_aircraft_delay_chains(make_legs_df(spark, ROTATION))
    assert collect_sorted_rows(
        chains_df, "leg_id", "links", "root_leg_id", "root_origin", "root_cause"
    ) == [
        (10, 1, 20, "Z", "untraced"),
        (20, 0, None, None, "untraced"),
        (30, 2, 50, "A", "weather_delay"),
        (40, 1, 50, "A", "weather_delay"),
    ]


def test_connections_across_year_boundary_use_inbound_year(spark):
    def make_outbound(dep_time, **overrides):
        return flight(
            date(2020, 1, 1), origin="HUB", crs_dep_time=dep_time, **overrides
        )

    inbound = flight(date(2019, 12, 31), dest="HUB", crs_dep_time=2200, crs_arr_time=10)
    rows = [inbound | {"arr_delay": 20}, inbound | {"diverted": 1}]
    rows += [
        make_outbound(39),
        make_outbound(311),
        make_outbound(100, dest="AAA"),
        make_outbound(100, op_unique_carrier="K2"),
    ]
    rows += [
        make_outbound(40, dep_delay=19),
        make_outbound(40, dep_delay=20),
        make_outbound(310, cancelled=1),
    ]
    assert collect_sorted_rows(
        count_lost_connections(make_flights_df(spark, rows))
    ) == [("HUB", "K1", 2019, 6, 4, 1, 5 / 6)]


def test_connections_handle_nulls_and_duplicate_flights(spark):
    inbound = flight(dest="HUB", arr_delay=None)
    outbound = flight(origin="HUB", crs_dep_time=1030)
    rows = [inbound, inbound, inbound | {"diverted": None}]
    rows += [outbound | {"dep_delay": delay} for delay in (None, -1, -1)]
    rows += [outbound | {"cancelled": None}]
    for required_col in (
        "op_unique_carrier",
        "origin",
        "dest",
        "year",
        "crs_dep_time",
        "crs_arr_time",
    ):
        rows += [inbound | {required_col: None}, outbound | {required_col: None}]
    assert collect_sorted_rows(
        count_lost_connections(make_flights_df(spark, rows))
    ) == [("HUB", "K1", 2019, 12, 6, 4, 10 / 12)]
    assert collect_sorted_rows(count_lost_connections(make_flights_df(spark, []))) == []


def test_connections_with_tied_times_match_reference_sql(spark, tmp_path):
    # These two dates straddle both a year boundary and a weekly bucket boundary.
    days = (date(2014, 12, 31), date(2015, 1, 1))
    times = (0, 30, 100, 300, 2200, 2330, 2400)
    choices = {"on": days, "crs_dep_time": times, "crs_arr_time": times}
    choices |= {
        "origin": "ABC",
        "dest": "ABC",
        "dep_delay": (-1, 0, 90),
        "arr_delay": (0, 1, 60),
    }
    choices |= {"cancelled": (0, 0, 0, 1), "diverted": (0, 0, 0, 1)}
    rng = random.Random(1)
    rows = [
        flight(**{name: rng.choice(values) for name, values in choices.items()})
        for _ in range(600)
    ]
    rows += rows[:100]
    sql = load_reference_sql()["missed_connections"]
    data_dir = write_tables(tmp_path, flights=rows)
    assert_matches_sql(
        count_lost_connections(make_flights_df(spark, rows)), sql, data_dir
    )


def test_connections_plan_aggregates_before_stack_and_sorts_once(spark):
    plan = explain(count_lost_connections(make_flights_df(spark, [flight(), flight()])))
    events_plan, _, flights_plan = plan.partition("Generate stack")
    assert "partial_count" in flights_plan
    assert re.findall(
        r"\bSort\b|\w+Aggregate", events_plan[events_plan.index("Window") :]
    ) == ["Sort"]
