"""Test report queries on a small synthetic flight dataset against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from flightlake.plans.registry import discover_queries
from tests.builders import flight, write_tables
from tests.comparison import assert_same_rows

QUERIES = discover_queries()

# Independence Day on a Thursday, the day after, 28 days after, and the next year's observed Friday.
JULY_4 = date(2019, 7, 4)
JULY_5 = date(2019, 7, 5)
AUGUST_1 = date(2019, 8, 1)
OBSERVED_HOLIDAY = date(2020, 7, 3)
JULY = date(2019, 7, 1)
NEXT_JULY = date(2020, 7, 1)

# Flights are scheduled from 08:00 in AAA (New York time) to 10:00 in BBB (Chicago time).
DELAYED_FLIGHT = flight(
    JULY_4, dep_time=810, dep_delay=10, arr_time=1020, arr_delay=20, nas_delay=20
)
FLIGHTS = [
    DELAYED_FLIGHT,
    DELAYED_FLIGHT | {"weather_delay": 10},
    flight(
        JULY_5, dep_time=754, dep_delay=-6, arr_time=None, arr_delay=None, diverted=1
    ),
    flight(JULY_5, cancelled=1, diverted=1, cancellation_code="B"),
    flight(AUGUST_1, origin_city_name="New Alder, AL"),
    flight(
        OBSERVED_HOLIDAY,
        op_unique_carrier="K2",
        origin="CCC",
        dep_delay=100,
        arr_delay=110,
    ),
    flight(OBSERVED_HOLIDAY, cancelled=1),
    flight(year=2020, month=2, day_of_month=30, dep_delay=4),
]

# Query name -> (filter condition, expected rows).
EXPECTED_RESULTS = {
    "delay_by_month": (
        "position BETWEEN 6 AND 8",
        [(6, "June", 0, None), (7, "July", 4, 66.0), (8, "August", 1, 0.0)],
    ),
    "delay_by_weekday": (
        "flights > 0",
        [(4, "Thursday", 3, 20.0), (5, "Friday", 2, 102.0)],
    ),
    "delay_by_year": ("true", [(2019, 4, 13.5), (2020, 2, 107.0)]),
    "delay_by_holiday": (
        "true",
        [(False, 2, 2, -3.0, 18**0.5), (True, 2, 3, 90.0, 10_800**0.5)],
    ),
    "flights_per_day": (
        "true",
        [(JULY_4, 2), (JULY_5, 1), (AUGUST_1, 1), (OBSERVED_HOLIDAY, 1)],
    ),
    "flights_per_month": ("true", [(JULY, 3), (AUGUST_1, 1), (NEXT_JULY, 1)]),
    "federal_holiday_traffic": (
        "month(holiday_date) BETWEEN 6 AND 9",
        [
            (JULY_4, "Independence Day", False, 2, 30.0),
            (date(2019, 9, 2), "Labor Day", False, 0, None),
            (OBSERVED_HOLIDAY, "Independence Day", True, 1, 210.0),
        ],
    ),
    "holiday_window_effect": (
        "true",
        [
            ("Independence Day", -1, 1, 1, 210.0, 210.0),
            ("Independence Day", 0, 1, 2, 30.0, 30.0),
            ("Independence Day", 1, 1, 1, -6.0, -6.0),
        ],
    ),
    "seasonal_traffic_index": (
        "true",
        [
            ("quarter", 3, 4, 5, 1.0, 52.8),
            ("week", 27, 3, 4, (1.5 + 0.75 + 1) / 3, 66.0),
            ("week", 31, 1, 1, 0.75, 0.0),
        ],
    ),
    "traffic_year_over_year": (
        "month(year_month) = 7",
        [
            ("AAA", JULY, 3, None, None),
            ("AAA", NEXT_JULY, 0, 3, 0.0),
            ("CCC", JULY, 0, None, None),
            ("CCC", NEXT_JULY, 1, 0, None),
        ],
    ),
    "rolling_carrier_delay": (
        "op_unique_carrier = 'K1'",
        [
            ("K1", JULY_4, 2, 2, 30.0),
            ("K1", JULY_5, 1, 3, 18.0),
            ("K1", AUGUST_1, 1, 2, -3.0),
        ],
    ),
    "cancellation_reasons": (
        "true",
        [(JULY, "B", 1, 4, 0.25), (NEXT_JULY, "unknown", 1, 2, 0.5)],
    ),
    "carrier_delay_ranking": ("true", [(1, "K2", 1, 210.0), (2, "K1", 5, 11.6)]),
    "busiest_origins": ("true", [(1, "AAA", 5, 5 / 6), (2, "CCC", 1, 1 / 6)]),
    "delay_category_counts": (
        "true",
        [
            (1, "A tiempo", 2),
            (2, "Leve", 1),
            (3, "Moderado", 2),
            (4, "Fuerte", 0),
            (5, "Crítico", 1),
        ],
    ),
    "carrier_category_crosstab": (
        "true",
        [("K1", 2, 1, 2, 0, 0), ("K2", 0, 0, 0, 0, 1)],
    ),
    "flight_status_counts": (
        "year = 2019",
        [(2019, "K1", 0, 3, 0.6), (2019, "K1", 1, 1, 0.2), (2019, "K1", 2, 1, 0.2)],
    ),
    "late_departure_carryover": (
        "departure_category = 'Leve' AND flights > 0",
        [("Leve", "A tiempo", 1, 1 / 3), ("Leve", "Moderado", 2, 2 / 3)],
    ),
    "delay_cause_shares": (
        "delay_minutes > 0",
        [
            (2019, "K1", "nas_delay", 2, 40, 0.8),
            (2019, "K1", "weather_delay", 1, 10, 0.2),
        ],
    ),
    "exploration_report": (
        "report = 'holiday'",
        [("holiday", "Festivo", 2, 120.0), ("holiday", "No festivo", 2, -3.0)],
    ),
    "schedule_overrun": ("true", [("K1", "AAA", "BBB", 3, 2, 180.0, 560 / 3, 20 / 3)]),
    "zone_coverage": ("true", [(2019, 4, 0, 0.0), (2020, 1, 1, 1.0)]),
    "peak_airborne_flights": (
        "true",
        [
            (JULY_4, 2, datetime(2019, 7, 4, 12, 10)),
            (AUGUST_1, 1, datetime(2019, 8, 1, 12)),
        ],
    ),
    "duplicate_flights": (
        "true",
        [(2019, 7, 4, 4, "K1", "AAA", "BBB", 810, 1020, 10, 20, 0, 0, 2, 2)],
    ),
    "lookup_gaps": (
        "true",
        [("airlines", "K2", 1, 1 / 8), ("airport_zones", "CCC", 1, 1 / 8)],
    ),
    "airport_name_history": (
        "source_airport_id = 101",
        [
            (101, 1, "Alder", JULY_4, AUGUST_1),
            (101, 2, "New Alder", AUGUST_1, OBSERVED_HOLIDAY),
            (101, 3, "Alder", OBSERVED_HOLIDAY, None),
        ],
    ),
    "airport_scorecard": (
        "true",
        [
            ("AAA", 7, 0, 2 / 7, 0.0, None, None),
            ("BBB", 0, 8, None, None, 3 / 5, None),
            ("CCC", 1, 0, 0.0, 1.0, None, None),
        ],
    ),
    "duration_category_audit": (
        "true",
        [
            ("Fuerte", "A tiempo", 1, 0),
            ("Crítico", "A tiempo", 1, 0),
            ("Crítico", "Moderado", 2, 0),
            ("Crítico", "Crítico", 1, 1),
        ],
    ),
    "dimension_cardinalities": ("true", [("date", 5, 5, 0), ("airport", 3, 2, 1)]),
    "record_consistency_audit": (
        "op_unique_carrier = 'K1'",
        [
            ("K1", "real_date", 7, 1),
            ("K1", "weekday", 6, 0),
            ("K1", "dep_clock", 7, 1),
            ("K1", "arr_clock", 6, 0),
            ("K1", "cause_sum", 2, 1),
            ("K1", "cancellation_code", 7, 1),
            ("K1", "status", 7, 1),
        ],
    ),
    "quality_summary": (
        "column_name IN ('arr_time', 'nas_delay', 'any', 'all')",
        [
            ("missing", "arr_time", 1, 1 / 8),
            ("missing", "nas_delay", 6, 6 / 8),
            ("out_of_range", "arr_time", 0, 0.0),
            ("out_of_range", "any", 0, 0.0),
            ("consistent", "all", 8, 1.0),
        ],
    ),
    "raw_profile": (
        "position IN (6, 22, 25)",
        [
            (6, "origin_airport_id", "bigint", 8, 0, 8),
            (22, "arr_time", "int", 8, 1, 7),
            (25, "cancellation_code", "string", 8, 7, 1),
        ],
    ),
    "first_and_last_flights": (
        "side = 'head' AND position = 3 OR side = 'tail' AND position = 6",
        [
            ("head", 3, 2019, 7, 5, 5, "K1", "AAA", "BBB", 754, None, -6, None, 0, 1),
            ("tail", 6, 2020, 2, 30, 3, "K1", "AAA", "BBB", 800, 1000, 4, 0, 0, 0),
        ],
    ),
    "dashboard_measures": (
        "tile = 'overall' OR label = '2019'",
        [
            ("overall", None, 3, 1 / 3, 1 / 3, 0.0, 17.5, 0, 0, 0, 0, 0),
            ("year", "2019", 2, 0.5, 0.0, 0.0, 30.0, 0, 0, 0, 0, 0),
        ],
    ),
    "dashboard_rollup": (
        "depth IN (0, 3)",
        [
            (0, None, None, None, 3, 1, 1, 17.5),
            (3, None, None, None, 1, 0, 1, 5.0),
            (3, 2019, 3, "K1", 2, 1, 0, 30.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    zero_cause_delays = (0,) * 5
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        flights=FLIGHTS,
        airlines=[(" K1 ", "Kite")],
        airport_zones=[("AAA", "America/New_York"), ("BBB", "America/Chicago")],
        stored_airlines=[(1, "K1", "Kite")],
        stored_airports=[(1, "101", "Alder", "Alderland")],
        stored_dates=[(1, 2019, 7, 4, 4, JULY_4)],
        stored_facts=[
            (1, 1, 1, 1, 1, 10, 20, False, False, *zero_cause_delays),
            (2, 1, 1, 1, 1, 0, 0, True, False, *zero_cause_delays),
            (3, 9, 1, 1, None, 5, None, None, True, *zero_cause_delays),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, data_dir, name):
    condition, expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        QUERIES[name](spark, data_dir).filter(condition).collect(), expected
    )


def test_airport_rank_requires_min_departures_and_allows_ties(spark, tmp_path):
    departure_counts = {
        "AAA": (15, 15),
        "CCC": (20, 20),
        "DDD": (3, 27),
        "EEE": (29, 0),
    }
    flights = [
        flight(origin=origin, dep_delay=delay)
        for origin, (late_count, on_time_count) in departure_counts.items()
        for delay in [16] * late_count + [15] * on_time_count
    ]
    scorecard = QUERIES["airport_scorecard"](
        spark, write_tables(tmp_path, flights=flights)
    )
    expected = [("AAA", 1), ("BBB", None), ("CCC", 1), ("DDD", 3), ("EEE", None)]
    assert_same_rows(scorecard.select("airport", "problem_rank").collect(), expected)


def test_worst_routes_apply_min_flights_to_ranked_carrier_only(spark, tmp_path):
    delays = {"BBB": 50, "CCC": 50, "DDD": 70, "EEE": 10, "FFF": 20, "GGG": 10}
    flights = [
        flight(dest=dest, dep_delay=delay) for dest, delay in delays.items()
    ] * 10
    flights += [flight(dest="HHH", dep_delay=900)] * 9 + [
        flight(dest="HHH", cancelled=1)
    ]
    flights += [flight(op_unique_carrier="K2", dep_delay=None, arr_delay=8)]
    routes = QUERIES["worst_routes_per_carrier"](
        spark, write_tables(tmp_path, flights=flights)
    )
    expected = [
        ("K1", 1, "AAA", "DDD", 10, 70.0, None),
        ("K1", 2, "AAA", "BBB", 10, 50.0, 8.0),
        ("K1", 3, "AAA", "CCC", 10, 50.0, None),
        ("K1", 4, "AAA", "FFF", 10, 20.0, None),
        ("K1", 5, "AAA", "EEE", 10, 10.0, None),
    ]
    assert_same_rows(routes.collect(), expected)
