"""Boundary-value tests for column expressions."""

from __future__ import annotations

import calendar
from datetime import date
from itertools import product

import pytest

from flightlake.functions.calendar import calendar_columns, date_from_parts
from flightlake.functions.clock import hhmm_hour, is_out_of_range, parse_hhmm
from flightlake.functions.delays import delay_category, flight_status, total_delay
from flightlake.functions.text import city_name, trim_truncate, parse_integer
from flightlake.sources.literals import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, schema, cases):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        results = create_literal_df(spark, rows, schema).select(expression).collect()
        assert {key: row[0] for key, row in zip(cases, results, strict=True)} == cases

    return assert_cases


def test_date_from_parts_matches_stdlib_calendar(check):
    def expected_date(year, month, day):
        in_range = 1 <= year <= 9999 and 1 <= month <= 12
        is_valid = in_range and 1 <= day <= calendar.monthrange(year, month)[1]
        return date(year, month, day) if is_valid else None

    years = [-1, 0, 1900, 2000, 2019, 2020, 9999, 10000]
    date_parts = product(years, range(14), [-(2**31), 0, 1, 28, 29, 30, 31, 32])
    cases = {key: expected_date(*key) for key in date_parts} | {(2020, None, 1): None}
    check(date_from_parts(), "year int, month int, day_of_month int", cases)


@pytest.mark.parametrize(
    ("attribute", "expected"),
    [
        ("iso_week", [52, 52, 1, 53, 52, None]),
        ("sunday_week", [1, 2, 53, 1, 54, None]),
        ("day_name", ["Saturday", "Sunday", "Monday", "Friday", "Sunday", None]),
        ("month_name", ["January", "January", "December", "January", "December", None]),
    ],
)
def test_calendar_attributes_at_year_boundaries(check, attribute, expected):
    iso_dates = ["2011-01-01", "2011-01-02", "2012-12-31", "2021-01-01", "2000-12-31"]
    dates = [*map(date.fromisoformat, iso_dates), None]
    check(
        calendar_columns("d")[attribute],
        "d date",
        dict(zip(dates, expected, strict=True)),
    )


def test_hhmm_parsing(check):
    valid = {0: 0, 5: 5, 558: 358, 2359: 1439, 2400: 0, 2459: 59}
    invalid = dict.fromkeys([None, -5, -100, 1275, 2460, 2500])
    check(parse_hhmm("c"), "c int", valid | invalid)
    check(
        hhmm_hour("c"),
        "c int",
        {hhmm: minutes // 60 for hhmm, minutes in valid.items()} | invalid,
    )


def test_documented_hhmm_range_differs_from_parseable_range(check):
    cases = {0: True, 1: False, 1275: False, 2400: False, 2401: True, None: False}
    check(is_out_of_range("c"), "c int", cases)


def test_total_delay_treats_null_as_zero_and_does_not_overflow(check):
    max_int = 2**31 - 1
    cases = {
        (None, None): 0,
        (5, None): 5,
        (-7, -17): -24,
        (max_int, max_int): 2 * max_int,
    }
    check(total_delay(), "dep_delay int, arr_delay int", cases)


def test_delay_category_upper_bounds_are_inclusive(check):
    cases = {
        0: "A tiempo",
        1: "Leve",
        15: "Leve",
        16: "Moderado",
        60: "Moderado",
        61: "Fuerte",
    }
    check(
        delay_category("m"),
        "m int",
        cases | {180: "Fuerte", 181: "Crítico", None: None},
    )


def test_delay_category_accepts_custom_bounds_and_labels(check):
    category = delay_category(
        "my minutes", [10], ["it's fine", "late\\"], null_label="?"
    )
    check(category, "`my minutes` int", {10: "it's fine", 11: "late\\", None: "?"})
    with pytest.raises(ValueError, match="one more label"):
        delay_category("m", [10, 20], ["a", "b"])


def test_cancelled_takes_precedence_over_diverted(check):
    cases = {(0, 0): 0, (1, 0): 1, (0, 1): 2, (2, 1): 1, (None, None): 0}
    check(flight_status(), "cancelled int, diverted int", cases)


def test_text_is_trimmed_before_truncation(check):
    cases = {
        "  a b\t\n": "a b",
        " 😀😀😀😀😀 ": "😀😀😀😀",
        "abc de": "abc ",
        None: None,
    }
    check(trim_truncate("t", 4), "t string", cases)


def test_city_name_returns_text_before_first_comma(check):
    cases = {
        "Elm/Oak, EL": "Elm/Oak",
        "Gum": "Gum",
        " a ,b,c": " a ",
        ",x": "",
        None: None,
    }
    check(city_name("t"), "t string", cases)


def test_integer_parsing(check):
    valid = {
        "0742": 742,
        "742.00": 742,
        "-6.0": -6,
        "-2147483648": -(2**31),
        "0" * 30: 0,
    }
    invalid = ["", "7.5", "7.", "+7", " 7", "7\n", "1e3", "--", "٧", "2147483648", None]
    check(parse_integer("t"), "t string", valid | dict.fromkeys(invalid))
    check(
        parse_integer("t", "bigint"),
        "t string",
        {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )
