"""Test time zones, overnight flights and holidays against known values and the standard library."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from flightlake import schemas
from flightlake.operators.features import (
    AirportZones,
    with_federal_holiday,
    with_local_times,
)
from flightlake.operators.selection import filter_valid_dates
from flightlake.sources.literals import create_literal_df
from flightlake.sources.lookups import (
    MAJOR_AIRPORT_ZONES,
    build_airport_zone_lookup,
    build_holiday_dimension,
)
from tests.builders import flight, make_flights_df, to_hhmm
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def zones(spark):
    return AirportZones(build_airport_zone_lookup(spark))


def make_single_flight_df(
    spark, origin, dep_time, dest, arr_time, on=date(2011, 12, 1)
):
    row = flight(on, origin=origin, dep_time=dep_time, dest=dest, arr_time=arr_time)
    return filter_valid_dates(make_flights_df(spark, [row]))


def test_overnight_flight_arrives_next_day(spark, zones):
    overnight_df = make_single_flight_df(spark, "LAX", 2230, "JFK", 645)
    row = with_local_times(zones.with_utc_times(overnight_df)).first()
    assert row.arr_local == datetime(2011, 12, 2, 6, 45)
    assert (row.wall_clock_minutes, row.elapsed_minutes) == (495, 315)


@pytest.mark.parametrize(("rollover", "minutes"), [("utc", 55), ("local", 1495)])
def test_short_westbound_flight_rolls_over_only_in_local_mode(
    spark, zones, rollover, minutes
):
    westbound_df = make_single_flight_df(spark, "ATL", 1000, "ORD", 955)
    assert (
        zones.with_utc_times(westbound_df, rollover=rollover).first().elapsed_minutes
        == minutes
    )


def test_elapsed_minutes_account_for_dst_transition(spark, zones):
    overnight_df = make_single_flight_df(
        spark, "LAX", 2230, "JFK", 645, on=date(2021, 3, 13)
    )
    assert zones.with_utc_times(overnight_df).first().elapsed_minutes == 255


def test_utc_conversion_matches_zoneinfo_for_common_and_rare_zones(spark):
    zone_names = [
        *MAJOR_AIRPORT_ZONES,
        "Asia/Kathmandu",
        "Australia/Lord_Howe",
        "Europe/London",
    ]
    dst_transitions = [
        date(2021, 3, 14),
        date(2021, 4, 4),
        date(2021, 10, 31),
        date(2021, 11, 7),
    ]
    cases = list(product(zone_names, dst_transitions, range(0, 240, 15)))
    rows = [
        flight(day, origin=zone, dep_time=to_hhmm(minute))
        for zone, day, minute in cases
    ]
    zones = AirportZones(
        create_literal_df(
            spark, [(zone, zone) for zone in zone_names], schemas.AIRPORT_ZONES
        )
    )

    def to_utc(zone, day, minute):
        midnight = datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
        return (
            (midnight + timedelta(minutes=minute)).astimezone(UTC).replace(tzinfo=None)
        )

    utc_df = zones.with_utc_times(filter_valid_dates(make_flights_df(spark, rows)))
    assert collect_sorted_rows(
        utc_df, "origin", "flight_date", "dep_time", "dep_utc"
    ) == sorted(
        (zone, day, to_hhmm(minute), to_utc(zone, day, minute))
        for zone, day, minute in cases
    )


def test_unknown_rollover_mode_raises(spark, zones):
    with pytest.raises(ValueError, match="rollover"):
        zones.with_utc_times(
            make_single_flight_df(spark, "ATL", 1, "ORD", 2), rollover="never"
        )


def test_flags_2021_federal_holidays(spark):
    dates_2021 = [(date(2021, 1, 1) + timedelta(n),) for n in range(365)]
    dates_df = create_literal_df(
        spark, [*dates_2021, (date(2020, 6, 19),), (None,)], "flight_date date"
    )
    flagged_df = with_federal_holiday(dates_df)
    assert flagged_df.count() == 367
    holidays = collect_sorted_rows(
        flagged_df.filter("is_holiday"), "flight_date", "observed"
    )
    assert [f"{day:%m-%d}{'*' * observed}" for day, observed in holidays] == (
        "01-01 01-18 02-15 05-31 06-18* 06-19 07-04 07-05* 09-06 10-11 11-11 11-25 "
        "12-24* 12-25 12-31*"
    ).split()


def test_holiday_dimension_accepts_custom_dates_and_rejects_duplicates(spark):
    custom_df = build_holiday_dimension(spark, [(7, 14, "Summer"), (2, 29, "Leap")])
    assert collect_sorted_rows(custom_df, "holiday_id", "description") == [
        (1, "Leap"),
        (2, "Summer"),
    ]
    with pytest.raises(ValueError, match="same day"):
        build_holiday_dimension(spark, [(7, 14, "One"), (7, 14, "Other")])
