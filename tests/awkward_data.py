"""A small dataset with many edge cases. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime, timedelta
from random import Random

from flightlake import schemas
from tests.builders import (
    HEADER,
    make_aircraft_leg,
    csv_line,
    make_csv_text,
    flight,
    to_hhmm,
    zip_bytes,
)

# DST transitions, holidays and their observed days, year boundaries, a leap day and a 54-week year.
_EDGE_CASE_DATES = [
    *(date(2021, 3, 13), date(2021, 3, 14), date(2021, 11, 6), date(2021, 11, 7)),
    *(date(2020, 6, 19), date(2021, 6, 18), date(2021, 7, 5), date(2020, 11, 26)),
    *(date(2010, 12, 31), date(2011, 1, 2), date(2021, 12, 31), date(2022, 1, 1)),
    *(date(2020, 2, 29), date(2000, 12, 31), date(2019, 3, 6), date(2019, 3, 7)),
]
_INVALID_DATES = [
    (2021, 2, 29),
    (2100, 2, 29),
    (2019, 13, 1),
    (2019, 4, 31),
    (2021, 1, 0),
]
_CARRIERS = ["K1", "K1", "K1", "k1", "K1 ", "NA", "07", "Ñ=&", "😀", "Ａ", ""]
_AIRPORTS = {
    "AAA": (101, ["Alder, AL", "ALDER, AL", " Alder ,AL"], "America/New_York"),
    "BBB": (102, ['Birch "Field", North, BI', None], "America/Chicago"),
    "CCC": (9, ["Cédar"], "America/Los_Angeles"),
    "DDD": (5_000_000_000, [", DO"], "Pacific/Honolulu"),
    "EEE": (105, ["Elm, EL"], "Mars/Olympus"),
    "GGG": (106, ["Gum, GU"], "Pacific/Guam"),
    "aaa": (None, ["Ash, AS"], None),
}
_EDGE_CASE_TIMES = [None, -5, 0, 1, 130, 230, 1275, 2359, 2400, 2401, 2459, 2460, 9999]
_DELAYS = [None, -20, -3, -1, 0, 0, 0, 1, 2, 15, 16, 45, 60, 61, 180, 181, 1500]


def build_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    flights = [_random_flight(rng) for _ in range(900)]
    flights += flights[:40] + [row | {"crs_arr_time": 1} for row in flights[30:50]]
    flights += [flight(dep_delay=90, late_aircraft_delay=30)] * 450
    rng.shuffle(flights)
    lines = build_edge_case_lines(flights[:150])
    return {
        "flights": flights,
        "flight_lines": _build_deliveries(lines),
        "flight_archives": _build_archives(lines),
        "airlines": [
            (" K1\t", ' Kestrel, "Air" 😀 '),
            ("K1", "Kite"),
            ("NA", None),
            ("07", " "),
            ("ABCDEFGHI JK", "x" * 99 + " 😀y"),
            ("😀", "Smile"),
            ("Ａ", "Wide"),
            (" ", "Blank"),
            (None, "Nameless"),
        ],
        "airport_zones": [
            (iata, zone) for iata, (*_, zone) in _AIRPORTS.items() if zone
        ],
        **_build_stored_star(rng),
        "aircraft_legs": [_random_leg(rng, leg_id) for leg_id in range(600)],
    }


def build_edge_case_lines(flights: list[dict]) -> list[str]:
    """Return the flights as CSV lines in two quoting styles, then edge-case and malformed lines."""
    valid_line = csv_line(flight())
    numbers = [
        "0742",
        "-6.00",
        "-0",
        "7.5",
        "+7",
        " 7",
        "1e3",
        "٧",
        "2147483647",
        "2147483648",
    ]
    return [
        *(csv_line(row, csv.QUOTE_ALL) for row in flights[::2]),
        *map(csv_line, flights[1::2]),
        *(csv_line(flight(dep_time=number)) for number in numbers),
        csv_line(flight(nas_delay="late")),
        csv_line(flight(year=None, cancelled=None, op_unique_carrier=None)),
        csv_line(flight(origin_city_name="back\\", dest_city_name='a\\"b')),
        *("", " ", HEADER, '"YEAR","MONTH"', "," * 30),
        *(
            valid_line + ",",
            valid_line[:-1],
            valid_line + valid_line,
            valid_line[: valid_line.index("Alder,") + 6],
        ),
    ]


def _random_flight(rng: Random) -> dict:
    dep_minute = rng.randrange(0, 1440, 15)
    duration = rng.choice([-5, 0, 45, 90, 400])
    dep_delay = rng.choice(_DELAYS)
    arr_delay = rng.choice(_DELAYS)
    row = flight(
        rng.choice(_EDGE_CASE_DATES),
        op_unique_carrier=rng.choice(_CARRIERS),
        crs_dep_time=to_hhmm(dep_minute),
        dep_time=to_hhmm(dep_minute + (dep_delay or 0)),
        dep_delay=dep_delay,
        crs_arr_time=to_hhmm(dep_minute + duration),
        arr_time=to_hhmm(dep_minute + duration + (arr_delay or 0)),
        arr_delay=arr_delay,
        cancelled=rng.choices([0, 1, 2], [18, 2, 1])[0],
        cancellation_code=rng.choices([None, "A", "unknown", ""], [15, 2, 1, 1])[0],
        diverted=rng.choices([0, 1, -1], [18, 1, 1])[0],
    )
    for role in ("origin", "dest"):
        row[role] = rng.choice(list(_AIRPORTS))
        row[f"{role}_airport_id"], city_names, _ = _AIRPORTS[row[role]]
        row[f"{role}_city_name"] = rng.choice(city_names)
        row[f"{role}_state_nm"] = rng.choice(["North", "South", None])
    for time_col in schemas.CLOCK_COLUMNS:
        if rng.random() < 0.15:
            row[time_col] = rng.choice(_EDGE_CASE_TIMES)
    if rng.random() < 0.4:
        row |= {
            cause: rng.choice([None, 0, 0, arr_delay])
            for cause in schemas.CAUSE_COLUMNS
        }
    if rng.random() < 0.05:
        row |= zip(schemas.DATE_COLUMNS, rng.choice(_INVALID_DATES), strict=True)
    if rng.random() < 0.05:
        row["day_of_week"] = 9
    return row


def _random_leg(rng: Random, leg_id: int) -> dict:
    leg = make_aircraft_leg(
        leg_id,
        rng.randrange(0, 2000) * 7.5,
        *rng.choices(["AAA", "aaa"], [3, 1], k=2),
        aircraft_id=rng.choice([None, 1, 2, 3, 4]),
        op_unique_carrier=rng.choice(_CARRIERS[:5]),
        dep_delay=rng.choice(_DELAYS),
        arr_delay=rng.choice(_DELAYS),
        cancelled=rng.choices([0, 1], [9, 1])[0],
        diverted=rng.choices([0, 1], [9, 1])[0],
        late_aircraft_delay=rng.choice([None, 0, 20]),
    )
    return leg | {
        time_col: None
        for time_col in ("crs_dep_utc", "crs_arr_utc")
        if rng.random() < 0.05
    }


def _build_deliveries(lines: list[str]) -> list[tuple]:
    """Build rows for files delivered once, three times, or redelivered with only a header."""
    first_delivered_at = datetime(2021, 3, 14, 2, 30)
    deliveries = [
        ("a.csv", lines),
        ("a.csv", lines[::3]),
        ("a.csv", lines[::2]),
        ("A.csv", lines[:20]),
        ("odd name/=%.csv", lines[20:40]),
        ("odd name/=%.csv", []),
    ]
    rows = [
        (file_name, first_delivered_at + timedelta(days=day), line_no, text)
        for day, (file_name, file_lines) in enumerate(deliveries)
        for line_no, text in enumerate([HEADER, *file_lines], start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _build_archives(lines: list[str]) -> list[tuple]:
    valid_zip = zip_bytes(
        {"readme.txt": "notes", "flights.csv": make_csv_text([], *lines)}
    )
    return [
        (-4, "whole.zip", valid_zip),
        (2, "whole.zip", valid_zip),
        (3, "crlf.zip", zip_bytes({"flights.csv": "\r\n".join([HEADER, *lines[:30]])})),
        (4, "cut.zip", valid_zip[:-40]),
        (5, "other.zip", zip_bytes({"FLIGHTS.CSV": make_csv_text([flight()])})),
        (6, "blank.zip", zip_bytes({"flights.csv": ""})),
        (2**40, "nothing.zip", b""),
    ]


def _build_stored_star(rng: Random) -> dict[str, list]:
    days = [*_EDGE_CASE_DATES, date(2005, 12, 25), date(2005, 12, 25), date(2006, 5, 1)]
    date_rows = [
        (n, d.year, d.month, d.day, d.isoweekday(), d)
        for n, d in enumerate(days, start=1)
    ]
    dimension_ids = [None, 0, 1, 2, 3, 4, 5, 99]
    facts = [
        (
            flight_id,
            *rng.choices(dimension_ids, k=3),
            rng.choice([None, *range(len(days) + 4)]),
            *rng.choices(_DELAYS, k=2),
            *rng.choices([False, False, False, True, None], k=2),
            *rng.choices([None, 0, 20], k=5),
        )
        for flight_id in rng.sample(range(-200, 900), 500)
    ]
    # Duplicate loads: two full copies, a partial copy, an ID gap, and long runs of a single fact.
    batch = [fact[1:] for fact in facts[:7]]
    for first_id, rows in {
        -4099: batch,
        4093: batch * 2,
        5000: batch[:4],
        5005: batch[4:],
        8190: batch[:1] * 12,
        9000: batch[1:2] * 9,
    }.items():
        facts += [
            (flight_id, *row) for flight_id, row in enumerate(rows, start=first_id)
        ]
    return {
        "stored_facts": facts,
        "stored_airlines": [
            (3, "K1", "Kite"),
            (1, "K1", 'Línea "K", 😀'),
            (2, None, None),
            (4, None, ""),
            (5, "MUCH TOO LONG", "é" * 300),
        ],
        "stored_airports": [
            (2, "101", "Old Alder", None),
            (1, "101", " Alder ", "North"),
            (3, "0102", "Birch", "x" * 101),
            (4, None, "😀" * 100, ""),
            (5, "9", "Cédar", "North"),
        ],
        "stored_dates": [*date_rows, (len(days) + 1, 2001, None, None, None, None)],
    }
