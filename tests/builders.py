"""Builders for small test inputs. All carriers, airports and flights are synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flightlake import schemas
from flightlake.sources.literals import create_literal_df
from flightlake.sources.tables import INPUT_TABLES

HEADER = ",".join(schemas.FLIGHTS.names).upper()

_ON_TIME_FLIGHT = dict.fromkeys(schemas.FLIGHTS.names) | {
    "year": 2019,
    "month": 3,
    "day_of_month": 6,
    "day_of_week": 3,
    "op_unique_carrier": "K1",
    "origin_airport_id": 101,
    "origin": "AAA",
    "origin_city_name": "Alder, AL",
    "origin_state_nm": "Alderland",
    "dest_airport_id": 102,
    "dest": "BBB",
    "dest_city_name": "Birch, BI",
    "dest_state_nm": "Birchland",
    "crs_dep_time": 800,
    "dep_time": 800,
    "dep_delay": 0,
    "crs_arr_time": 1000,
    "arr_time": 1000,
    "arr_delay": 0,
    "cancelled": 0,
    "diverted": 0,
}


def flight(on: date | None = None, **overrides: object) -> dict:
    """Build an on-time flight record with optional overrides; ``on`` sets all date fields."""
    assert overrides.keys() <= _ON_TIME_FLIGHT.keys()
    date_fields = {}
    if on:
        date_fields = dict(
            year=on.year,
            month=on.month,
            day_of_month=on.day,
            day_of_week=on.isoweekday(),
        )
    return _ON_TIME_FLIGHT | date_fields | overrides


def make_aircraft_leg(
    leg_id: int, offset_minutes: float, origin: str, dest: str, **overrides: object
) -> dict:
    """Build an on-time, one-hour leg for aircraft 1, ``offset_minutes`` after 2021-03-14 00:00."""
    departure = datetime(2021, 3, 14) + timedelta(minutes=offset_minutes)
    values = (
        leg_id,
        1,
        "K1",
        origin,
        dest,
        departure,
        departure + timedelta(hours=1),
        0,
        0,
        0,
        0,
    )
    columns = schemas.AIRCRAFT_LEGS.names
    return dict.fromkeys(columns) | dict(zip(columns, values, strict=False)) | overrides


def make_flights_df(spark: SparkSession, flights: Iterable[Mapping]) -> DataFrame:
    return create_literal_df(
        spark, (tuple(row.values()) for row in flights), schemas.FLIGHTS
    )


def to_hhmm(minutes: int) -> int:
    """Convert minutes since midnight to an HHMM integer, wrapping at 24 hours."""
    return minutes % 1440 // 60 * 100 + minutes % 60


def csv_line(row: Mapping, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def make_csv_text(
    flights: Iterable[Mapping], *extra_lines: str, newline: str = "\n"
) -> str:
    """Build the contents of a flights CSV file, including the header."""
    return newline.join([HEADER, *map(csv_line, flights), *extra_lines, ""])


def zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_rows(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write one Parquet file with the schema of an input table."""
    schema = INPUT_TABLES[table]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write the tables to a data directory and return its path."""
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)
