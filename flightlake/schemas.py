"""Schema definitions for the raw inputs and the star schema, plus shared column groups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_DATE = DateType()
_BOOLEAN = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def project_schema(schema: StructType, columns: Iterable[str]) -> StructType:
    """Return a schema containing only ``columns``, in the order given."""
    return StructType([schema[name] for name in columns])


DATE_COLUMNS = ("year", "month", "day_of_month")

CLOCK_COLUMNS = ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")

CAUSE_COLUMNS = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Columns selected for exploratory analysis. Together they form the deduplication key.
ANALYSIS_COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "op_unique_carrier",
    "origin",
    "dest",
    "dep_time",
    "arr_time",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "diverted",
)

# The 31 fields of a flight record, in source CSV column order.
FLIGHTS = _build_schema(
    year=_INT,
    month=_INT,
    day_of_month=_INT,
    day_of_week=_INT,
    op_unique_carrier=_STRING,
    origin_airport_id=_LONG,
    origin_city_market_id=_LONG,
    origin=_STRING,
    origin_city_name=_STRING,
    origin_state_abr=_STRING,
    origin_state_nm=_STRING,
    dest_airport_id=_LONG,
    dest_city_market_id=_LONG,
    dest=_STRING,
    dest_city_name=_STRING,
    dest_state_abr=_STRING,
    dest_state_nm=_STRING,
    crs_dep_time=_INT,
    dep_time=_INT,
    dep_delay=_INT,
    crs_arr_time=_INT,
    arr_time=_INT,
    arr_delay=_INT,
    cancelled=_INT,
    cancellation_code=_STRING,
    diverted=_INT,
    **dict.fromkeys(CAUSE_COLUMNS, _INT),
)

STAGING = project_schema(FLIGHTS, ANALYSIS_COLUMNS)

NUMERIC_ANALYSIS_COLUMNS = tuple(
    field.name for field in STAGING if field.dataType == _INT
)

FLIGHT_LINES = _build_schema(
    line_id=_LONG,
    file_name=_STRING,
    delivered_at=TimestampNTZType(),
    line_no=_INT,
    line_text=_STRING,
)

FLIGHT_ARCHIVES = _build_schema(
    archive_id=_LONG, archive_name=_STRING, zip_bytes=BinaryType()
)

AIRCRAFT_LEGS = _build_schema(
    leg_id=_LONG,
    aircraft_id=_LONG,
    op_unique_carrier=_STRING,
    origin=_STRING,
    dest=_STRING,
    crs_dep_utc=TimestampNTZType(),
    crs_arr_utc=TimestampNTZType(),
    dep_delay=_INT,
    arr_delay=_INT,
    cancelled=_INT,
    diverted=_INT,
    **dict.fromkeys(CAUSE_COLUMNS, _INT),
)

AIRLINES = _build_schema(code=_STRING, description=_STRING)

AIRPORT_ZONES = _build_schema(iata=_STRING, zone_name=_STRING)

DIM_AIRLINE = _build_schema(airline_id=_LONG, code=_STRING, description=_STRING)

DIM_AIRPORT = _build_schema(
    airport_id=_LONG, code=_STRING, city_name=_STRING, state_name=_STRING
)

DIM_DATE = _build_schema(
    date_id=_LONG,
    year=_INT,
    month=_INT,
    day_of_month=_INT,
    day_of_week=_INT,
    full_date=_DATE,
)

DIM_HOLIDAY = _build_schema(
    holiday_id=_INT, holiday_date=_DATE, month=_INT, day=_INT, description=_STRING
)

FACT_FLIGHTS = _build_schema(
    flight_id=_LONG,
    airline_id=_LONG,
    origin_airport_id=_LONG,
    destination_airport_id=_LONG,
    date_id=_LONG,
    dep_delay=_INT,
    arr_delay=_INT,
    cancelled=_BOOLEAN,
    diverted=_BOOLEAN,
    **dict.fromkeys(CAUSE_COLUMNS, _INT),
)

# Derived columns added to the fact table during enrichment.
FACT_DERIVED = _build_schema(
    total_delay=_INT, delay_category=_STRING, week=_INT, quarter=_INT, holiday_id=_INT
)

# Star schema tables in load order: dimensions, then facts.
STAR_TABLES = {
    "dim_airline": DIM_AIRLINE,
    "dim_airport": DIM_AIRPORT,
    "dim_date": DIM_DATE,
    "fact_flights": FACT_FLIGHTS,
}
