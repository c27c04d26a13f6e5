"""Readers for the input tables of the named queries.

A data directory holds each table as a Parquet file or dataset named ``<table>.parquet``. A table
store populated by a landing or load job can be passed instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from flightlake import schemas
from flightlake.sources.files import SharedPath, create_file_stream_reader
from flightlake.sources.lookups import MAJOR_AIRPORT_ZONES, build_airport_zone_lookup
from flightlake.sources.store import TableStore, read_parquet_paths

log = logging.getLogger(__name__)

INPUT_TABLES = {
    "flights": schemas.FLIGHTS,
    "flight_lines": schemas.FLIGHT_LINES,
    "flight_archives": schemas.FLIGHT_ARCHIVES,
    "aircraft_legs": schemas.AIRCRAFT_LEGS,
    "airlines": schemas.AIRLINES,
    "airport_zones": schemas.AIRPORT_ZONES,
    "stored_facts": schemas.FACT_FLIGHTS,
    "stored_airlines": schemas.DIM_AIRLINE,
    "stored_airports": schemas.DIM_AIRPORT,
    "stored_dates": schemas.DIM_DATE,
}

# Maps each table of a previously loaded star schema to its input table name.
STORED_STAR_TABLES = {
    "dim_airline": "stored_airlines",
    "dim_airport": "stored_airports",
    "dim_date": "stored_dates",
    "fact_flights": "stored_facts",
}

# Store tables for the staged flights and their derived features.
STAGED_FLIGHTS_TABLE = "staged_flights"
ANALYSIS_TABLE = "analysis"

_STORE_TABLE_NAMES = {
    input_name: store_name for store_name, input_name in STORED_STAR_TABLES.items()
}


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the data directory or table store."""
    if _find_parquet_path(spark, data_dir, table):
        return True
    return _STORE_TABLE_NAMES.get(table, table) in TableStore(spark, data_dir).tables()


def get_table_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Return the Parquet file or directory paths of an input table."""
    if path := _find_parquet_path(spark, data_dir, table):
        return [path]
    store, name = _resolve_store_table(spark, data_dir, table)
    return store.folders(name)


def read_with_stored_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table using the schema it was written with, ignoring the declared schema."""
    if path := _find_parquet_path(spark, data_dir, table):
        return spark.read.parquet(path)
    store, name = _resolve_store_table(spark, data_dir, table)
    return store.read(name)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return read_parquet_paths(
        spark, get_table_paths(spark, data_dir, table), INPUT_TABLES[table]
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed flights table."""
    return read_table(spark, data_dir, "flights")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analysis columns from ``flights``, or from the staging table if it is missing."""
    if has_table(spark, data_dir, "flights") or not has_table(
        spark, data_dir, STAGED_FLIGHTS_TABLE
    ):
        return read_flights(spark, data_dir).select(*schemas.ANALYSIS_COLUMNS)
    return read_with_stored_schema(spark, data_dir, STAGED_FLIGHTS_TABLE)


def read_persisted_analysis(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the analysis table.

    Return None if it is missing, or if a flights table exists, since that may be newer.
    """
    if has_table(spark, data_dir, "flights") or not has_table(
        spark, data_dir, ANALYSIS_TABLE
    ):
        return None
    return read_with_stored_schema(spark, data_dir, ANALYSIS_TABLE)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport time zone table.

    If it is missing, use the built-in lookup and warn with the number of unmatched flights.
    """
    if has_table(spark, data_dir, "airport_zones"):
        return read_table(spark, data_dir, "airport_zones")
    log.warning(
        "%s has no airport_zones; only major airports will have a time zone", data_dir
    )
    if has_table(spark, data_dir, "flights"):
        known_airports = [
            iata for airports in MAJOR_AIRPORT_ZONES.values() for iata in airports
        ]
        matched_count = count_if(
            col("origin").isin(known_airports) & col("dest").isin(known_airports)
        )
        counts = (
            read_flights(spark, data_dir)
            .agg(count("*") - matched_count, count("*"))
            .first()
        )
        log.warning(
            "%d of %d flights lack a zone, and so have no UTC times or duration",
            *counts,
        )
    return build_airport_zone_lookup(spark)


def read_stored_star(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read the given star schema tables (all four by default), keyed by warehouse table name."""
    return {
        name: read_table(spark, data_dir, STORED_STAR_TABLES[name])
        for name in tables or STORED_STAR_TABLES
    }


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up new files in its directory."""
    paths = get_table_paths(spark, data_dir, table)
    if len(paths) != 1:
        raise ValueError(f"a stream reads one folder, but {table} has {len(paths)}")
    path = paths[0]
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = create_file_stream_reader(spark).schema(INPUT_TABLES[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _find_parquet_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    path = f"{str(data_dir).rstrip('/')}/{table}.parquet"
    return path if SharedPath(spark, path).exists() else None


def _resolve_store_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[TableStore, str]:
    store = TableStore(spark, data_dir)
    name = _STORE_TABLE_NAMES.get(table, table)
    if name not in store.tables():
        raise FileNotFoundError(f"{data_dir} has no table {table}")
    return store, name
