"""Queries that sample flights and derive timestamps and calendar attributes.

The samples and the analysis table can also be built from the target of ``staging_append``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from flightlake.functions.calendar import calendar_columns, date_from_parts
from flightlake.jobs.exploration import explore_archives
from flightlake.jobs.preparation import write_analysis_table
from flightlake.operators.exploration import ADDITIONAL_FEATURES
from flightlake.operators.features import (
    AirportZones,
    is_missing_zone,
    with_local_times,
)
from flightlake.operators.sampling import stratified_sample
from flightlake.operators.selection import (
    STUDY_YEARS,
    filter_valid_dates,
    filter_operated,
)
from flightlake.operators.zone_inference import merge_inferred_zones, infer_zones
from flightlake.sources.exports import ExportFolder
from flightlake.sources.scratch import materialize
from flightlake.sources.store import TableStore
from flightlake.sources.tables import (
    ANALYSIS_TABLE,
    read_flights,
    read_staged,
    read_table,
    read_zones,
)

_FLIGHT_KEY_COLUMNS = ("flight_date", "op_unique_carrier", "origin", "dest")


def yearly_sample(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = STUDY_YEARS,
    size: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified random sample of operated flights, with the same size per year."""
    return stratified_sample(
        filter_operated(read_staged(spark, data_dir), years), ["year"], size, seed
    )


def carrier_year_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample the same number of flights per carrier and year so small carriers are represented."""
    operated_flights = filter_operated(read_staged(spark, data_dir))
    return stratified_sample(
        operated_flights, ["year", "op_unique_carrier"], size, seed
    )


def analysis_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned flights with their derived features, and return the main columns."""
    store = TableStore.for_job(spark, "analysis_table", target)
    zones = AirportZones(read_zones(spark, data_dir))
    write_analysis_table(read_staged(spark, data_dir), zones, store)
    return store.read(ANALYSIS_TABLE).drop(*ADDITIONAL_FEATURES)


def staged_exploration(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
    size: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Stage the archives, sample and analyse each year, write the reports, and return a summary."""
    store = TableStore.for_job(spark, "staged_exploration", target)
    zones = AirportZones(read_zones(spark, data_dir))
    archives = read_table(spark, data_dir, "flight_archives")
    return explore_archives(archives, zones, store, years, size, seed)


def flight_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flight's hhmm times to local timestamps and a wall-clock duration."""
    flights = read_flights(spark, data_dir).withColumn("flight_date", date_from_parts())
    return with_local_times(
        flights.select(*_FLIGHT_KEY_COLUMNS, "dep_time", "arr_time")
    )


def flight_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UTC departure and arrival timestamps and elapsed minutes for each operated flight."""
    zones = AirportZones(read_zones(spark, data_dir))
    flights_utc = zones.with_utc_times(
        filter_valid_dates(filter_operated(read_flights(spark, data_dir)))
    )
    return flights_utc.select(
        *_FLIGHT_KEY_COLUMNS,
        "origin_tz",
        "dest_tz",
        "dep_utc",
        "arr_utc",
        "elapsed_minutes",
    )


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operated flights per year excluded from UTC reports due to a missing time zone."""
    zones = AirportZones(read_zones(spark, data_dir))
    missing_zone_count = count_if(is_missing_zone())
    return (
        zones.attach(filter_valid_dates(filter_operated(read_staged(spark, data_dir))))
        .groupBy("year")
        .agg(
            count("*").alias("flights"),
            missing_zone_count.alias("flights_without_zone"),
            (missing_zone_count / count("*")).alias("share_without_zone"),
        )
    )


def airport_zone_inference(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Infer each unlisted airport's time zone, and write a completed airport_zones.parquet."""
    known_zones = read_zones(spark, data_dir)
    inferred_zones = materialize(
        infer_zones(read_flights(spark, data_dir), AirportZones(known_zones))
    )
    exports = ExportFolder.for_job(spark, "airport_zone_inference", target)
    exports.publish("airport_zones", merge_inferred_zones(known_zones, inferred_zones))
    return inferred_zones


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both week numbers, quarter, day of year, names and month for each flight date."""
    flight_dates = (
        filter_valid_dates(read_flights(spark, data_dir))
        .select("flight_date")
        .distinct()
    )
    return flight_dates.withColumns(calendar_columns("flight_date"))
