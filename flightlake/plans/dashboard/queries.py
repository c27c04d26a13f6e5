"""Queries that feed a dashboard from the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import dashboard
from flightlake.sources.exports import ExportFolder
from flightlake.sources.tables import read_stored_star


def dashboard_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize the star schema into a wide table, export it as extract.parquet and return it."""
    extract = dashboard.wide_extract(read_stored_star(spark, data_dir))
    return ExportFolder.for_job(spark, "dashboard_extract", target).publish(
        "extract", extract
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fact table by year, quarter and airline, with subtotals for drill-down."""
    star = read_stored_star(spark, data_dir, "fact_flights", "dim_date", "dim_airline")
    return dashboard.drill_down(star)


def dashboard_measures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh tiles.parquet with the dashboard's volume, punctuality and delay cause metrics."""
    tiles = dashboard.tile_measures(read_stored_star(spark, data_dir))
    return ExportFolder.for_job(spark, "dashboard_measures", target).publish(
        "tiles", tiles
    )


def recurring_holiday_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic, cancellations and delay between recurring holidays and non-holidays."""
    star = read_stored_star(spark, data_dir, "fact_flights", "dim_date")
    return dashboard.holiday_comparison(star)
