"""Queries that compute chart data and statistical tests over the full flights dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from flightlake.functions.calendar import calendar_columns, iso_weekday
from flightlake.functions.delays import delay_category
from flightlake.operators import association, distributions, services
from flightlake.operators.correlation import correlations
from flightlake.operators.features import (
    AirportZones,
    with_federal_holiday,
    with_local_times,
)
from flightlake.operators.ordering import get_top_rows
from flightlake.operators.sampling import estimate_means
from flightlake.operators.selection import (
    filter_valid_dates,
    get_dated_delays,
    filter_operated,
    get_operated_delays,
)
from flightlake.operators.trimming import trim_outliers
from flightlake.schemas import NUMERIC_ANALYSIS_COLUMNS
from flightlake.sources.store import TableStore
from flightlake.sources.tables import read_flights, read_zones

_NUMERIC_FEATURES = (
    "iso_week",
    "quarter",
    "day_of_year",
    "is_holiday",
    "wall_clock_minutes",
    "elapsed_minutes",
)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles for each numeric analysis column."""
    flights = filter_operated(read_flights(spark, data_dir))
    return distributions.describe(flights, NUMERIC_ANALYSIS_COLUMNS)


def numeric_summary_by_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric summary transposed to one row per statistic."""
    flights = filter_operated(read_flights(spark, data_dir))
    return distributions.describe_by_statistic(flights, NUMERIC_ANALYSIS_COLUMNS)


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count the operated flights in equal-width bins of total delay."""
    return distributions.compute_histogram(
        _read_delays(spark, data_dir), "total_delay", bins
    )


def delay_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of total delay."""
    return distributions.estimate_kernel_density(
        _read_delays(spark, data_dir), "total_delay", points
    )


def carrier_delay_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of total delay for each carrier."""
    return distributions.compute_box_plot_stats(
        _read_delays(spark, data_dir), "op_unique_carrier", "total_delay"
    )


def top_origin_delay_boxes(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Compute box plot statistics of total delay for the busiest origins."""
    box_stats = distributions.compute_box_plot_stats(
        _read_delays(spark, data_dir), "origin", "total_delay"
    )
    return get_top_rows(box_stats, count, desc("flights"), "origin")


def carrier_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights whose total delay falls outside their carrier's IQR fences."""
    flights = _read_delays(spark, data_dir).select(
        "op_unique_carrier",
        "year",
        "month",
        "day_of_month",
        "origin",
        "dest",
        "total_delay",
    )
    outliers = distributions.find_iqr_outliers(
        flights, "op_unique_carrier", "total_delay"
    )
    return outliers.withColumn("total_delay", expr("try_cast(total_delay AS int)"))


def trimmed_origin_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each origin's typical delay by iteratively trimming outliers until none remain."""
    return trim_outliers(_read_delays(spark, data_dir), "origin", "total_delay")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the stored and derived numeric analysis columns."""
    flights = with_local_times(
        filter_valid_dates(filter_operated(read_flights(spark, data_dir)))
    )
    zones = AirportZones(read_zones(spark, data_dir))
    flights_utc = zones.with_utc_times(flights, rollover="local")
    features = with_federal_holiday(
        flights_utc.withColumns(calendar_columns("flight_date"))
    )
    return correlations(features, [*NUMERIC_ANALYSIS_COLUMNS, *_NUMERIC_FEATURES])


def carrier_category_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between carrier and delay category."""
    delays = _read_delays(spark, data_dir).withColumn(
        "category", delay_category("total_delay")
    )
    return association.chi_square(delays, "op_unique_carrier", "category")


def delay_factor_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay variance explained by each carrier, airport and calendar factor."""
    delays = get_dated_delays(read_flights(spark, data_dir)).withColumns(
        {"carrier": col("op_unique_carrier"), "weekday": iso_weekday("flight_date")}
    )
    factors = ("carrier", "origin", "dest", "year", "month", "weekday")
    return association.explained_variance(delays, factors, "total_delay")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of total delay per origin and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    delays = _read_delays(spark, data_dir)
    return distributions.compute_discrete_quantiles(
        delays, "total_delay", ["origin", "year"], quantiles
    )


def approx_distinct_services(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct scheduled services per quarter, year and overall from stored sketches."""
    sketches = services.build_quarterly_service_sketches(read_flights(spark, data_dir))
    store = TableStore.for_job(spark, "approx_distinct_services", target)
    return services.estimate_services_per_period(
        store.publish("service_sketches", sketches)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all operated flights."""
    routes = services.find_frequent_routes(read_flights(spark, data_dir))
    return routes.withColumnRenamed("flights", "estimated_flights")


def sampled_delay_means(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate each year's mean total delay and its standard error from a 10% sample."""
    return estimate_means(
        _read_delays(spark, data_dir), "year", "total_delay", one_in=10, seed=seed
    )


def _read_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_operated_delays(read_flights(spark, data_dir))
