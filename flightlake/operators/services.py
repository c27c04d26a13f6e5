"""Estimate distinct scheduled services and find the most frequent routes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg, quarter, xxhash64

from flightlake.operators.selection import filter_valid_dates, filter_operated
from flightlake.operators.summaries import count_by


def build_quarterly_service_sketches(
    flights: DataFrame, precision: int = 14
) -> DataFrame:
    """Return each quarter's flight count and a HyperLogLog sketch of its scheduled services.

    A service is a combination of carrier, route and scheduled departure time. The default sketch
    takes about 8 KB and has a standard error under 1%.
    """
    service = xxhash64("op_unique_carrier", "origin", "dest", "crs_dep_time")
    return (
        filter_valid_dates(flights)
        .filter("crs_dep_time IS NOT NULL")
        .groupBy("year", quarter("flight_date").alias("quarter"))
        .agg(
            count("*").alias("flights"),
            hll_sketch_agg(service, precision).alias("sketch"),
        )
    )


def estimate_services_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per quarter, per year and overall by merging the sketches."""
    period = expr("explode(array(concat(year, '-Q', quarter), string(year), 'all'))")
    return (
        sketches.withColumn("period_name", period)
        .groupBy("period_name")
        .agg(
            expr("sum(flights) AS flights"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS services"),
        )
    )


def find_frequent_routes(
    flights: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return the routes with at least ``min_share`` of all operated flights (``total_flights``).

    Route cardinality is low enough that each task's exact counts are no larger than a sketch.
    """
    routes = count_by(filter_operated(flights), "origin", "dest")
    return routes.withColumn(
        "total_flights", routes.agg(F.sum("flights")).scalar()
    ).filter(
        f"flights * {min_share.denominator} >= total_flights * {min_share.numerator}"
    )
