"""Use the flight schedule to infer time zones for airports missing from the lookup.

An incorrect zone shifts an airport's outbound and inbound durations by equal and opposite amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, lit, when

from flightlake.functions.calendar import date_from_parts
from flightlake.functions.clock import MINUTES_PER_DAY, wall_clock_time, local_to_utc
from flightlake.operators.features import AirportZones


def infer_zones(flights: DataFrame, zones: AirportZones) -> DataFrame:
    """Return the best-fitting known ``zone_name`` for each ``airport`` missing from the lookup.

    For each connected airport with a known zone and flights in both directions, the gap is the
    absolute difference between the mean outbound and inbound scheduled durations.
    ``mismatch_minutes`` is the mean gap, weighted by those ``flights``. With no such flights, the
    mismatch and zone are null. Ties are broken by ascending zone name.
    """
    local_times = {
        "leaves": wall_clock_time("flight_date", "crs_dep_time"),
        "lands": wall_clock_time("flight_date", "crs_arr_time"),
    }
    unmatched_endpoints = (
        zones.attach(flights.withColumn("flight_date", date_from_parts()))
        .filter("origin_tz IS NULL OR dest_tz IS NULL")
        .withColumns(local_times)
        .selectExpr("""stack(2, origin, origin_tz, leaves, dest, dest_zone, lands, 1,
                        dest, dest_tz, lands, origin, origin_zone, leaves, -1)
               AS (airport, listed, here, partner, partner_zone, there, outward)""")
        .filter("listed IS NULL AND airport IS NOT NULL")
        .withColumn("there", local_to_utc("there", "partner_zone", zones.commonest))
    )
    # explode_outer keeps one row for a flight without usable times, so its airport still appears.
    candidate_zones = when(
        expr("here IS NOT NULL AND there IS NOT NULL"), zones.valid_names()
    )
    candidates = unmatched_endpoints.select(
        "*", explode_outer(candidate_zones).alias("zone_name", "zone")
    ).withColumn("here", local_to_utc("here", "zone", zones.commonest))
    duration = f"pmod(outward * (there - here) DIV 60, {MINUTES_PER_DAY})"
    mean_outbound, mean_inbound = (
        f"sum({duration}) FILTER (WHERE outward = {direction}) DIV nullif(count_if(outward = {direction}), 0)"
        for direction in (1, -1)
    )
    return (
        candidates.groupBy("airport", "zone_name", "partner")
        .agg(
            expr("count(*) AS flights"),
            expr(f"abs({mean_outbound} - {mean_inbound}) AS gap"),
        )
        .groupBy("airport", "zone_name")
        .agg(
            expr("sum(flights * gap) AS minutes"),
            expr("sum(flights) FILTER (WHERE gap IS NOT NULL) AS flights"),
        )
        .groupBy("airport")
        .agg(
            expr(
                "min(struct(minutes, zone_name, flights)) FILTER (WHERE flights > 0) AS best"
            )
        )
        .selectExpr(
            "airport",
            "coalesce(best.flights, 0) AS flights",
            "best.minutes / best.flights AS mismatch_minutes",
            "best.zone_name",
        )
    )


def merge_inferred_zones(zone_lookup: DataFrame, inferred: DataFrame) -> DataFrame:
    """Append the successfully inferred zones to the lookup, flagging them as ``inferred``."""
    resolved = inferred.dropna().selectExpr(
        "airport AS iata", "zone_name", "true AS inferred"
    )
    return zone_lookup.withColumn("inferred", lit(False)).unionByName(resolved)
