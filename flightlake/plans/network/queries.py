"""Queries on congestion, connectivity and delay propagation in the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import congestion, connections, network, rotations
from flightlake.operators.features import AirportZones
from flightlake.operators.knock_on import trace_knock_on_delays
from flightlake.sources.tables import read_flights, read_table, read_zones


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise departure delay by the number of other departures scheduled within 30 minutes."""
    return congestion.delay_by_congestion(read_flights(spark, data_dir))


def peak_airborne_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent flights for each UTC day."""
    zones = AirportZones(read_zones(spark, data_dir))
    return congestion.daily_airborne_peaks(read_flights(spark, data_dir), zones)


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return network.compute_airport_pagerank(read_flights(spark, data_dir))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in flight legs, between each pair of airports."""
    return network.find_shortest_paths(read_flights(spark, data_dir))


def same_day_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, find the earliest arrival at every airport from the busiest hub."""
    flights = read_flights(spark, data_dir)
    return network.find_earliest_arrivals(flights, network.find_busiest_origin(flights))


def delay_knock_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay to its likely originating flight and root cause."""
    return trace_knock_on_delays(read_flights(spark, data_dir))


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay back through each aircraft's legs in the operations log."""
    return rotations.trace_aircraft_delay_chains(
        read_table(spark, data_dir, "aircraft_legs")
    )


def turnaround_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay recovery from a late arrival to the next departure by scheduled ground time."""
    return rotations.compute_recovery_by_ground_time(
        read_table(spark, data_dir, "aircraft_legs")
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and those missed due to delays, cancellations and diversions."""
    return connections.count_lost_connections(read_flights(spark, data_dir))
