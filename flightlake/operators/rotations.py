"""Track aircraft rotations and delay propagation across the legs in the operations log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last,
    least,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from flightlake.functions.clock import minutes_between
from flightlake.functions.delays import LATE_MINUTES
from flightlake.operators.knock_on import UNTRACED, root_delay_cause

_BAND_MINUTES = 15
_LAST_BAND_MINUTES = 180


def select_flown_legs(legs: DataFrame, *columns: str) -> DataFrame:
    """Return operated legs, deduplicated by aircraft and scheduled departure time.

    Legs with a null in either key are dropped. Among duplicates, the lowest ``leg_id`` is kept.
    """
    return (
        legs.filter(
            "cancelled = 0 AND aircraft_id IS NOT NULL AND crs_dep_utc IS NOT NULL"
        )
        .groupBy("aircraft_id", "crs_dep_utc")
        .agg(F.min(struct("leg_id", *columns)).alias("leg"))
        .select("aircraft_id", "crs_dep_utc", "leg.*")
    )


def compute_recovery_by_ground_time(legs: DataFrame) -> DataFrame:
    """Measure delay propagation and recovery per airport, carrier and scheduled ground time band.

    A turnaround is two consecutive legs of an aircraft that connect at the same airport, where the
    inbound leg was not diverted.
    """
    inbound_columns = ("dest", "diverted", "crs_arr_utc", "arr_delay")
    turnarounds = (
        select_flown_legs(
            legs, "op_unique_carrier", "origin", "dep_delay", *inbound_columns
        )
        .withColumns(
            {name: lag(name).over(_rotation_window()) for name in inbound_columns}
        )
        .filter("dest = origin AND diverted = 0 AND crs_arr_utc <= crs_dep_utc")
        .dropna(subset=["arr_delay", "dep_delay"])
    )
    ground_time = least(
        minutes_between("crs_arr_utc", "crs_dep_utc"), lit(_LAST_BAND_MINUTES)
    )
    band = (ground_time - ground_time % _BAND_MINUTES).cast("int").alias("ground_band")
    is_late_arrival = f"arr_delay > {LATE_MINUTES}"
    mean_recovery = (
        f"avg(bigint(arr_delay) - dep_delay) FILTER (WHERE {is_late_arrival})"
    )
    return turnarounds.groupBy(
        col("origin").alias("airport"), "op_unique_carrier", band
    ).agg(
        expr("count(*) AS turns"),
        expr(f"count_if({is_late_arrival}) AS late_arrivals"),
        expr(
            f"count_if({is_late_arrival} AND dep_delay > {LATE_MINUTES}) AS passed_on"
        ),
        expr(f"{mean_recovery} AS mean_recovered_minutes"),
    )


def trace_aircraft_delay_chains(legs: DataFrame) -> DataFrame:
    """Trace each leg with a late-aircraft delay to the root leg and root cause of its chain.

    A leg is linked to the aircraft's previous leg if that leg arrived late at its origin.
    ``links`` counts the earlier legs in the chain. When it is 0, the root leg columns are null and
    ``root_cause`` is ``UNTRACED``.
    """
    leg_columns = ("op_unique_carrier", "origin", "dest", "late_aircraft_delay")
    flown_legs = select_flown_legs(
        legs.withColumn("cause", root_delay_cause()), *leg_columns, "arr_delay", "cause"
    )
    window = _rotation_window()
    has_aircraft_delay = col("late_aircraft_delay") > 0
    late_inbound_dest = lag(when(col("arr_delay") > 0, col("dest"))).over(window)
    is_linked = (has_aircraft_delay & (late_inbound_dest == col("origin"))).eqNullSafe(
        True
    )
    chain_start = when(~col("linked"), struct("place", "leg_id", "origin", "cause"))
    traced_legs = (
        flown_legs.withColumns(
            {"linked": is_linked, "place": row_number().over(window)}
        )
        .withColumn("root", when(col("linked"), last(chain_start, True).over(window)))
        .filter(has_aircraft_delay)
    )
    return traced_legs.selectExpr(
        "leg_id",
        "aircraft_id",
        "crs_dep_utc",
        *leg_columns,
        "coalesce(place - root.place, 0) AS links",
        "root.leg_id AS root_leg_id",
        "root.origin AS root_origin",
        f"coalesce(root.cause, '{UNTRACED}') AS root_cause",
    )


def _rotation_window() -> WindowSpec:
    """Return a window over each aircraft's legs, ordered by scheduled departure.

    Legs are deduplicated first, so the schedule bounds the partition size.
    """
    return Window.partitionBy("aircraft_id").orderBy("crs_dep_utc")
