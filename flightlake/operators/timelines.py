"""Split long timelines into blocks to avoid partition skew in windows over busy airports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlake.functions.clock import MINUTES_PER_DAY

_BLOCK_MINUTES = 7 * MINUTES_PER_DAY


def assign_time_blocks(
    events: DataFrame, look_back: int, look_ahead: int = 0
) -> DataFrame:
    """Assign events to week-long blocks by their ``minute``, with overlap at the boundaries.

    An event is also replicated into each ``block`` whose window frames can include it, given
    ``look_back`` and ``look_ahead`` in minutes. Partition the window by ``block``, then filter on
    ``at_home`` to drop the replicas.
    """
    first_block = f"floor((minute - {look_ahead}) / {_BLOCK_MINUTES})"
    last_block = f"floor((minute + {look_back}) / {_BLOCK_MINUTES})"
    replicated = events.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    return replicated.selectExpr(
        "*", f"block = floor(minute / {_BLOCK_MINUTES}) AS at_home"
    )
