"""Column expressions for delay metrics, delay categories and flight status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from flightlake.functions.sql_text import identifier, string_literal

# Delay categories in ascending severity: labels, column names and inclusive upper bounds in
# minutes. The fifth category has no upper bound.
CATEGORY_LABELS = ("A tiempo", "Leve", "Moderado", "Fuerte", "Crítico")
CATEGORY_COLUMNS = ("a_tiempo", "leve", "moderado", "fuerte", "critico")
CATEGORY_LIMITS = (0, 15, 60, 180)

# Thresholds in minutes above which a flight counts as late and a delay counts as long.
LATE_MINUTES = 15
LONG_DELAY_MINUTES = 60


def total_delay(departure: str = "dep_delay", arrival: str = "arr_delay") -> Column:
    """Sum departure and arrival delays, treating nulls as 0. Uses bigint to avoid overflow."""
    return expr(
        f"coalesce({identifier(departure)}, 0L) + coalesce({identifier(arrival)}, 0L)"
    )


def delay_category(
    minutes: str,
    limits: Sequence[int] = CATEGORY_LIMITS,
    labels: Sequence[str] = CATEGORY_LABELS,
    null_label: str | None = None,
) -> Column:
    """Bucket ``minutes`` into ``labels``, using ``limits`` as inclusive upper bounds.

    Values above the highest limit get the last label.
    """
    if len(labels) != len(limits) + 1 or list(limits) != sorted(limits):
        raise ValueError(
            "limits must ascend, and there must be one more label than limits"
        )
    delay = identifier(minutes)
    when_clauses = " ".join(
        f"WHEN {delay} <= {limit} THEN {string_literal(label)}"
        for limit, label in zip(limits, labels[:-1], strict=True)
    )
    null_expr = "NULL" if null_label is None else string_literal(null_label)
    return expr(
        f"CASE WHEN {delay} IS NULL THEN {null_expr} {when_clauses} ELSE {string_literal(labels[-1])} END"
    )


def is_set(flag: str) -> Column:
    """Convert a numeric flag to a boolean, treating 0 and null as false."""
    return expr(f"coalesce({identifier(flag)} != 0, false)")


def flight_status(cancelled: str = "cancelled", diverted: str = "diverted") -> Column:
    """Return the status code: 1 if cancelled, otherwise 2 if diverted, otherwise 0."""
    return when(is_set(cancelled), 1).when(is_set(diverted), 2).otherwise(0)
