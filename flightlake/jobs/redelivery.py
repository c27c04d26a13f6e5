"""Maintain a flights table in which each delivery of a file supersedes its earlier deliveries.

Delivered rows and their ledger entries are appended in the same commit. The current table consists
of the rows matching each file's latest ledger entry. Each file is therefore replaced atomically
without rewriting other files' rows, and applying deliveries is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from flightlake import schemas
from flightlake.jobs.landing import REJECTED_LINES
from flightlake.sources.delimited import (
    is_accepted,
    parse_flight_lines,
    reject_columns,
    with_reject_reason,
)
from flightlake.sources.store import TableStore

DELIVERED_FLIGHTS = "delivered_flights"
DELIVERIES = "deliveries"

DELIVERY_KEY = ["file_name", "delivered_at"]


def apply_deliveries(lines: DataFrame, store: TableStore) -> dict[str, int]:
    """Merge complete deliveries into the table, skipping those already processed."""
    if DELIVERIES in store.tables():
        lines = lines.join(store.read(DELIVERIES), DELIVERY_KEY, "left_anti").to(
            lines.schema
        )
    parsed = with_reject_reason(parse_flight_lines(lines))
    destination = when(is_accepted(), DELIVERED_FLIGHTS).otherwise(REJECTED_LINES)
    columns_by_table = {
        DELIVERED_FLIGHTS: [*DELIVERY_KEY, *schemas.FLIGHTS.names],
        REJECTED_LINES: reject_columns(parsed),
    }
    with store.commit() as commit:
        accepted = commit.route(parsed, destination, columns_by_table, append=True)[
            DELIVERED_FLIGHTS
        ]
        # A delivery with no accepted lines still supersedes earlier ones, so record it too.
        flight_counts = lines.selectExpr(*DELIVERY_KEY, "0 AS flights").unionByName(
            accepted.selectExpr(*DELIVERY_KEY, "1 AS flights")
        )
        ledger = flight_counts.groupBy(*DELIVERY_KEY).agg(
            expr("sum(flights) AS flights")
        )
        commit.append(DELIVERIES, ledger)
    return commit.rows


def read_current_flights(store: TableStore) -> DataFrame:
    """Return the accepted rows from each file's latest delivery."""
    ledger = store.read(DELIVERIES)
    latest = ledger.groupBy("file_name").agg(expr("max(delivered_at) AS delivered_at"))
    return store.read(DELIVERED_FLIGHTS).join(latest, DELIVERY_KEY, "left_semi")


def drop_replaced_rows(store: TableStore) -> None:
    """Rewrite the table without superseded deliveries, so readers no longer have to scan them."""
    store.publish(DELIVERED_FLIGHTS, read_current_flights(store))


def file_summary(store: TableStore) -> DataFrame:
    """Summarise each file's latest delivery, delivery count, and current and superseded flights."""
    current_stats = (
        read_current_flights(store)
        .groupBy("file_name")
        .agg(expr("count(*) AS flights"), expr("sum(arr_delay) AS arr_delay_sum"))
    )
    delivery_stats = (
        store.read(DELIVERIES)
        .groupBy("file_name")
        .agg(
            expr("max(delivered_at) AS delivered_at"),
            expr("count(*) AS deliveries"),
            expr("sum(flights) - max_by(flights, delivered_at) AS replaced_flights"),
        )
    )
    return delivery_stats.join(current_stats, "file_name", "left").selectExpr(
        *DELIVERY_KEY,
        "deliveries",
        "coalesce(flights, 0) AS flights",
        "coalesce(arr_delay_sum, 0) AS arr_delay_sum",
        "replaced_flights",
    )
