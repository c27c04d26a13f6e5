"""Incrementally load flight extracts into an existing warehouse."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from flightlake import schemas
from flightlake.functions.calendar import is_valid_date
from flightlake.jobs.landing import FLIGHTS
from flightlake.jobs.warehouse import UNDATED_FLIGHTS
from flightlake.operators.dimensions import (
    AIRLINE,
    AIRPORT,
    DATE,
    DIMENSIONS,
    HOLIDAY,
    Dimension,
    airport_members,
    date_members,
    build_new_dimension_rows,
    get_min_id_per_key,
    take_census,
    unknown_member,
)
from flightlake.operators.facts import build_facts, enrich_facts
from flightlake.operators.keys import fingerprint, greatest_id
from flightlake.operators.selection import filter_invalid_dates
from flightlake.session import run_concurrently
from flightlake.sources.store import Commit, TableStore

log = logging.getLogger(__name__)


class AppendResult(NamedTuple):
    """The flight id range of an extract's fact rows, and whether this call inserted them."""

    ids: range
    added: bool


def append_flights(flights: DataFrame, store: TableStore) -> AppendResult:
    """Append one fact row per flight with a valid date.

    Existing surrogate keys never change: new carriers, airports and dates get the next available
    ids. If the warehouse is enriched, the new facts are enriched too. If the store has a flights
    table, the flights are also appended to it. The load is idempotent because each extract is
    identified by its content fingerprint.
    """
    spark = store.spark
    existing_facts = store.read("fact_flights")
    extract_fingerprint, max_id = run_concurrently(
        spark,
        partial(fingerprint, flights.to(schemas.FLIGHTS)),
        partial(greatest_id, existing_facts, "flight_id"),
    )
    batch_name = f"extract of {extract_fingerprint}"
    if batch_name in store.batches():
        log.info("%s is already loaded", batch_name)
        return AppendResult(_ids_of(store, batch_name), added=False)

    valid_flights = flights.filter(is_valid_date())
    flight_stats = take_census(valid_flights)
    carriers = valid_flights.selectExpr("op_unique_carrier AS code").dropna().distinct()
    flights_by_table = {UNDATED_FLIGHTS: filter_invalid_dates(flights)}
    if FLIGHTS in store.tables():
        flights_by_table[FLIGHTS] = valid_flights
    with store.commit(batch=batch_name, first_id=max_id + 1) as commit:
        run_concurrently(
            spark,
            partial(_append_new_members, commit, AIRLINE, carriers),
            partial(
                _append_new_members, commit, AIRPORT, airport_members(flight_stats)
            ),
            partial(_append_new_members, commit, DATE, date_members(flight_stats)),
            *(
                partial(commit.append, *table_and_df)
                for table_and_df in flights_by_table.items()
            ),
        )
        lookups = {
            d.table: get_min_id_per_key(d, commit.read(d.table)) for d in DIMENSIONS
        }
        facts = build_facts(valid_flights, lookups, flight_stats, after=max_id)
        if HOLIDAY.key in existing_facts.columns:
            facts = enrich_facts(
                facts, commit.read(DATE.table), commit.read(HOLIDAY.table)
            )
        commit.append("fact_flights", facts)
    return AppendResult(_ids_of(store, batch_name), added=True)


def _ids_of(store: TableStore, batch_name: str) -> range:
    metadata = store.batches()[batch_name]
    return range(metadata["first_id"], metadata["first_id"] + metadata["fact_flights"])


def _append_new_members(
    commit: Commit, dimension: Dimension, members: DataFrame
) -> None:
    existing = commit.read(dimension.table)
    new_rows = build_new_dimension_rows(dimension, members, existing)
    if dimension.has_unknown:
        unknown_row = unknown_member(existing.sparkSession, dimension)
        new_rows = new_rows.unionByName(
            unknown_row.join(existing, dimension.key, "left_anti")
        )
    commit.append(dimension.table, new_rows)
