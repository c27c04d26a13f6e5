"""Load the fact table in separately committed batches so that an interrupted load can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ntile

from flightlake import schemas
from flightlake.jobs.warehouse import UNDATED_FLIGHTS, read_dimensions
from flightlake.operators.dimensions import build_dimensions, take_census
from flightlake.operators.facts import build_facts
from flightlake.operators.keys import fingerprint
from flightlake.operators.selection import filter_valid_dates, filter_invalid_dates
from flightlake.session import run_concurrently
from flightlake.sources.store import TableStore

log = logging.getLogger(__name__)

LOAD_PLAN = "load_plan"


class LoadStopped(Exception):
    """Raised when a stop is requested. Committed batches are kept, and a rerun resumes the load."""


def load_in_batches(
    flights: DataFrame,
    airlines: DataFrame,
    store: TableStore,
    batches: int = 12,
    should_stop: Callable[[int], bool] | None = None,
) -> None:
    """Load an empty store, or resume an interrupted load, one date range at a time.

    Each batch's facts and metadata, including the row count, are committed atomically. The first
    run fixes the date ranges, and ids continue from the recorded counts, so interruptions do not
    affect the result. ``should_stop`` is called with the 1-based batch number after a batch is
    written but before it is committed; returning true aborts that batch. Resuming requires the
    same input data as the first run.
    """
    fingerprints = run_concurrently(
        store.spark, *(partial(fingerprint, df) for df in (flights, airlines))
    )
    init_batch_name = "dimensions of flights of {} and airlines of {}".format(
        *fingerprints
    )
    if init_batch_name not in store.batches():
        _initialize_load(flights, airlines, store, batches, init_batch_name)
    dimensions = read_dimensions(store)
    plan = store.read(LOAD_PLAN)
    committed = store.batches()
    date_ranges = plan.groupBy("batch").agg(F.min("flight_date"), F.max("flight_date"))
    rows_loaded = 0
    for batch_number, start, end in sorted(date_ranges.collect()):
        batch_name = f"facts {start} to {end}"
        if batch_name in committed:
            log.info("skipping %s, which is already loaded", batch_name)
            rows_loaded += committed[batch_name]["fact_flights"]
            continue
        with store.commit(batch=batch_name) as commit:
            batch_flights, batch_stats = _filter_date_range(
                flights, start, end
            ), _filter_date_range(plan, start, end)
            commit.append(
                "fact_flights",
                build_facts(batch_flights, dimensions, batch_stats, after=rows_loaded),
            )
            if should_stop and should_stop(batch_number):
                raise LoadStopped(f"stopped inside batch {batch_number} ({batch_name})")
        rows_loaded += commit.rows["fact_flights"]


def _initialize_load(
    flights: DataFrame,
    airlines: DataFrame,
    store: TableStore,
    batches: int,
    batch_name: str,
) -> None:
    if LOAD_PLAN in store.tables():
        raise ValueError(
            f"the load in {store.root} began with other flights or airlines"
        )
    if store.tables():
        raise ValueError(f"{store.root} holds tables that a batched load did not start")
    flight_stats = take_census(flights)
    batch_number = ntile(batches).over(Window.orderBy("flight_date")).alias("batch")
    plan = filter_valid_dates(flight_stats).select(
        *schemas.DATE_COLUMNS, "flight_date", "count", batch_number
    )
    tables = {
        **build_dimensions(flight_stats, airlines),
        UNDATED_FLIGHTS: filter_invalid_dates(flights),
    }
    with store.commit(batch=batch_name) as commit:
        commit.replace_all({**tables, LOAD_PLAN: plan})
        commit.create("fact_flights", schemas.FACT_FLIGHTS)


def _filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter rows to an inclusive date range.

    Compares the date part columns directly so predicate pushdown can skip files and row groups.
    """
    for bound, op in ((start, ">"), (end, "<")):
        df = df.filter(
            f"""year {op} {bound.year} OR year = {bound.year} AND (month {op} {bound.month}
                OR month = {bound.month} AND day_of_month {op}= {bound.day})"""
        )
    return df
