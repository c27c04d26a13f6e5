"""Full refresh of the star schema. Each load replaces the entire warehouse atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, when

from flightlake import schemas
from flightlake.functions.calendar import is_valid_date
from flightlake.jobs.checks import (
    IntegrityError,
    require_no_orphans,
    require_sound_keys,
)
from flightlake.jobs.landing import FLIGHTS, flights_and_rejects
from flightlake.operators.dimensions import (
    DIMENSIONS,
    FACT_KEYS,
    UNKNOWN_ID,
    build_dimensions,
    take_census,
)
from flightlake.operators.facts import build_facts
from flightlake.operators.selection import filter_invalid_dates
from flightlake.session import run_concurrently
from flightlake.sources.delimited import (
    is_accepted,
    parse_flight_lines,
    read_headers,
    read_lines,
    scan_csv,
)
from flightlake.sources.layouts import FileLayouts
from flightlake.sources.store import Commit, TableStore

log = logging.getLogger(__name__)

UNDATED_FLIGHTS = "undated_flights"
IMPOSSIBLE_DATE = "impossible_date"


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows written per table and of facts referencing an Unknown row per foreign key."""

    rows: dict[str, int]
    unknown_keys: dict[str, int]


def load_csv_files(
    flights_path: str,
    airlines_path: str,
    store: TableStore,
    allow_unknown: bool = True,
    by_header: bool = True,
) -> LoadReport:
    """Load flight and airline CSV files with headers into the star schema, parsing flights once.

    Columns are resolved by name from each file's header, and a missing column fails the load.
    If ``by_header`` is false, each line is assumed to have the 31 standard fields in standard
    order. Malformed lines and lines with an invalid date are quarantined. Primary and foreign keys
    are validated before anything is published. If ``allow_unknown`` is false, an unmatched key
    also fails the load.
    """
    spark = store.spark
    lines = read_lines(spark, flights_path)
    if by_header:
        layouts = FileLayouts(read_headers(spark, flights_path))
        if rejected := layouts.refused().first():
            raise ValueError(
                f"{rejected.file_name} lacks {', '.join(rejected.missing_columns)}"
            )
        parsed = layouts.parse(lines)
    else:
        parsed = parse_flight_lines(lines)
    has_invalid_date = is_accepted() & ~is_valid_date().eqNullSafe(True)
    verdict = when(has_invalid_date, IMPOSSIBLE_DATE).otherwise(col("verdict"))

    create_warehouse(store)
    with store.commit() as commit:
        flights = commit.route(
            *flights_and_rejects(parsed.withColumn("verdict", verdict))
        )[FLIGHTS]
        airlines = scan_csv(spark, airlines_path, schemas.AIRLINES, multi_line=True)
        lookup_tables = {"airlines": airlines}
        unknown_keys = _replace_star(
            commit, flights, airlines, lookup_tables, allow_unknown
        )
        star = read_star(commit)
        run_concurrently(
            spark, partial(require_sound_keys, star), partial(require_no_orphans, star)
        )
        _guard_against_empty_overwrite(commit, store)
    return LoadReport(commit.rows, unknown_keys)


def load_typed_flights(
    flights: DataFrame,
    airlines: DataFrame,
    store: TableStore,
    allow_unknown: bool = True,
) -> LoadReport:
    """Load flights that are already typed, quarantining those with an invalid date.

    The flights are scanned separately for dimension statistics, the quarantine table and the facts.
    """
    with store.commit() as commit:
        quarantine = {UNDATED_FLIGHTS: filter_invalid_dates(flights)}
        unknown_keys = _replace_star(
            commit, flights, airlines, quarantine, allow_unknown
        )
        _guard_against_empty_overwrite(commit, store)
    return LoadReport(commit.rows, unknown_keys)


def create_warehouse(store: TableStore) -> None:
    """Create any missing star schema tables as empty tables with their declared schemas."""
    if schemas.STAR_TABLES.keys() - set(store.tables()):
        with store.commit() as commit:
            for table, schema in schemas.STAR_TABLES.items():
                commit.create(table, schema)


def read_star(source: TableStore | Commit) -> dict[str, DataFrame]:
    """Read the dimension and fact tables, keyed by table name."""
    return {table: source.read(table) for table in schemas.STAR_TABLES}


def read_dimensions(source: TableStore | Commit) -> dict[str, DataFrame]:
    """Read the three dimension tables, keyed by table name."""
    return {dimension.table: source.read(dimension.table) for dimension in DIMENSIONS}


def _guard_against_empty_overwrite(commit: Commit, store: TableStore) -> None:
    if commit.rows["fact_flights"] or "fact_flights" not in store.tables():
        return
    if not store.read("fact_flights").isEmpty():
        raise IntegrityError(
            f"no flight could be loaded, so the earlier facts stay: {commit.rows}"
        )


def _replace_star(
    commit: Commit,
    flights: DataFrame,
    airlines: DataFrame,
    auxiliary_tables: Mapping[str, DataFrame],
    allow_unknown: bool,
) -> dict[str, int]:
    flight_stats, _ = run_concurrently(
        flights.sparkSession,
        partial(take_census, flights),
        partial(commit.replace_all, auxiliary_tables),
    )
    commit.replace_all(build_dimensions(flight_stats, airlines))
    unknown_counts = Observation()
    count_exprs = (
        expr(f"count_if({key} = {UNKNOWN_ID}) AS {key}") for key in FACT_KEYS
    )
    facts = build_facts(flights, read_dimensions(commit), flight_stats)
    commit.replace("fact_flights", facts.observe(unknown_counts, *count_exprs))
    commit.forget_batches()
    log.info("facts that point at an Unknown row: %s", unknown_counts.get)
    if not allow_unknown and any(unknown_counts.get.values()):
        raise IntegrityError(f"some facts have unmatched keys: {unknown_counts.get}")
    return unknown_counts.get
