"""Queries that build a star schema from the flights, or operate on a copy of the stored one."""

from __future__ import annotations

from contextlib import suppress
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlake import schemas
from flightlake.jobs import maintenance
from flightlake.jobs.incremental import append_flights
from flightlake.jobs.resumable import LoadStopped, load_in_batches
from flightlake.jobs.warehouse import load_typed_flights
from flightlake.operators import dimensions
from flightlake.operators.dimensions import (
    AIRLINE,
    AIRPORT,
    DATE,
    FACT_KEYS,
    UNKNOWN_ID,
)
from flightlake.operators.facts import compute_monthly_control_totals
from flightlake.operators.integrity import (
    STAR_CONSTRAINTS,
    count_violations,
    find_orphans,
)
from flightlake.operators.selection import filter_invalid_dates
from flightlake.operators.summaries import count_by
from flightlake.sources.store import TableStore
from flightlake.sources.tables import (
    STORED_STAR_TABLES,
    read_flights,
    read_stored_star,
    read_table,
    get_table_paths,
)


def dim_airline_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the airline dimension from the raw lookup and return it without the unknown member."""
    members = dimensions.airline_members(read_table(spark, data_dir, "airlines"))
    store = TableStore.for_job(spark, "dim_airline_build", target)
    dim_airline = store.publish(
        AIRLINE.table, dimensions.build_dimension(AIRLINE, members)
    )
    return dim_airline.filter(col(AIRLINE.key) != UNKNOWN_ID)


def dim_date_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the date dimension, recording excluded invalid dates in a separate table."""
    flights = read_flights(spark, data_dir)
    tables = {
        DATE.table: dimensions.build_dimension(DATE, dimensions.date_members(flights)),
        "impossible_dates": count_by(
            filter_invalid_dates(flights), *schemas.DATE_COLUMNS
        ),
    }
    with TableStore.for_job(spark, "dim_date_build", target).commit() as commit:
        commit.replace_all(tables)
    return commit.read(DATE.table)


def dim_airport_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the airport dimension from origins and destinations.

    Return it without the unknown member.
    """
    members = dimensions.airport_members(read_flights(spark, data_dir))
    store = TableStore.for_job(spark, "dim_airport_build", target)
    dim_airport = store.publish(
        AIRPORT.table, dimensions.build_dimension(AIRPORT, members)
    )
    return dim_airport.filter(col(AIRPORT.key) != UNKNOWN_ID)


def fact_flights_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the typed flights into a new star schema and return its fact table."""
    store = TableStore.for_job(spark, "fact_flights_build", target)
    airlines = read_table(spark, data_dir, "airlines")
    load_typed_flights(read_flights(spark, data_dir), airlines, store)
    return store.read("fact_flights")


def resumable_fact_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = 3,
    stop_in_batch: int = 2,
) -> DataFrame:
    """Simulate a failure during a batched load, resume it, and return monthly control totals."""
    store = TableStore.for_job(spark, "resumable_fact_load", target)
    flights = read_flights(spark, data_dir)
    airlines = read_table(spark, data_dir, "airlines")
    with suppress(LoadStopped):
        load_in_batches(
            flights, airlines, store, batches, lambda batch: batch == stop_in_batch
        )
    load_in_batches(flights, airlines, store, batches)
    return compute_monthly_control_totals(
        store.read("fact_flights"), store.read(DATE.table)
    )


def incremental_warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the flights to the stored warehouse and return all facts, flagging the new rows."""
    store = _copy_stored_tables(spark, data_dir, target, *schemas.STAR_TABLES)
    new_ids = append_flights(read_flights(spark, data_dir), store).ids
    is_new = col("flight_id").between(new_ids.start, new_ids.stop - 1).alias("is_new")
    facts = store.read("fact_flights")
    return facts.select("flight_id", *FACT_KEYS, "dep_delay", "arr_delay", is_new)


def fact_enrichment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add total delay, category, week, quarter and recurring holiday to the stored facts."""
    store = _copy_stored_tables(spark, data_dir, target, "fact_flights", DATE.table)
    maintenance.enrich_warehouse(store)
    return store.read("fact_flights")


def airport_dimension_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest airport names into the stored dimension and report the action per row."""
    store = _copy_stored_tables(spark, data_dir, target, AIRPORT.table)
    return maintenance.refresh_airport_names(read_flights(spark, data_dir), store)


def airport_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's city name history with validity periods (SCD Type 2)."""
    return dimensions.build_airport_name_history(read_flights(spark, data_dir))


def dimension_key_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate dimension rows and return the fact table's remapped foreign keys."""
    store = _copy_stored_tables(spark, data_dir, target, *schemas.STAR_TABLES)
    facts = maintenance.deduplicate_dimensions(store)
    return facts.select("flight_id", *FACT_KEYS, "repointed")


def replayed_fact_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine batches replayed by a restarted load and return the remaining facts."""
    store = _copy_stored_tables(spark, data_dir, target, "fact_flights")
    maintenance.remove_replayed_facts(store)
    return store.read("fact_flights")


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each unique, not-null and length constraint in the stored warehouse."""
    tables = {
        stored_name: read_table(spark, data_dir, stored_name)
        for stored_name in STORED_STAR_TABLES.values()
    }
    constraints = {
        stored_name: STAR_CONSTRAINTS[name]
        for name, stored_name in STORED_STAR_TABLES.items()
    }
    return count_violations(tables, constraints)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values in the stored fact table that have no matching dimension row."""
    return find_orphans(read_stored_star(spark, data_dir))


def _copy_stored_tables(
    spark: SparkSession, data_dir: str, target: str | None, *tables: str
) -> TableStore:
    """Clone the given stored tables into the target store, skipping any already present."""
    store = TableStore.for_job(spark, "warehouse_copy", target)
    with store.commit() as commit:
        for table in set(tables) - set(store.tables()):
            paths = get_table_paths(spark, data_dir, STORED_STAR_TABLES[table])
            commit.clone(table, paths, schemas.STAR_TABLES[table])
    return store
