"""Warehouse maintenance jobs. Readers see the previous table versions until a job commits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake import schemas
from flightlake.jobs.checks import require_no_orphans
from flightlake.jobs.warehouse import read_dimensions
from flightlake.operators.dimensions import (
    AIRPORT,
    DIMENSIONS,
    HOLIDAY,
    map_duplicate_ids,
    merge_airport_names,
)
from flightlake.operators.facts import enrich_facts, remap_foreign_keys
from flightlake.operators.replays import find_replayed_ids
from flightlake.session import run_concurrently
from flightlake.sources.lookups import RECURRING_HOLIDAYS, build_holiday_dimension
from flightlake.sources.scratch import materialize
from flightlake.sources.store import TableStore

ID_MAP = "removed_ids"
REPLAYED_FACTS = "replayed_facts"


def enrich_warehouse(
    store: TableStore, holidays: Sequence[tuple[int, int, str]] = RECURRING_HOLIDAYS
) -> dict[str, int]:
    """Seed the holiday dimension and populate the fact table's five derived columns in one pass."""
    with store.commit() as commit:
        commit.replace(
            HOLIDAY.table, build_holiday_dimension(store.spark, holidays).coalesce(1)
        )
        commit.add_columns("fact_flights", schemas.FACT_DERIVED)
        inputs = map(commit.read, ("fact_flights", "dim_date", HOLIDAY.table))
        commit.replace("fact_flights", enrich_facts(*inputs))
        updated_tables = {
            table: commit.read(table) for table in ("fact_flights", HOLIDAY.table)
        }
        require_no_orphans(updated_tables, {"holiday_id": HOLIDAY})
    return commit.rows


def refresh_airport_names(flights: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the flights' latest airport names; return the dimension with each row's ``action``."""
    merged = materialize(merge_airport_names(store.read(AIRPORT.table), flights))
    store.publish(AIRPORT.table, merged.drop("action"))
    return merged


def deduplicate_dimensions(store: TableStore) -> DataFrame:
    """Deduplicate dimensions by natural key and remap the fact table's foreign keys.

    Appends the mapping from removed to retained ids to the store. Returns the facts with a
    ``repointed`` flag marking the updated rows.
    """
    existing = read_dimensions(store)
    id_maps = [
        map_duplicate_ids(dimension, existing[dimension.table])
        for dimension in DIMENSIONS
    ]
    with store.commit() as commit:
        id_map = commit.append(ID_MAP, reduce(DataFrame.unionByName, id_maps))
        facts = remap_foreign_keys(commit.read("fact_flights"), id_map)
        deduped_dimensions = {
            dimension.table: existing[dimension.table].join(
                id_map,
                expr(
                    f"table_name = '{dimension.table}' AND removed_id = {dimension.key}"
                ),
                "left_anti",
            )
            for dimension in DIMENSIONS
        }
        commit.replace_all(
            {**deduped_dimensions, "fact_flights": facts.drop("repointed")}
        )
    return facts


def remove_replayed_facts(store: TableStore, length: int = 5) -> dict[str, int]:
    """Quarantine sequences of ``length`` or more fact rows that duplicate an earlier sequence."""
    facts = store.read("fact_flights")
    replayed = materialize(find_replayed_ids(facts, length=length))
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            partial(
                commit.replace,
                "fact_flights",
                facts.join(replayed, "flight_id", "left_anti"),
            ),
            partial(
                commit.append,
                REPLAYED_FACTS,
                facts.join(replayed, "flight_id", "left_semi"),
            ),
        )
    return commit.rows
