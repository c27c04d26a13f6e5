"""Tests for star schema loads and maintenance: reruns, interruptions and auxiliary tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, spark_partition_id

from flightlake import schemas
from flightlake.jobs import maintenance, preparation
from flightlake.jobs.incremental import append_flights
from flightlake.jobs.resumable import LoadStopped, load_in_batches
from flightlake.jobs.warehouse import load_csv_files, load_typed_flights, read_star
from flightlake.operators.features import AirportZones
from flightlake.operators.keys import assign_sequential_ids
from flightlake.plans.reports.queries import carrier_delay_ranking
from flightlake.plans.warehouse import queries
from flightlake.session import session_settings
from flightlake.sources.store import TableStore
from flightlake.sources.tables import (
    STORED_STAR_TABLES,
    read_flights,
    read_table,
    read_zones,
    get_table_paths,
)
from tests.builders import make_csv_text, flight, make_flights_df, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plan_inspection import explain


def collect_warehouse_tables(store):
    return {table: collect_sorted_rows(df) for table, df in read_star(store).items()}


@pytest.fixture
def csv_files(tmp_path):
    flights = [
        flight(arr_delay=None),
        flight(origin_city_name="New Alder, AL", day_of_week=7, cancelled=None),
        flight(
            date(2019, 12, 25),
            op_unique_carrier="ZZ",
            dest_airport_id=None,
            cancelled=1,
        ),
        flight(month=13),
        flight(year=None),
    ]
    # The last line is deliberately malformed.
    (tmp_path / "flights.csv").write_text(make_csv_text(flights, '2019,3,"cut'))
    (tmp_path / "airlines.csv").write_text(
        'Code,Description\n K1 ,"Kite, Inc."\nK1,Other\nNA,\n'
    )
    return str(tmp_path / "flights.csv"), str(tmp_path / "airlines.csv")


@pytest.fixture
def stored(spark, store, awkward_dir):
    """Return a store seeded with the warehouse tables from the edge-case dataset."""
    with store.commit() as commit:
        for name, table in STORED_STAR_TABLES.items():
            commit.clone(
                name,
                get_table_paths(spark, awkward_dir, table),
                schemas.STAR_TABLES[name],
            )
    return store


def test_full_load_scans_flights_three_times(spark, store, awkward_dir):
    flights_df = read_flights(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = flights_df.mapInArrow(count_rows, flights_df.schema)
    load_typed_flights(
        instrumented_df, read_table(spark, awkward_dir, "airlines"), store
    )
    assert rows_read.value == 3 * flights_df.count()


def test_date_dimension_build_reports_invalid_dates(spark, store, tmp_path):
    rows = [
        flight(),
        flight(month=13),
        flight(month=13),
        flight(month=2, day_of_month=29),
    ]
    queries.dim_date_build(
        spark, write_tables(tmp_path / "data", flights=rows), store.root
    )
    assert collect_sorted_rows(store.read("impossible_dates")) == [
        (2019, 2, 29, 1),
        (2019, 13, 6, 2),
    ]


def test_resumed_load_matches_full_load(spark, store, awkward_dir, tmp_path):
    inputs = read_flights(spark, awkward_dir), read_table(
        spark, awkward_dir, "airlines"
    )
    with pytest.raises(LoadStopped):
        load_in_batches(*inputs, store, batches=3, should_stop=lambda batch: batch == 2)
    _, committed_counts = store.batches().values()
    assert committed_counts == {"fact_flights": store.read("fact_flights").count()}

    with pytest.raises(ValueError, match="began with other flights"):
        load_in_batches(inputs[0].union(inputs[0].limit(1)), inputs[1], store)
    attempted_batches = []
    load_in_batches(*inputs, store, batches=7, should_stop=attempted_batches.append)
    assert attempted_batches == [2, 3]

    full_load_store = TableStore(spark, tmp_path / "at_once")
    row_counts = load_typed_flights(*inputs, full_load_store).rows
    assert collect_warehouse_tables(store) == collect_warehouse_tables(full_load_store)
    assert (
        row_counts["fact_flights"] + row_counts["undated_flights"] == inputs[0].count()
    )
    with pytest.raises(ValueError, match="did not start"):
        load_in_batches(*inputs, full_load_store)


def test_task_retries_do_not_lose_or_duplicate_facts(
    spark, store, awkward_dir, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flights_df = read_flights(spark, awkward_dir)
    airlines_df = read_table(spark, awkward_dir, "airlines")
    flaky_df = flights_df.mapInArrow(fail_on_first_attempt, flights_df.schema)
    baseline_store = TableStore(spark, tmp_path / "undisturbed")
    report = load_typed_flights(flights_df, airlines_df, baseline_store)
    assert load_typed_flights(flaky_df, airlines_df, store) == report
    assert collect_warehouse_tables(store) == collect_warehouse_tables(baseline_store)


def test_appended_flights_are_enriched_and_included_in_reports(spark, store, csv_files):
    load_csv_files(*csv_files, store)
    maintenance.enrich_warehouse(store)
    new_flights = [flight(date(2020, 12, 25), op_unique_carrier="NEW", arr_delay=20)]
    append_flights(make_flights_df(spark, new_flights), store)
    assert collect_sorted_rows(store.read("fact_flights"))[-1][-5:] == (
        20,
        "Moderado",
        52,
        4,
        8,
    )
    assert collect_sorted_rows(carrier_delay_ranking(spark, store.root))[0] == (
        1,
        "NEW",
        1,
        20.0,
    )


def test_incremental_load_rerun_flags_same_facts_as_new(spark, store, awkward_dir):
    first_run = collect_sorted_rows(
        queries.incremental_warehouse_load(spark, awkward_dir, store.root)
    )
    assert {is_new for *_, is_new in first_run} == {False, True}
    assert (
        collect_sorted_rows(
            queries.incremental_warehouse_load(spark, awkward_dir, store.root)
        )
        == first_run
    )


def test_replayed_batches_are_quarantined_once(stored):
    facts_before = collect_sorted_rows(stored.read("fact_flights"))
    for _ in range(2):
        maintenance.remove_replayed_facts(stored)
    removed_facts = collect_sorted_rows(stored.read("replayed_facts"))
    assert [fact[0] for fact in removed_facts] == [
        *range(4093, 4107),
        *range(8195, 8202),
    ]
    assert_same_rows(
        collect_sorted_rows(stored.read("fact_flights")) + removed_facts, facts_before
    )


def test_airport_name_upsert_is_idempotent(spark, stored, awkward_dir):
    flights_df = read_flights(spark, awkward_dir)
    first_run_df = maintenance.refresh_airport_names(flights_df, stored)
    assert {"inserted", "updated"} <= {row.action for row in first_run_df.collect()}
    second_run_df = maintenance.refresh_airport_names(flights_df, stored)
    assert collect_sorted_rows(second_run_df) == collect_sorted_rows(
        first_run_df.withColumn("action", lit("unchanged"))
    )


def test_dimension_deduplication_is_idempotent_and_keeps_id_mapping(stored):
    measures = schemas.FACT_FLIGHTS.names[5:]
    facts_before = collect_sorted_rows(
        stored.read("fact_flights"), "flight_id", *measures
    )
    maintenance.deduplicate_dimensions(stored)
    first_run_tables = collect_warehouse_tables(stored)
    assert [row[0] for row in first_run_tables["dim_airline"]] == [1, 2, 4, 5]
    assert maintenance.deduplicate_dimensions(stored).filter("repointed").isEmpty()
    assert collect_warehouse_tables(stored) == first_run_tables
    assert (
        collect_sorted_rows(stored.read("fact_flights"), "flight_id", *measures)
        == facts_before
    )
    assert collect_sorted_rows(stored.read("removed_ids")) == [
        ("dim_airline", 3, 1),
        ("dim_airport", 2, 1),
        ("dim_date", 18, 17),
    ]


def test_id_assignment_splits_skewed_group_and_duplicate_rows_across_tasks(spark):
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 3 > 0, 7, id % 1000) AS day", "if(id % 3 = 1, id, NULL) AS value"
    )
    group_sizes_df = df.groupBy("day").count()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = assign_sequential_ids(
            df, "key", group_sizes_df, after=100, cell_rows=500
        )
        actual = collect_sorted_rows(
            numbered_df.withColumn("task", spark_partition_id())
        )
    days = sorted(row.day for row in df.collect())
    assert [row[:2] for row in actual] == list(enumerate(days, start=101))
    assert_same_rows([row[1:3] for row in actual], df.collect())
    assert max(Counter(row[3] for row in actual).values()) < 8_000
    rerun_df = assign_sequential_ids(
        df.repartition(3), "key", group_sizes_df, after=100, cell_rows=500
    )
    assert collect_sorted_rows(rerun_df) == [row[:3] for row in actual]


def test_id_assignment_shuffles_once_without_materializing_input(spark):
    df = spark.range(1000).selectExpr("id % 2 AS day", "id")
    plan = explain(
        assign_sequential_ids(df, "key", df.groupBy("day").count(), cell_rows=100)
    )
    assert plan.count("Range (") == 1 and len(re.findall(r"\bExchange", plan)) == 1


def test_cleaning_accounts_for_every_row_and_is_idempotent(spark, store):
    rows = [flight(dep_time=1275, arr_time=None), flight(crs_dep_time=0, arr_time=2401)]
    row_counts = preparation.write_clean_flights(make_flights_df(spark, rows), store)
    assert row_counts == {"clean_flights": 1, "removed_flights": 1}
    assert collect_sorted_rows(store.read("removed_flights")) == [
        (*rows[1].values(), "crs_dep_time,arr_time")
    ]
    clean_df = store.read("clean_flights")
    preparation.write_clean_flights(clean_df, store)
    assert collect_sorted_rows(store.read("clean_flights")) == collect_sorted_rows(
        clean_df
    )


def test_analysis_table_is_written_with_extra_features_and_cleaning_report(
    spark, store, awkward_dir
):
    rows = [flight(date(2019, 7, 4), arr_time=None)] * 2 + [flight(cancelled=1)]
    zones = AirportZones(read_zones(spark, awkward_dir))
    preparation.write_analysis_table(make_flights_df(spark, rows), zones, store)
    expected_features = (
        "America/New_York",
        "America/Chicago",
        960,
        "Independence Day",
        date(2019, 7, 1),
    )
    assert [row[-5:] for row in collect_sorted_rows(store.read("analysis"))] == [
        expected_features
    ]
    assert collect_sorted_rows(
        store.read("cleaning_report").filter("column_name = 'arr_time'")
    ) == [
        ("after", "arr_time", 1, 0),
        ("before", "arr_time", 3, 2),
    ]
