"""Tests that samples and reports from materialized tables match those from the source flights."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from flightlake.plans.durations import queries as durations
from flightlake.plans.ingest.queries import staging_append
from flightlake.plans.preparation import queries
from flightlake.plans.reports.queries import exploration_report
from flightlake.sources.tables import read_zones
from tests.builders import make_csv_text, flight, write_tables, zip_bytes
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plan_inspection import explain

ZONES = [
    ("AAA", "America/New_York"),
    ("BBB", "America/Chicago"),
    ("BAD", "Mars/Olympus"),
]


@pytest.fixture(scope="module")
def analysis_dir(spark, awkward_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("analysis"))
    queries.analysis_table(spark, awkward_dir, target_dir)
    return target_dir


@pytest.mark.parametrize(
    "query",
    [
        exploration_report,
        durations.duration_report,
        durations.top_origin_duration_boxes,
    ],
)
def test_reports_read_materialized_analysis_table(
    spark, awkward_dir, analysis_dir, query
):
    report_df = query(spark, analysis_dir)
    assert "flights.parquet" not in explain(report_df)
    assert_same_rows(report_df.collect(), query(spark, awkward_dir).collect())


def test_every_stage_is_materialized_and_staging_is_idempotent(spark, store, tmp_path):
    rows = [flight(dep_delay=10)] * 2 + [
        flight(dest="BAD", arr_delay=30),
        flight(month=13),
    ]
    rows += [flight(cancelled=1), flight(year=2010)]
    rows += [flight(date(2020, 1, day)) for day in range(1, 10)]
    archives = [
        (n, "a.zip", zip_bytes({"flights.csv": make_csv_text(rows[n::2])}))
        for n in range(2)
    ]
    data_dir = write_tables(
        tmp_path / "data", flight_archives=archives, airport_zones=ZONES
    )

    staging_append(spark, data_dir, store.root)
    summary_df = queries.staged_exploration(
        spark, data_dir, store.root, range(2018, 2021), size=4
    )
    assert collect_sorted_rows(summary_df) == [
        (2018, 0, 0, 0, 0, 0, None, None),
        (2019, 5, 4, 4, 2, 1, 20.0, 180.0),
        (2020, 9, 9, 4, 4, 0, 0.0, 180.0),
    ]
    assert store.read("staged_flights").count() == len(rows)
    resampled_df = queries.yearly_sample(spark, store.root, size=4)
    assert collect_sorted_rows(resampled_df) == collect_sorted_rows(
        store.read("sample")
    )
    reports = collect_sorted_rows(store.read("reports"))
    assert (
        len({report for report, *_ in reports}) == 8
        and ("year", "2019", 2, 20.0) in reports
    )


def test_time_zone_is_inferred_from_round_trips_and_added_to_lookup(spark, tmp_path):
    # Each leg takes five hours. In winter only Los Angeles is three hours behind New York.
    winter_date = date(2019, 1, 9)
    rows = [
        flight(winter_date, dest="NEW", crs_dep_time=800, crs_arr_time=1000),
        flight(
            winter_date, origin="NEW", dest="AAA", crs_dep_time=2200, crs_arr_time=610
        ),
        flight(dest="SINK"),
        flight(origin="BAD", dest="SINK"),
    ]
    zones = [*ZONES, ("LLL", "America/Los_Angeles"), ("PPP", "America/Phoenix")]
    data_dir = write_tables(tmp_path, flights=rows, airport_zones=zones)
    target_dir = tmp_path / "out"
    inferred_df = queries.airport_zone_inference(spark, data_dir, str(target_dir))
    assert collect_sorted_rows(inferred_df) == [
        ("NEW", 2, 10.0, "America/Los_Angeles"),
        ("SINK", 0, None, None),
    ]
    expected_zones = [(*row, False) for row in zones] + [
        ("NEW", "America/Los_Angeles", True)
    ]
    assert_same_rows(
        spark.read.parquet(f"{target_dir}/airport_zones.parquet").collect(),
        expected_zones,
    )


def test_builtin_zone_fallback_logs_unmatched_flight_count(spark, tmp_path, caplog):
    rows = [flight(origin="ATL", dest="ORD"), flight(), flight()]
    data_dir = write_tables(tmp_path, flights=rows)
    with caplog.at_level(logging.WARNING):
        read_zones(spark, data_dir)
    assert "2 of 3 flights lack a zone" in caplog.text
