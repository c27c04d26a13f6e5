"""Streams give the batch answer whatever the order of arrival, and across stops and replays."""

from __future__ import annotations

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flightlake.plans.registry import load_reference_sql
from flightlake.plans.streams import queries
from flightlake.sources.files import SharedPath
from flightlake.sources.tables import stream_table
from flightlake.streaming import episodes
from flightlake.streaming.episodes import read_episodes
from tests.awkward_data import build_edge_case_tables
from tests.builders import flight, write_rows, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows

REFERENCE_SQL = load_reference_sql()

STREAMED_TABLES = {
    queries.stream_csv_ingest: "flight_lines",
    queries.stream_distinct_staging: "flights",
    queries.stream_daily_volume: "flights",
    queries.stream_carrier_scoreboard: "stored_facts",
    queries.stream_disruption_episodes: "flights",
}


def write_input_batch(data_dir, table, number, rows):
    path = Path(data_dir, f"{table}.parquet", f"{number}.parquet")
    write_rows(path, table, rows)
    backdate_file(path, years=number)


def backdate_file(path, years):
    """Make a file look like a backfill that was copied with its times kept."""
    os.utime(path, (0, time.time() - years * 365 * 86_400))


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_a_restarted_stream_takes_in_late_files(spark, tmp_path, query):
    tables = build_edge_case_tables()
    streamed = STREAMED_TABLES[query]
    rows = tables.pop(streamed)
    data_dir = write_tables(tmp_path / "data", **tables)
    folder = str(tmp_path / "stream")
    for number in range(2):
        write_input_batch(data_dir, streamed, number, rows[number::2])
        assert_matches_sql(
            query(spark, data_dir, folder), REFERENCE_SQL[query.__name__], data_dir
        )
    assert_matches_sql(
        query(spark, data_dir, folder), REFERENCE_SQL[query.__name__], data_dir
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize(
    "query", [queries.stream_daily_volume, queries.stream_disruption_episodes]
)
def test_a_batch_cut_short_by_a_crash_counts_once(
    spark, tmp_path, monkeypatch, query, committed
):
    data_dir = str(tmp_path / "data")
    folder = str(tmp_path / "stream")
    create_text = SharedPath.create_text

    def crash(path, text):
        if committed:
            create_text(path, text)
        raise OSError("made-up crash")

    write_input_batch(data_dir, "flights", 0, [flight(cancelled=1)])
    query(spark, data_dir, folder)
    write_input_batch(data_dir, "flights", 1, [flight(dep_delay=90)] * 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "create_text", crash)
        query(spark, data_dir, folder)
    write_input_batch(data_dir, "flights", 2, [flight(dep_delay=70)] * 4)
    assert_matches_sql(
        query(spark, data_dir, folder), REFERENCE_SQL[query.__name__], data_dir
    )


def test_a_late_row_joins_two_episodes_in_a_running_stream(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    folder = str(tmp_path / "stream")
    clocks = (600, 1200, 1501)
    write_input_batch(
        data_dir,
        "flights",
        0,
        [flight(cancelled=1, crs_dep_time=clock) for clock in clocks],
    )
    flights = stream_table(spark, data_dir, "flights", files_per_batch=1)
    stream = episodes.start_disruption_episodes(
        flights, folder, every="100 milliseconds"
    )
    try:
        stream.processAllAvailable()
        assert [
            row[3] for row in collect_sorted_rows(read_episodes(spark, folder))
        ] == [1, 1, 1]
        # The file is written elsewhere first, so that the stream never sees half of it.
        write_rows(
            tmp_path / "late", "flights", [flight(dep_delay=61, crs_dep_time=900)]
        )
        (tmp_path / "late").rename(Path(data_dir, "flights.parquet", "1.parquet"))
        stream.processAllAvailable()
        assert [
            row[3:] for row in collect_sorted_rows(read_episodes(spark, folder))
        ] == [(3, 2), (1, 1)]
    finally:
        stream.stop()


def test_a_late_row_rewrites_only_its_month_and_joins_across_months(
    spark, store, tmp_path
):
    times = [
        (date(2019, 1, 5), 800),
        (date(2019, 2, 28), 2100),
        (date(2019, 3, 1), 230),
    ]
    data_dir = str(tmp_path / "data")
    write_input_batch(
        data_dir,
        "flights",
        0,
        [flight(on, crs_dep_time=at, cancelled=1) for on, at in times],
    )
    assert queries.stream_disruption_episodes(spark, data_dir, store.root).count() == 3
    before = set(store.folders("result"))

    write_input_batch(
        data_dir,
        "flights",
        1,
        [flight(date(2019, 2, 28), crs_dep_time=2330, dep_delay=61)],
    )
    found = collect_sorted_rows(
        queries.stream_disruption_episodes(spark, data_dir, store.root)
    )
    assert [row[3:] for row in found] == [(1, 1), (3, 2)]
    assert [folder[-6:] for folder in set(store.folders("result")) - before] == [
        "201902"
    ]


def test_replayed_input_adds_nothing_to_staging(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    folder = str(tmp_path / "stream")
    rows = [flight(year=year, dep_time=None) for year in (None, *range(1950, 2020))]
    rows.append(flight(month=None))
    for number in range(2):
        write_input_batch(data_dir, "flights", number, rows)
        assert queries.stream_distinct_staging(spark, data_dir, folder).count() == len(
            rows
        )
