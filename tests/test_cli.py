"""End-to-end CLI tests, from CSV ingestion to reports."""

from __future__ import annotations

from datetime import date

import pytest

from flightlake.cli import main
from flightlake.plans.registry import load_reference_sql
from tests.builders import make_csv_text, flight, write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows


def test_csv_to_reports_end_to_end(spark, tmp_path, capsys):
    flights_csv = tmp_path / "f.csv"
    airlines_csv = tmp_path / "a.csv"
    store_dir = tmp_path / "store"
    flights_csv.write_text(
        make_csv_text([flight(origin="ATL", dest="ORD", dep_delay=20)])
    )
    airlines_csv.write_text("Code,Description\nK1,Kite\n")
    extract_dir = write_tables(
        tmp_path / "extract", flights=[flight(date(2020, 12, 25))]
    )

    def run_cli(*args):
        main([str(arg) for arg in args])

    def run_and_read(*args):
        output_dir = tmp_path / f"result_{len(list(tmp_path.iterdir()))}"
        run_cli(*args, "--output", output_dir)
        return spark.read.parquet(str(output_dir))

    run_cli("load", flights_csv, airlines_csv, store_dir)
    run_cli("append", extract_dir, store_dir)
    run_cli("enrich", store_dir)
    assert "1 facts added" in capsys.readouterr().out

    facts_df = run_and_read(
        "sql", store_dir, "SELECT delay_category, holiday_id FROM fact_flights"
    )
    assert collect_sorted_rows(facts_df) == [("A tiempo", 8), ("Moderado", None)]
    assert run_and_read("query", "raw_profile", store_dir).count() == 31
    assert (
        run_and_read("query", "flight_utc_times", store_dir).first().elapsed_minutes
        == 180
    )
    assert (
        run_and_read("query", "dashboard_rollup", store_dir)
        .filter("depth = 0")
        .first()
        .facts
        == 2
    )

    run_cli(
        "to-catalog", store_dir, "fact_flights", "from_cli.facts", tmp_path / "catalog"
    )
    assert spark.table("from_cli.facts").count() == 2
    run_cli("land-csv", flights_csv, tmp_path / "landed")
    assert collect_sorted_rows(
        run_and_read("query", "delay_by_year", tmp_path / "landed")
    ) == [(2019, 1, 20.0)]

    run_cli("folders", store_dir)
    assert "(unused)" in capsys.readouterr().out


def test_rerun_with_same_target_overwrites_export(
    spark, tmp_path, awkward_dir, small_dir
):
    for data_dir in (small_dir, awkward_dir):
        main(["query", "dashboard_extract", data_dir, "--target", str(tmp_path)])
    export_df = spark.read.parquet(f"{tmp_path}/extract.parquet")
    assert_matches_sql(
        export_df, load_reference_sql()["dashboard_extract"], awkward_dir
    )


def test_rerun_with_same_target_merges_into_existing_dimension(
    store, awkward_dir, capsys
):
    for expect_inserts in (True, False):
        main(["query", "airport_dimension_merge", awkward_dir, "--target", store.root])
        assert ("inserted" in capsys.readouterr().out) == expect_inserts


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "carrier_delay_ranking          Rank the airlines" in capsys.readouterr().out


def test_invalid_arguments_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(SystemExit, match="no query is named"):
        main(["query", "nonsense", str(tmp_path)])
    with pytest.raises(SystemExit, match="takes no target"):
        main(["query", "delay_by_year", str(tmp_path), "--target", str(tmp_path)])
    with pytest.raises(FileNotFoundError, match="no table flights"):
        main(["query", "delay_by_year", str(tmp_path)])
