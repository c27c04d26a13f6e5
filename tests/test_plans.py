"""Tests for the physical plan properties that keep queries efficient on large tables."""

from __future__ import annotations

import re

import pytest

from flightlake.plans.registry import load_reference_sql, discover_queries
from flightlake.session import session_settings
from tests.comparison import assert_matches_sql
from tests.plan_inspection import NO_BROADCASTS, explain

QUERIES = discover_queries()

SINGLE_SCAN_REPORTS = [
    "airport_scorecard",
    "carrier_category_chi_square",
    "carrier_delay_boxes",
    "delay_density",
    "delay_factor_variance",
    "delay_histogram",
    "departure_congestion",
    "exploration_report",
    "federal_holiday_traffic",
    "holiday_window_effect",
    "lookup_gaps",
    "numeric_summary",
    "peak_airborne_flights",
    "quality_summary",
    "traffic_year_over_year",
    "worst_routes_per_carrier",
]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = explain(QUERIES["carrier_delay_ranking"](spark, small_dir), "formatted")
    assert "EqualTo(cancelled,0)" in plan
    assert (
        "struct<op_unique_carrier:string,dep_delay:int,arr_delay:int,cancelled:int>"
        in plan
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_REPORTS)
def test_reports_scan_once_and_aggregate_before_shuffle(spark, small_dir, name):
    plan = explain(QUERIES[name](spark, small_dir))
    assert plan.count("flights.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan)
    first_stage = plan[: plan.index("flights.parquet")].rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage


@pytest.mark.parametrize("name", ["flight_local_times", "flight_utc_times"])
def test_per_flight_features_do_not_shuffle(spark, small_dir, name):
    assert not re.search(r"\bExchange", explain(QUERIES[name](spark, small_dir)))


@pytest.mark.parametrize("name", ["flight_utc_times", "carrier_delay_outliers"])
def test_lookup_too_large_to_broadcast_uses_shuffle_join(spark, small_dir, name):
    with session_settings(spark, NO_BROADCASTS):
        result_df = QUERIES[name](spark, small_dir)
        assert "Broadcast" not in explain(result_df)
        assert_matches_sql(result_df, load_reference_sql()[name], small_dir)


@pytest.mark.parametrize(
    "name", ["correlation_matrix", "schedule_overrun", "flight_utc_times"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explain(QUERIES[name](spark, small_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize("name", ["traffic_year_over_year", "delay_density"])
def test_rows_are_hash_partitioned_before_explode(spark, small_dir, name):
    explode_input_plan = explain(QUERIES[name](spark, small_dir)).partition("Generate")[
        2
    ]
    assert explode_input_plan.partition("Exchange ")[2].startswith("hashpartitioning")
