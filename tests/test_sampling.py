"""Tests that samples have exact sizes, are unbiased and don't depend on input partitioning."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from flightlake.operators import sampling
from flightlake.operators.sampling import estimate_means, stratified_sample
from flightlake.operators.selection import filter_operated, get_operated_delays
from flightlake.plans.preparation.queries import carrier_year_sample, yearly_sample
from flightlake.plans.statistics.queries import sampled_delay_means
from flightlake.schemas import ANALYSIS_COLUMNS
from flightlake.session import session_settings
from flightlake.sources.tables import read_flights
from tests.builders import flight, write_tables
from tests.comparison import collect_sorted_rows
from tests.plan_inspection import NO_BROADCASTS, explain


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def eligible(spark, data_dir):
    return (
        filter_operated(read_flights(spark, data_dir))
        .select(*ANALYSIS_COLUMNS)
        .collect()
    )


@pytest.fixture
def task_sizes(monkeypatch):
    """Record the candidate row count of each sampling task, targeting 100 rows per task."""
    materialize, sizes = sampling.materialize, []

    def count_and_materialize(df):
        sizes.extend(Counter(df.select(spark_partition_id()).collect()).values())
        return materialize(df)

    monkeypatch.setattr(sampling, "materialize", count_and_materialize)
    monkeypatch.setattr(sampling, "_ROWS_PER_TASK", 100, raising=False)
    return sizes


def test_yearly_sample_returns_requested_size_per_year(spark, data_dir, eligible):
    years = [2010, 2019, 2020]
    sample = yearly_sample(spark, data_dir, years, size=300).collect()
    year_counts = Counter(row.year for row in eligible)
    assert Counter(row.year for row in sample) == {
        y: min(year_counts[y], 300) for y in years
    }
    assert Counter(sample) <= Counter(eligible)


def test_yearly_sample_splits_large_year_into_small_tasks(spark, tmp_path, task_sizes):
    flights = [flight(year=2019, arr_delay=minutes) for minutes in range(4000)]
    sample_df = yearly_sample(spark, write_tables(tmp_path, flights=flights), size=3999)
    assert sample_df.distinct().count() == 3999
    assert sum(task_sizes) == 4000 and max(task_sizes) < 200


def test_yearly_sample_does_not_shuffle_candidates_by_year(
    spark, tmp_path, monkeypatch
):
    materialize, plans = sampling.materialize, []

    def explain_and_materialize(df):
        plans.append(explain(df))
        return materialize(df)

    monkeypatch.setattr(sampling, "materialize", explain_and_materialize)
    flights = [flight(year=2019, arr_delay=minutes) for minutes in range(100)]
    with session_settings(spark, NO_BROADCASTS):
        assert (
            yearly_sample(
                spark, write_tables(tmp_path, flights=flights), size=10
            ).count()
            == 10
        )
    assert plans and not any("hashpartitioning(_stratum" in plan for plan in plans)


@pytest.mark.parametrize("small_strata", [0, 12_000])
def test_fully_sampled_large_stratum_does_not_skew_partitions(spark, small_strata):
    df = spark.range(0, 40_000 + small_strata, 1, 20).selectExpr(
        "if(id < 40000, NULL, id) AS stratum", "id"
    )
    with session_settings(spark, NO_BROADCASTS):
        sample_df = stratified_sample(df, ["stratum"], 40_000)
        actual = sample_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(40_000 + small_strata))
    assert (
        max(Counter(row.task for row in actual if row.stratum is None).values()) < 4000
    )


def test_sample_is_unchanged_when_strata_exceed_broadcast_limit(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "if(id < 1000, nullif(id % 2, 0), 2 + int(sqrt(id - 1000))) AS stratum",
        "id % 70 AS value",
    )
    expected = collect_sorted_rows(
        stratified_sample(df, ["stratum"], 20, population_column="rows")
    )
    monkeypatch.setattr(sampling, "_BROADCAST_STRATA", 10)
    with session_settings(spark, NO_BROADCASTS):
        sample_df = stratified_sample(df, ["stratum"], 20, population_column="rows")
        assert collect_sorted_rows(sample_df) == expected


def test_years_smaller_than_sample_size_keep_all_rows(spark, data_dir, eligible):
    expected = Counter(row for row in eligible if 2011 <= row.year <= 2021)
    assert Counter(yearly_sample(spark, data_dir).collect()) == expected


def test_carrier_year_sample_has_exact_sizes_and_no_month_bias(
    spark, data_dir, eligible
):
    def get_stratum(row):
        return row.year, row.op_unique_carrier

    sample = carrier_year_sample(spark, data_dir).collect()
    sizes = Counter(map(get_stratum, eligible))
    assert Counter(map(get_stratum, sample)) == {
        key: min(n, 50) for key, n in sizes.items()
    }
    assert Counter(sample) <= Counter(eligible)
    for month, sampled_count in Counter(row.month for row in sample).items():
        expected = sum(
            min(1, 50 / sizes[get_stratum(r)]) for r in eligible if r.month == month
        )
        assert abs(sampled_count - expected) / len(sample) < 0.01


def test_sample_depends_only_on_rows_and_seed(spark):
    df = spark.range(6000).selectExpr(
        "nullif(id % 3, 0) AS stratum", "id % 500 AS value"
    )

    def collect_sample(input_df, seed, **options):
        return collect_sorted_rows(
            stratified_sample(input_df, ["stratum"], 400, seed, **options)
        )

    sample = collect_sample(df, 1)
    assert Counter(row[0] for row in sample) == {None: 400, 1: 400, 2: 400}
    assert collect_sample(df.repartition(5), 1) == sample
    assert collect_sample(df, 1, band_width=0.05) == sample
    assert collect_sample(df, 2) != sample


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(1_800_000).selectExpr(
        "1 AS stratum", "if(id % 3 = 0, -1, id % 4000) AS x"
    )
    sampled_values = [
        row.x for row in stratified_sample(df, ["stratum"], 9000).collect()
    ]
    assert len(sampled_values) == 9000
    assert sampled_values.count(-1) == pytest.approx(3000, abs=180)


def test_task_size_stays_bounded_for_large_input(spark, task_sizes):
    df = spark.range(4000).selectExpr("1 AS stratum", "id")
    assert stratified_sample(df, ["stratum"], 3999).distinct().count() == 3999
    assert sum(task_sizes) == 4000 and max(task_sizes) < 200


def test_sample_selects_lowest_hashes_regardless_of_duplicate_count(spark):
    value_counts = {None: 3000, -1: 1000, **{x: 1 + x % 3 for x in range(1500)}}
    numbered_rows = [
        (1, x, copy) for x, count in value_counts.items() for copy in range(count)
    ]
    df = spark.createDataFrame(numbered_rows, "stratum int, x int, copy long")
    row_hash = expr("xxhash64(7L, stratum IS NULL, stratum, x IS NULL, x, copy)")
    expected_df = df.orderBy(row_hash).limit(500).drop("copy")
    assert collect_sorted_rows(
        stratified_sample(df.drop("copy"), ["stratum"], 500, 7)
    ) == collect_sorted_rows(expected_df)


def test_sampled_means_are_within_four_standard_errors(spark, data_dir):
    flights = get_operated_delays(read_flights(spark, data_dir))
    delays = flights.select("year", "total_delay").collect()
    estimates = sampled_delay_means(spark, data_dir).collect()
    assert sorted(row.year for row in estimates) == sorted({row.year for row in delays})
    for year, flights, sample_size, mean, _ in estimates:
        values = np.array([row.total_delay for row in delays if row.year == year])
        assert (flights, sample_size) == (len(values), math.ceil(len(values) / 10))
        assert abs(mean - values.mean()) < 4 * values.std() / math.sqrt(sample_size)


def test_standard_error_applies_finite_population_correction(spark):
    df = spark.range(1003).selectExpr("id < 3 AS is_small", "id % 2 AS coin")
    large_stratum, small_stratum = collect_sorted_rows(
        estimate_means(df, "is_small", "coin")
    )
    _, population_size, sample_size, mean, standard_error = large_stratum
    assert (population_size, sample_size) == (1000, 100)
    assert standard_error == pytest.approx(math.sqrt(mean * (1 - mean) / 99 * 0.9))
    assert (small_stratum[1], small_stratum[2], small_stratum[4]) == (3, 1, None)
