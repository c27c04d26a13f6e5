"""Tests for statistics on hand-computed and degenerate cases, and against NumPy and pandas."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from flightlake.operators import association, distributions
from flightlake.operators.correlation import correlations
from flightlake.operators.selection import filter_valid_dates
from flightlake.operators.trimming import trim_outliers
from flightlake.plans.durations.queries import carrier_duration_chi_square
from flightlake.plans.registry import expand_sql
from flightlake.plans.statistics import queries
from flightlake.sources.literals import create_literal_df
from flightlake.sources.tables import read_flights
from tests.comparison import open_duckdb, collect_sorted_rows


def make_values_df(spark, values):
    return create_literal_df(
        spark, [("k", value) for value in values], "key string, x int"
    )


def pearson_statistic(observed):
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return ((observed - expected) ** 2 / expected).sum()


def chi_square_p_value(statistic, dof):
    """Return the chi-square p-value using the closed form for integer degrees of freedom."""
    x = statistic / 2
    powers = np.arange(dof / 2 - 1, -0.5, -1)
    terms = (math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in powers)
    return sum(terms) + dof % 2 * math.erfc(math.sqrt(x))


def run_chi_square(spark, table):
    pairs = [
        (a, b)
        for a, row in enumerate(table)
        for b, n in enumerate(row)
        for _ in range(n)
    ]
    return association.chi_square(
        create_literal_df(spark, pairs, "a int, b int"), "a", "b"
    ).first()


def test_describe_interpolates_quartiles_and_handles_degenerate_columns(spark):
    df = spark.range(1, 5).selectExpr(
        "id AS a", "7 AS constant", "if(id = 1, 5, NULL) AS single", "int(NULL) AS none"
    )
    summary = {
        row[0]: row[1:]
        for row in collect_sorted_rows(distributions.describe(df, df.columns))
    }
    assert summary["a"] == pytest.approx(
        (4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4)
    )
    assert summary["constant"] == (4, 7, 0, 7, 7, 7, 7, 7)
    assert summary["single"] == (1, 5, None, 5, 5, 5, 5, 5)
    assert summary["none"] == (0, *[None] * 7)


def test_histogram_bins_are_right_open_except_the_last(spark):
    bins = collect_sorted_rows(
        distributions.compute_histogram(
            make_values_df(spark, [0, 3, 3, 9, 12, None]), "x", 4
        )
    )
    assert bins == [(1, 0, 3, 1), (2, 3, 6, 2), (3, 6, 9, 0), (4, 9, 12, 2)]


def test_constant_column_has_unit_histogram_range_and_no_density(spark):
    df = make_values_df(spark, [7, 7])
    assert collect_sorted_rows(distributions.compute_histogram(df, "x", 2)) == [
        (1, 6.5, 7, 0),
        (2, 7, 7.5, 2),
    ]
    assert distributions.estimate_kernel_density(df, "x").isEmpty()


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = make_values_df(spark, [-1, 2, 3, 4, 100])
    assert collect_sorted_rows(
        distributions.compute_box_plot_stats(df, "key", "x")
    ) == [("k", 5, 2, 3, 4, -1, 4, 1)]
    assert collect_sorted_rows(distributions.find_iqr_outliers(df, "key", "x")) == [
        ("k", 100, "high", 7)
    ]


def test_trimming_repeats_until_no_outliers_remain(spark):
    values = [3**power for power in range(19)]
    remaining, passes = np.array(values), 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        inliers = remaining[abs(remaining - (q1 + q3) / 2) <= 2 * (q3 - q1)]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    assert passes > 3
    expected = (
        "k",
        len(values),
        passes,
        len(remaining),
        remaining.min(),
        remaining.max(),
        remaining.mean(),
    )
    assert collect_sorted_rows(
        trim_outliers(make_values_df(spark, values), "key", "x")
    ) == [expected]


def test_correlations_match_pandas_across_batches_and_tasks(spark):
    df = spark.range(0, 70_000, 1, 3).selectExpr(
        "1e9 + id DIV 30000 AS far_from_zero",
        "if(id % 7 = 0, NULL, id % 100 + id / 1000) AS gappy",
        "if(id % 7 = 0, id, 0.1D) AS constant_beside_gappy",
        "if(id > 60000, id % 2 = 0, NULL) AS late_flag",
        "int(NULL) AS none",
    )
    pdf = pd.DataFrame(df.collect(), columns=df.columns).astype(float)
    expected_matrix = (pdf - pdf.mean().round()).corr()
    actual = correlations(df, df.columns).collect()
    assert len(actual) == 25
    for a, b, pair_count, correlation in actual:
        assert pair_count == (pdf[a].notna() & pdf[b].notna()).sum()
        expected = expected_matrix.loc[a, b]
        assert correlation == (
            None if math.isnan(expected) else pytest.approx(expected, abs=1e-7)
        )


def test_yates_correction_applies_to_two_by_two_tables(spark):
    result = run_chi_square(spark, [[10, 20], [30, 15]])
    assert (result.flights, result.degrees_of_freedom, result.dependent) == (
        75,
        1,
        True,
    )
    assert result.statistic == pytest.approx(6.752232)
    assert result.p_value == pytest.approx(math.erfc(math.sqrt(result.statistic / 2)))
    assert run_chi_square(spark, [[5, 0], [0, 5]]).statistic == pytest.approx(6.4)
    assert run_chi_square(spark, [[5, 5], [5, 6]]).statistic == 0


def test_chi_square_includes_empty_cells(spark):
    table = np.array([[4, 0, 9], [0, 7, 2]])
    result = run_chi_square(spark, table)
    assert result.statistic == pytest.approx(pearson_statistic(table))
    assert result.p_value == pytest.approx(math.exp(-result.statistic / 2))


@pytest.mark.parametrize("table", [[], [[3, 4]], [[3], [4]]])
def test_chi_square_reports_independence_for_zero_degrees_of_freedom(spark, table):
    assert tuple(run_chi_square(spark, table))[1:] == (0, 0, 1, False)


def test_negligible_p_value_is_reported_as_zero(spark):
    assert run_chi_square(spark, [[700, 0, 0], [0, 350, 350]]).p_value == 0


@pytest.mark.parametrize(
    ("query", "graded_flights"),
    [
        (
            queries.carrier_category_chi_square,
            "SELECT op_unique_carrier, delay_category FROM $operated_flights",
        ),
        (
            carrier_duration_chi_square,
            """SELECT op_unique_carrier, coalesce(label, 'Crítico') FROM $study_flights f
               LEFT JOIN $categories c ON elapsed_minutes BETWEEN low AND high""",
        ),
    ],
    ids=["delay", "duration"],
)
def test_carrier_chi_square_matches_full_contingency_table(
    spark, small_dir, query, graded_flights
):
    with open_duckdb(small_dir) as connection:
        pairs = pd.DataFrame(connection.sql(expand_sql(graded_flights)).fetchall())
    table = pd.crosstab(pairs[0], pairs[1]).to_numpy()
    result = query(spark, small_dir).first()
    assert result.flights == table.sum()
    assert result.degrees_of_freedom == (table.shape[0] - 1) * (table.shape[1] - 1)
    assert result.statistic == pytest.approx(pearson_statistic(table))
    expected_p_value = chi_square_p_value(result.statistic, result.degrees_of_freedom)
    assert result.p_value == pytest.approx(expected_p_value, rel=1e-6, abs=0)


def test_explained_variance_does_not_divide_by_rounding_errors(spark):
    df = spark.range(0, 4900, 1, 7).selectExpr(
        "id % 2 AS side", "id % 2 + 1 AS x", "1 AS flat"
    )
    assert collect_sorted_rows(association.explained_variance(df, ["side"], "x")) == [
        ("side", 2, 1, None)
    ]
    constant_result_df = association.explained_variance(df, ["side"], "flat")
    assert collect_sorted_rows(constant_result_df) == [("side", 2, None, None)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_distinct_services_is_within_tolerance_for_every_period(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    services_by_period = defaultdict(list)
    for row in (
        filter_valid_dates(read_flights(spark, data_dir))
        .where("crs_dep_time IS NOT NULL")
        .collect()
    ):
        for period in (f"{row.year}-Q{(row.month + 2) // 3}", str(row.year), "all"):
            services_by_period[period].append(
                (row.op_unique_carrier, row.origin, row.dest, row.crs_dep_time)
            )
    estimates = collect_sorted_rows(queries.approx_distinct_services(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(services_by_period)
    for period, flight_count, service_count in estimates:
        assert flight_count == len(services_by_period[period])
        assert service_count == pytest.approx(
            len(set(services_by_period[period])), rel=0.03, abs=2
        )
