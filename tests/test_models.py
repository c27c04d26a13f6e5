"""Test models against reference solutions and holdout data, and check for temporal leakage."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from flightlake.models import clusters, delays, demand
from flightlake.operators.patterns import (
    rank_predictive_attributes,
    find_long_delay_patterns,
)
from flightlake.operators.selection import get_dated_delays, filter_operated
from flightlake.plans.learning import queries
from flightlake.sources.tables import read_flights
from tests.builders import flight, make_flights_df, write_tables
from tests.comparison import collect_sorted_rows


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def assert_ridge_solution(flights_df):
    pdf = to_pandas(
        get_dated_delays(flights_df).withColumnRenamed("op_unique_carrier", "carrier")
    )
    design_matrix = pd.get_dummies(
        pdf[["carrier", "origin", "month"]].astype(str), prefix_sep="="
    )
    x = design_matrix.to_numpy(float)
    y = pdf.total_delay - pdf.total_delay.mean()
    coefficients = np.linalg.solve(x.T @ x + 100 * np.eye(x.shape[1]), x.T @ y)
    effects = {
        f"{r.factor}={r.label}": r
        for r in delays.adjusted_effects(flights_df).collect()
    }
    assert sorted(effects) == sorted(design_matrix.columns)
    assert [effects[level].flights for level in design_matrix] == list(
        design_matrix.sum()
    )
    assert [effects[level].effect for level in design_matrix] == pytest.approx(
        coefficients, abs=1e-8
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_adjusted_effects_match_ridge_solution(spark, request, folder):
    assert_ridge_solution(read_flights(spark, request.getfixturevalue(folder)))


@pytest.mark.parametrize("other_delay", [90, 5])
def test_adjusted_effects_with_single_carrier_or_constant_delay(spark, other_delay):
    rows = [flight(dep_delay=5)] * 200 + [
        flight(origin="CCC", dep_delay=other_delay)
    ] * 20
    assert_ridge_solution(make_flights_df(spark, rows))


def test_arrival_model_outperforms_departure_delay_baseline(spark, medium_dir, caplog):
    caplog.set_level(logging.INFO, queries.log.name)
    scored_pdf = to_pandas(queries.arrival_delay_model(spark, medium_dir))
    holdout_df = filter_operated(read_flights(spark, medium_dir)).where("year >= 2021")
    assert (
        len(scored_pdf) == holdout_df.dropna(subset=["dep_delay", "arr_delay"]).count()
    )
    assert np.isfinite(scored_pdf.predicted_arr_delay).all()
    model_mae = (scored_pdf.predicted_arr_delay - scored_pdf.arr_delay).abs().mean()
    baseline_mae = (scored_pdf.dep_delay - scored_pdf.arr_delay).abs().mean()
    assert model_mae < 0.92 * baseline_mae
    logged_metrics = caplog.records[-1].args
    assert logged_metrics == pytest.approx(
        {"model": model_mae, "baseline": baseline_mae}
    )


@pytest.mark.parametrize(("limit", "predicted"), [(45, 22.5), (None, 100)])
def test_en_route_delay_clipping_can_be_disabled(spark, limit, predicted):
    flights_df = make_flights_df(spark, [flight(), flight(arr_delay=200)])
    model = delays.fit_arrival_model(flights_df, en_route_limit=limit)
    prediction = (
        delays.predict_arrival_delay(model, flights_df).first().predicted_arr_delay
    )
    assert prediction == pytest.approx(predicted)


def test_risk_model_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    predictions_df = queries.long_delay_risk(spark, medium_dir)
    scored_pdf = to_pandas(predictions_df)
    num_pos = scored_pdf.is_long.sum()
    num_neg = (~scored_pdf.is_long).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.is_long].sum() - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)
    assert auc > 0.63
    assert delays.area_under_roc(predictions_df) == pytest.approx(auc, abs=1e-3)
    assert scored_pdf.risk.between(0, 1).all()
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.is_long.mean(), rel=0.25)


def test_predictions_avoid_target_leakage_and_handle_unseen_categories(spark, tmp_path):
    train_rows = [flight(dep_delay=n, arr_delay=n - 5) for n in range(60)]
    unseen = flight(
        year=2021, month=13, op_unique_carrier="?", origin="?", crs_dep_time=None
    )
    test_rows = [
        unseen,
        unseen | {"arr_delay": 500, "arr_time": 1, "diverted": 1, "nas_delay": 500},
    ]
    data_dir = write_tables(tmp_path, flights=train_rows + test_rows)
    predictions = collect_sorted_rows(
        queries.arrival_delay_model(spark, data_dir), "predicted_arr_delay"
    )
    assert predictions == [(-5,), (-5,)]
    (first_risk,), (second_risk,) = collect_sorted_rows(
        queries.long_delay_risk(spark, data_dir), "risk"
    )
    assert 0 < first_risk == second_risk < 1


def test_models_fall_back_to_baselines_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, flights=[flight(year=2022, dep_delay=12)])
    assert (
        queries.arrival_delay_model(spark, data_dir).first().predicted_arr_delay == 12
    )
    assert queries.long_delay_risk(spark, data_dir).first().risk == 0.5


def test_pattern_thresholds_are_inclusive(spark):
    def make_month_rows(month, num_flights, num_long_delays):
        return [
            flight(month=month, dep_delay=61 if n < num_long_delays else 60)
            for n in range(num_flights)
        ]

    rows = (
        make_month_rows(1, 30, 9)
        + make_month_rows(2, 29, 9)
        + make_month_rows(3, 41, 2)
    )
    patterns = collect_sorted_rows(
        find_long_delay_patterns(make_flights_df(spark, rows), max_conditions=1)
    )
    assert [row for row in patterns if "month" in row[0]] == [
        ("month=1", 30, 9, pytest.approx(1.5))
    ]


def test_interaction_effect_is_attributed_to_feature_pair(spark):
    rows = [
        flight(
            op_unique_carrier=f"K{a}",
            origin=f"O{b}",
            dest=f"D{n}",
            dep_delay=90 * (a ^ b),
        )
        for n, (a, b, _) in enumerate(product([0, 1], [0, 1], range(300)))
    ]
    report = {
        r.factor: r
        for r in rank_predictive_attributes(make_flights_df(spark, rows)).collect()
    }
    interaction = report["carrier&origin"]
    assert (len(report), interaction.position, interaction.levels) == (21, 1, 4)
    assert interaction.explained_share == pytest.approx(1 + np.log2((299 + 25) / 349))
    assert interaction.added_share > 0.85
    assert (interaction.riskiest_pattern, interaction.riskiest_long_share) == (
        "carrier=K0&origin=O1",
        1,
    )
    assert all(
        report[name].explained_share <= 0 for name in ("carrier", "origin", "dest")
    )


def test_explained_shares_match_leave_one_out_reference(spark, awkward_dir):
    flights_df = read_flights(spark, awkward_dir)
    pdf = to_pandas(get_dated_delays(flights_df))
    hhmm = pdf.crs_dep_time
    is_long = pdf.total_delay > 60
    pdf["carrier"] = pdf.op_unique_carrier
    pdf["weekday"] = pdf.flight_date.map(date.isoweekday)
    pdf["hour"] = (hhmm // 100 % 24).where(hhmm.between(0, 2459) & (hhmm % 100 < 60))

    def log_loss(rates):
        return -np.log(np.where(is_long, rates, 1 - rates)).sum()

    report = rank_predictive_attributes(flights_df).collect()
    assert len(report) == 21
    for row in report:
        groups = is_long.groupby([pdf[name] for name in row.factor.split("&")])
        loo_positives = groups.transform("sum") - is_long
        loo_counts = groups.transform("size") - 1
        rates = ((loo_positives + 50 * is_long.mean()) / (loo_counts + 50)).fillna(
            is_long.mean()
        )
        assert row.explained_share == pytest.approx(
            1 - log_loss(rates) / log_loss(is_long.mean())
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_clustering_converges_with_low_inertia(spark, request, folder):
    pdf = to_pandas(
        queries.airport_delay_clusters(spark, request.getfixturevalue(folder))
    )
    points = pdf.loc[:, "a_tiempo":"critico"]
    centroids = points.groupby(pdf.cluster_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.a_tiempo.is_monotonic_decreasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(pdf)), pdf.cluster_no - 1]
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    assert (assigned_distances**2).sum() < 0.55 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_one_cluster_per_profile_when_fewer_than_k_are_distinct(spark):
    airport_specs = [("A", 0, 30), ("B", 0, 45), ("C", 20, 30), ("TOO SMALL", 200, 29)]
    rows = [
        flight(origin=origin, dep_delay=delay)
        for origin, delay, n in airport_specs
        for _ in range(n)
    ]
    clustered_df = clusters.cluster_profiles(
        clusters.delay_profiles(make_flights_df(spark, rows))
    )
    assert collect_sorted_rows(clustered_df, "origin", "cluster_no") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
    ]


def test_forecast_outperforms_seasonal_naive_and_zero_baselines(
    spark, medium_dir, caplog
):
    pdf = to_pandas(demand.backtest_departures(read_flights(spark, medium_dir)))
    actual = pdf.actual_flights
    forecast_sse = ((pdf.forecast_flights - actual) ** 2).sum()
    assert forecast_sse < 0.9 * min(
        ((pdf.baseline_flights - actual) ** 2).sum(), (actual**2).sum()
    )
    assert pdf.forecast_flights.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert (pdf.forecast_flights >= 0).all()
    assert set(pdf.groupby("origin").size()) == {28}

    caplog.set_level(logging.INFO, queries.log.name)
    queries.daily_departures_forecast(spark, medium_dir)
    assert caplog.records[-1].args["forecast"] == pytest.approx(forecast_sse)


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    days = [date(2019, 3, 1) + timedelta(n) for n in range(84)]
    regular_rows = [
        flight(day) for day in days for _ in range(40 if day.weekday() == 5 else 10)
    ]
    holdout_anomalies = [flight(days[-28])] * 500 + [flight(days[-1], origin="NEW")]

    def run_backtest(rows):
        return collect_sorted_rows(
            demand.backtest_departures(make_flights_df(spark, rows))
        )

    regular_results = run_backtest(regular_rows)
    perturbed_results = run_backtest(regular_rows + holdout_anomalies)
    assert [row[:2] for row in perturbed_results] == [
        ("AAA", day) for day in days[-28:]
    ]
    assert [row[3] for row in perturbed_results] == pytest.approx(
        [row[3] for row in regular_results]
    )
    for _, _, actual, forecast, baseline in regular_results:
        assert (forecast, baseline) == (pytest.approx(actual, rel=0.15), actual)
