"""Queries that fit models to flight data. Predictive models log metrics on a held-out test set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlake.models import clusters, delays, demand
from flightlake.operators import patterns
from flightlake.operators.selection import filter_operated
from flightlake.schemas import DATE_COLUMNS
from flightlake.sources.scratch import materialize
from flightlake.sources.tables import read_flights

log = logging.getLogger(__name__)

_TIMETABLE_COLUMNS = (
    *DATE_COLUMNS,
    "op_unique_carrier",
    "origin",
    "dest",
    "crs_dep_time",
)


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carrier, origin and month effects on total delay, each adjusted for the others."""
    return delays.adjusted_effects(read_flights(spark, data_dir))


def arrival_delay_model(
    spark: SparkSession, data_dir: str, test_from: int = 2021
) -> DataFrame:
    """Train on years before ``test_from`` and predict arrival delay at departure for the rest."""
    flights = filter_operated(read_flights(spark, data_dir)).dropna(
        subset=["dep_delay", "arr_delay"]
    )
    train_df, test_df = _split_train_test(
        flights.select(*_TIMETABLE_COLUMNS, "dep_delay", "arr_delay"), test_from
    )
    model = delays.fit_arrival_model(train_df)
    predictions = materialize(delays.predict_arrival_delay(model, test_df))
    log.info("mean absolute error in minutes: %s", delays.arrival_errors(predictions))
    return predictions


def long_delay_risk(
    spark: SparkSession, data_dir: str, test_from: int = 2021
) -> DataFrame:
    """Train on years before ``test_from`` and predict long-delay probability for the rest."""
    train_df, test_df = _split_train_test(
        filter_operated(read_flights(spark, data_dir)), test_from
    )
    labelled_test_df = delays.with_long_delay(test_df).select(
        *_TIMETABLE_COLUMNS, "is_long"
    )
    predictions = materialize(
        delays.predict_risk(delays.fit_risk_model(train_df), labelled_test_df)
    )
    log.info("area under the ROC curve: %s", delays.area_under_roc(predictions))
    return predictions


def long_delay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of carrier, airports and time with frequent long delays."""
    return patterns.find_long_delay_patterns(read_flights(spark, data_dir))


def long_delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schedule features and feature pairs by how well they predict long delays."""
    return patterns.rank_predictive_attributes(read_flights(spark, data_dir))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their distribution of delay categories."""
    return clusters.cluster_profiles(
        clusters.delay_profiles(read_flights(spark, data_dir))
    )


def daily_departures_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of daily departures per airport on the last four weeks of data."""
    backtest = materialize(demand.backtest_departures(read_flights(spark, data_dir)))
    log.info("sum of squared errors: %s", demand.squared_errors(backtest))
    return backtest.drop("baseline_flights")


def _split_train_test(
    flights: DataFrame, split_year: int
) -> tuple[DataFrame, DataFrame]:
    return flights.filter(col("year") < split_year), flights.filter(
        col("year") >= split_year
    )
