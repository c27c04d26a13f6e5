"""Delay models: adjusted effects, arrival delay predicted at departure, and long-delay risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from flightlake.functions.clock import hhmm_hour
from flightlake.functions.delays import LONG_DELAY_MINUTES, total_delay
from flightlake.models.additive import AdditiveModel, Cells, fit_logistic, fit_ridge
from flightlake.operators.selection import get_dated_delays

_EN_ROUTE_FACTORS = ("op_unique_carrier", "origin", "dest")
_RISK_FACTORS = ("op_unique_carrier", "origin", "month", "hour")


def adjusted_effects(flights: DataFrame, penalty: float = 100) -> DataFrame:
    """Estimate the minutes of total delay added by each carrier, origin and month.

    Each effect controls for the other two factors.
    """
    delays = get_dated_delays(flights).withColumnRenamed("op_unique_carrier", "carrier")
    cells = Cells.of(delays, ("carrier", "origin", "month"), col("total_delay"))
    flight_counts = cells.level_weights().withColumnRenamed("weight", "flights")
    return flight_counts.join(fit_ridge(cells, penalty).effects, ["factor", "label"])


def fit_arrival_model(
    flights: DataFrame, penalty: float = 30, en_route_limit: int | None = 45
) -> AdditiveModel:
    """Fit the change in delay between departure and arrival, by carrier, origin and destination.

    The change is clipped to ``en_route_limit`` minutes in either direction, so that diversions and
    misrecorded dates don't bias the estimate. Pass None to disable clipping.
    """
    delta = expr("bigint(arr_delay) - dep_delay")
    if en_route_limit is not None:
        delta = least(greatest(delta, lit(-en_route_limit)), lit(en_route_limit))
    valid_flights = flights.dropna(subset=["dep_delay", "arr_delay"])
    return fit_ridge(Cells.of(valid_flights, _EN_ROUTE_FACTORS, delta), penalty)


def predict_arrival_delay(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Add ``predicted_arr_delay``, using only features available at departure."""
    name = "predicted_arr_delay"
    return model.with_sum(flights, name).withColumn(name, col(name) + col("dep_delay"))


def arrival_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a baseline that predicts ``dep_delay``."""
    errors = predictions.selectExpr(
        "avg(abs(predicted_arr_delay - arr_delay)) AS model",
        "avg(abs(double(dep_delay) - arr_delay)) AS baseline",
    )
    return errors.collect()[0].asDict()


def with_long_delay(flights: DataFrame) -> DataFrame:
    """Add ``is_long``, the label that the risk model predicts."""
    return flights.withColumn("is_long", total_delay() > LONG_DELAY_MINUTES)


def fit_risk_model(flights: DataFrame, prior_flights: float = 60) -> AdditiveModel:
    """Fit a logistic model of long delays on carrier, origin, month and scheduled hour."""
    labelled = with_long_delay(_with_hour(flights))
    return fit_logistic(
        Cells.of(labelled, _RISK_FACTORS, expr("int(is_long)")), prior_flights
    )


def predict_risk(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of a long delay, using only schedule features."""
    scored = model.with_sum(_with_hour(flights), "log_odds")
    return scored.select(*flights.columns, expr("1 / (1 + exp(-log_odds)) AS risk"))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` as a predictor of ``is_long``.

    Risks are binned to five decimal places to bound the size of the ranked table. Values in the
    same bin count as ties.
    """
    bins = predictions.groupBy(expr("floor(risk * 100000) AS step")).agg(
        expr("double(count_if(is_long)) AS long"),
        expr("count_if(NOT is_long) AS other"),
    )
    ranked = bins.selectExpr(
        "*", "sum(other) OVER (ORDER BY step) - other / 2 AS beaten"
    )
    auc = ranked.selectExpr("try_divide(sum(long * beaten), sum(long) * sum(other))")
    return auc.collect()[0][0]


def _with_hour(flights: DataFrame) -> DataFrame:
    return flights.withColumn("hour", hhmm_hour("crs_dep_time"))
