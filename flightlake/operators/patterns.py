"""Mine schedule attributes for long-delay patterns and rank them by predictive power."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct

from flightlake.functions.calendar import iso_weekday
from flightlake.functions.clock import hhmm_hour
from flightlake.functions.delays import LONG_DELAY_MINUTES
from flightlake.operators.ordering import with_position
from flightlake.operators.selection import get_dated_delays

ATTRIBUTES = ("carrier", "origin", "dest", "month", "weekday", "hour")

_PATTERN_LABEL_SQL = "concat_ws('&', {})".format(
    ", ".join(f"'{name}=' || {name}" for name in ATTRIBUTES)
)


def find_long_delay_patterns(
    flights: DataFrame,
    max_conditions: int = 3,
    min_flights: int = 30,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find frequent combinations of attribute values with an elevated long-delay rate.

    ``lift`` is a pattern's long-delay rate divided by the overall rate. Thresholds are fractions
    compared using exact integer arithmetic, so a pattern exactly at a threshold is included.
    """
    is_frequent = f"flights * {min_support.denominator} >= overall.flights * {min_support.numerator}"
    meets_min_lift = f"""CAST(long_flights AS decimal(19)) * overall.flights * {min_lift.denominator}
                >= CAST(flights AS decimal(19)) * overall.long_flights * {min_lift.numerator}"""
    return (
        _count_patterns(flights, max_conditions)
        .filter(
            f"flights >= {min_flights} AND long_flights > 0 AND {is_frequent} AND {meets_min_lift}"
        )
        .selectExpr(
            f"{_PATTERN_LABEL_SQL} AS pattern",
            "flights",
            "long_flights",
            "long_flights / flights / (overall.long_flights / overall.flights) AS lift",
        )
    )


def rank_predictive_attributes(flights: DataFrame, prior_weight: int = 50) -> DataFrame:
    """Rank attributes and pairs of attributes by how well they predict a long delay.

    Each flight is predicted by the leave-one-out rate among flights with the same values, smoothed
    towards the overall rate with a pseudo-count of ``prior_weight``. ``explained_share`` is the
    relative reduction in log loss versus the overall rate alone. Leave-one-out avoids overrating
    high-cardinality attributes and can be computed in closed form from the counts. ``added_share``
    is a pair's gain over the better of its two attributes.
    """
    prior = f"{prior_weight} * base_rate"
    denominator = f"(flights - 1 + {prior_weight})"
    factor = ", ".join(
        f"CASE WHEN {name} IS NOT NULL THEN '{name}' END" for name in ATTRIBUTES
    )
    levels = (
        _count_patterns(flights, 2)
        .withColumn("base_rate", expr("overall.long_flights / overall.flights"))
        .filter("base_rate > 0 AND base_rate < 1")
        .selectExpr(
            f"concat_ws('&', {factor}) AS factor",
            f"""struct(-(long_flights + {prior}) / (flights + {prior_weight}) AS safety,
                       {_PATTERN_LABEL_SQL} AS pattern, flights, long_flights) AS level""",
            f"""if(long_flights = 0, 0, long_flights
                   * ln((long_flights - 1 + {prior}) / {denominator} / base_rate))
                + if(long_flights = flights, 0, (flights - long_flights)
                   * ln((1 - (long_flights + {prior}) / {denominator}) / (1 - base_rate))) AS saved""",
            """-overall.flights * (base_rate * ln(base_rate) + (1 - base_rate) * ln(1 - base_rate))
               AS overall_loss""",
        )
    )
    factors = levels.groupBy("factor").agg(
        expr("count(*) AS levels"),
        expr("sum(saved / overall_loss) AS explained_share"),
        expr("min(level) AS riskiest"),
    )
    shares_by_factor = (
        "map_from_entries(collect_list(struct(factor, explained_share)) OVER ())"
    )
    best_single_share = "array_max(transform(split(factor, '&'), part -> shares[part]))"
    report = factors.withColumn("shares", expr(shares_by_factor)).selectExpr(
        "factor",
        "levels",
        "explained_share",
        f"CASE WHEN contains(factor, '&') THEN explained_share - {best_single_share} END AS added_share",
        "riskiest.pattern AS riskiest_pattern",
        "riskiest.flights AS riskiest_flights",
        "riskiest.long_flights / riskiest.flights AS riskiest_long_share",
    )
    return with_position(report, desc("explained_share"), "factor")


def _count_patterns(flights: DataFrame, max_conditions: int) -> DataFrame:
    """Count ``flights`` and ``long_flights`` per observed pattern, with totals in ``overall``.

    Flights are pre-aggregated by all six attributes, so the grouping sets expand the aggregated
    rows instead of every flight.
    """
    base_counts = (
        get_dated_delays(flights)
        .withColumns(
            {
                "carrier": col("op_unique_carrier"),
                "weekday": iso_weekday("flight_date"),
                "hour": hhmm_hour("crs_dep_time"),
            }
        )
        .groupBy(*ATTRIBUTES)
        .agg(
            expr("count(*) AS flights"),
            expr(f"count_if(total_delay > {LONG_DELAY_MINUTES}) AS long_flights"),
        )
    )
    totals = [
        expr("sum(flights) AS flights"),
        expr("sum(long_flights) AS long_flights"),
    ]
    columns = [col(name) for name in ATTRIBUTES]
    grouping_sets = [
        subset
        for size in range(1, max_conditions + 1)
        for subset in combinations(columns, size)
    ]
    # Nulls not introduced by the grouping set are missing values, which are not valid conditions.
    null_count = " + ".join(f"int({name} IS NULL)" for name in ATTRIBUTES)
    return (
        base_counts.groupingSets(grouping_sets, *columns)
        .agg(*totals, expr("bit_count(grouping_id()) AS left_out"))
        .filter(f"{null_count} = left_out")
        .withColumn("overall", base_counts.agg(struct(*totals)).scalar())
    )
