"""Iteratively remove outliers outside the IQR fences until none remain."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from flightlake.functions.sql_text import identifier
from flightlake.operators.distributions import IQR_MULTIPLIER, count_values

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trim_outliers(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Iteratively trim outliers per key and return summary statistics of the remaining values.

    ``rounds`` counts the iterations that removed values. Each key's loop runs in one task over its
    value counts rather than its rows, so extra iterations need no additional scan or shuffle.
    """
    trimmed = (
        count_values(df, measure, key)
        .withColumnRenamed(key, "key")
        .groupBy("key")
        .applyInArrow(
            _trim_group,
            f"""key {df.schema[key].dataType.simpleString()}, flights bigint, rounds bigint,
                kept_flights bigint, low bigint, high bigint, mean double""",
        )
    )
    return trimmed.selectExpr(
        f"key AS {identifier(key)}",
        "flights",
        "int(rounds) AS rounds",
        "kept_flights",
        f"try_cast(low AS int) AS {identifier('min_' + measure)}",
        f"try_cast(high AS int) AS {identifier('max_' + measure)}",
        f"mean AS {identifier('mean_' + measure)}",
    )


def _trim_group(counts: pa.Table) -> pa.Table:
    sorted_counts = counts.sort_by("value")
    values = sorted_counts["value"].to_numpy().astype(np.int64)
    weights = sorted_counts["weight"].to_numpy()
    total_flights, iterations = weights.sum(), 0
    while not (inlier_mask := _is_within_fences(values, weights)).all():
        values = values[inlier_mask]
        weights = weights[inlier_mask]
        iterations = iterations + 1
    return pa.table(
        {
            "key": counts["key"][:1],
            "flights": [total_flights],
            "rounds": [iterations],
            "kept_flights": [weights.sum()],
            "low": [values[0]],
            "high": [values[-1]],
            "mean": [np.average(values, weights=weights)],
        }
    )


def _is_within_fences(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    cumulative_weights = weights.cumsum()
    quartile_positions = (cumulative_weights[-1] - 1) * np.array([0.25, 0.75])
    lower = values[
        np.searchsorted(cumulative_weights, np.floor(quartile_positions), side="right")
    ]
    upper = values[
        np.searchsorted(cumulative_weights, np.ceil(quartile_positions), side="right")
    ]
    q1, q3 = lower + (upper - lower) * (quartile_positions % 1)
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    return (values >= q1 - fence_offset) & (values <= q3 + fence_offset)
