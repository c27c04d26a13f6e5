"""Pearson correlation matrix with pairwise deletion of missing values.

Sixteen columns would need about 800 running moments as SQL aggregates, and Spark's built-in matrix
routines cannot skip nulls. Each task therefore computes a few matrix products per Arrow batch and
emits one row of moments per column pair; Spark then merges these partial aggregates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.functions.sql_text import identifier
from flightlake.sources.literals import create_literal_df

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Moments(NamedTuple):
    """Pairwise moment matrices, where entry (a, b) covers the rows with both columns present.

    ``mean``, ``squares``, ``low`` and ``high`` describe column a; transpose them for column b.
    ``squares`` and ``products`` are mean-centred sums, for numerical stability.
    """

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


_PER_COLUMN_FIELDS = ("mean", "squares", "low", "high")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``pair_count`` and ``correlation`` of every ordered column pair.

    The correlation is null if either column is constant.
    """
    moment_cols = [
        "n",
        "products",
        *(f"{name}_{side}" for name in _PER_COLUMN_FIELDS for side in "ab"),
    ]
    partial_moments_df = df.selectExpr(
        *(f"double({identifier(c)})" for c in columns)
    ).mapInArrow(
        _partition_moments,
        ", ".join(["pair bigint", *(f"{name} double" for name in moment_cols)]),
    )
    window_sql = "OVER (PARTITION BY pair)"
    mean_offset_exprs = [
        f"mean_{side} - sum(n * mean_{side}) {window_sql} / sum(n) {window_sql} AS shift_{side}"
        for side in "ab"
    ]
    raw_corr_sql = """try_divide(sum(products + n * shift_a * shift_b),
                          sqrt(sum(squares_a + n * shift_a * shift_a)
                               * sum(squares_b + n * shift_b * shift_b)))"""
    corr_sql = f"""CASE WHEN min(low_a) < max(high_a) AND min(low_b) < max(high_b)
                      THEN sign({raw_corr_sql}) * least(abs({raw_corr_sql}), 1) END"""
    corr_df = (
        partial_moments_df.filter("n > 0")
        .selectExpr("*", *mean_offset_exprs)
        .groupBy("pair")
        .agg(expr("bigint(sum(n)) AS pair_count"), expr(corr_sql).alias("correlation"))
    )
    # (a, b) and (b, a) share a join key, so the result is exactly symmetric.
    pair_rows = [
        (min(i, j) * len(columns) + max(i, j), col_a, col_b)
        for (i, col_a), (j, col_b) in product(enumerate(columns), repeat=2)
    ]
    pairs_df = create_literal_df(
        df.sparkSession, pair_rows, "pair long, column_a string, column_b string"
    )
    return pairs_df.join(corr_df, "pair", "left").drop("pair").fillna(0, "pair_count")


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = (_batch_moments(batch) for batch in batches if batch.num_rows)
    if (first := next(batch_moments, None)) is None:
        return
    merged = reduce(_merge_moments, batch_moments, first)
    matrices = {
        "pair": np.arange(merged.n.size),
        "n": merged.n,
        "products": merged.products,
    }
    for name in _PER_COLUMN_FIELDS:
        matrices |= {
            f"{name}_a": getattr(merged, name),
            f"{name}_b": getattr(merged, name).T,
        }
    yield pa.record_batch({name: matrix.ravel() for name, matrix in matrices.items()})


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    """Compute a batch's moments, taking sum, min and max per null pattern instead of per pair."""
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    null_mask = np.isnan(values)
    if (has_nulls := null_mask.any(axis=1)).any():
        sort_indices = np.lexsort(null_mask[has_nulls])
        values = values.take(sort_indices, axis=1)
        null_mask = null_mask.take(sort_indices, axis=1)
    group_starts = np.flatnonzero(
        np.append(True, np.diff(null_mask[has_nulls]).any(axis=0))
    )
    valid_mask = ~null_mask[:, group_starts]
    group_sizes = np.diff(group_starts, append=batch.num_rows).astype(float)

    np.copyto(values, 0.0, where=null_mask)
    group_mins = np.where(
        valid_mask, np.minimum.reduceat(values, group_starts, axis=1), np.inf
    )
    group_maxes = np.where(
        valid_mask, np.maximum.reduceat(values, group_starts, axis=1), -np.inf
    )
    n = (valid_mask * group_sizes) @ valid_mask.T
    col_means = (values.sum(axis=1) / n.diagonal().clip(1))[:, None]
    values -= col_means
    np.copyto(values, 0.0, where=null_mask)
    mean_offset = (
        np.add.reduceat(values, group_starts, axis=1) @ valid_mask.T / n.clip(1)
    )
    return _Moments(
        n=n,
        products=values @ values.T - n * mean_offset * mean_offset.T,
        mean=col_means + mean_offset,
        squares=np.add.reduceat(values**2, group_starts, axis=1) @ valid_mask.T
        - n * mean_offset**2,
        low=np.column_stack(
            [group_mins.min(axis=1, where=mask, initial=np.inf) for mask in valid_mask]
        ),
        high=np.column_stack(
            [
                group_maxes.max(axis=1, where=mask, initial=-np.inf)
                for mask in valid_mask
            ]
        ),
    )


def _merge_moments(x: _Moments, y: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = x.n + y.n
    delta = y.mean - x.mean
    y_weight = y.n / n.clip(1)
    return _Moments(
        n=n,
        products=x.products + y.products + x.n * y_weight * (delta * delta.T),
        mean=x.mean + y_weight * delta,
        squares=x.squares + y.squares + x.n * y_weight * delta**2,
        low=np.minimum(x.low, y.low),
        high=np.maximum(x.high, y.high),
    )
