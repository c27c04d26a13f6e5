"""Row ranking, reindexing by label and head/tail selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, lit, row_number

from flightlake.sources.literals import create_literal_df


def with_position(summary: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based row number column named ``position``.

    Sorts in a single task, so use it for aggregates. For large tables, use
    ``keys.assign_sequential_ids``.
    """
    return summary.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def get_top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, with their ``position``."""
    return with_position(df.orderBy(*order_by).limit(n), *order_by)


def reindex_by_labels(
    summary: DataFrame,
    key: str,
    labels: Sequence[str],
    count_cols: Sequence[str] = ("flights",),
) -> DataFrame:
    """Return one row per label with its ``position``.

    Labels missing from ``summary`` get 0 in ``count_cols`` and null in the other columns.
    """
    positions = create_literal_df(
        summary.sparkSession, enumerate(labels, start=1), f"position int, {key} string"
    )
    reindexed = positions.join(summary, key, "left").fillna(0, list(count_cols))
    return reindexed.select("position", *summary.columns)


def get_head_and_tail(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first and last ``n`` rows by ``order_by``, with ``side`` and ``position``.

    Nulls sort last. Each task keeps only its top ``n`` rows, which avoids a global sort.
    """
    ascending = [asc_nulls_last(column) for column in order_by]
    descending = [desc_nulls_first(column) for column in order_by]

    def take_rows(side: str, sort_order: list[Column]) -> DataFrame:
        ranked = with_position(df.orderBy(*sort_order).limit(n), *ascending)
        return ranked.select(lit(side).alias("side"), "*")

    return take_rows("head", ascending).unionByName(take_rows("tail", descending))
