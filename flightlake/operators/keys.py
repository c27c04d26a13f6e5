"""Deterministic, gap-free surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, pmod, shiftright
from pyspark.sql.window import WindowSpec

from flightlake.functions.sql_text import identifier
from flightlake.sources.scratch import materialize_with_metrics


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Null flags distinguish (null, 5) from (5, null)."""
    values = ", ".join(
        f"{column} IS NULL, {column}" for column in map(identifier, columns)
    )
    return expr(f"xxhash64({int(seed)}L, {values})")


def fingerprint(table: DataFrame) -> str:
    """Return a table's row count and checksum, independent of row order and file layout."""
    checksum = F.sum(row_hash(table.columns).cast("decimal(28)"))
    return "{} rows with checksum {}".format(
        *table.agg(count("*"), checksum).collect()[0]
    )


def greatest_id(table: DataFrame, key: str) -> int:
    """Return the maximum value of a key column, or 0 for an empty table."""
    return table.agg(F.max(key)).collect()[0][0] or 0


def id_block(key: str) -> Column:
    """Return the index of an id's block of 64 consecutive ids; see ``count_distinct_in_block``."""
    return shiftright(key, 6)


def count_distinct_in_block(key: str) -> Column:
    """Compute the exact distinct id count within one ``id_block`` group using a 64-bit bitmap.

    Summing these gives the total distinct count while shuffling one row per 64 consecutive ids.
    """
    return expr(f"bit_count(bit_or(shiftleft(1L, int({identifier(key)} & 63))))")


def assign_dimension_keys(
    members: DataFrame, key: str, order_by: str, after: int = 0
) -> DataFrame:
    """Assign surrogate keys to dimension members in the given order, starting at ``after + 1``."""
    row_number = F.row_number().over(Window.orderBy(order_by)).cast("bigint")
    return members.select((row_number + after).alias(key), "*")


def assign_sequential_ids(
    df: DataFrame,
    key: str,
    group_counts: DataFrame,
    after: int = 0,
    cell_rows: int = 1_000_000,
) -> DataFrame:
    """Assign gap-free ids starting at ``after + 1`` to a table of any size in one shuffle.

    ``group_counts`` holds a grouping column of ``df``, such as a date, and the exact ``count`` for
    each value. Ids increase in group order. Groups larger than ``cell_rows`` are split into buckets
    (``_cell``) by row hash, which requires an extra scan to count them. Each bucket is offset by
    the preceding row count and sorted by all columns, so the ids are deterministic.
    """
    group_col = group_counts.columns[0]
    columns = df.columns
    bucket_keys = [group_col, "_cell"]
    group_offsets, metrics = materialize_with_metrics(
        group_counts.select(
            group_col,
            ceil(col("count") / cell_rows).alias("_cells"),
            (_exclusive_running_count(Window.orderBy(group_col)) + after).alias(
                "_before"
            ),
        ),
        divided=count_if(col("_cells") > 1),
    )
    bucketed = df.join(group_offsets, group_col).withColumn(
        "_cell", pmod(row_hash(columns), "_cells")
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy(columns)
    output_cols = [
        (col("_before") + F.row_number().over(bucket_window)).alias(key),
        *columns,
    ]
    if not metrics["divided"]:
        return bucketed.select(output_cols)

    bucket_offsets, metrics = materialize_with_metrics(
        bucketed.groupBy(*bucket_keys, "_before")
        .count()
        .select(
            *bucket_keys,
            (
                col("_before")
                + _exclusive_running_count(
                    Window.partitionBy(group_col).orderBy("_cell")
                )
            ),
            col("count") > 2 * cell_rows,
        )
        .toDF(*bucket_keys, "_before", "_crowded"),
        crowded=count_if("_crowded"),
    )
    bucketed = bucketed.drop("_before").join(bucket_offsets, bucket_keys)
    non_skewed = bucketed.filter("NOT _crowded").select(output_cols)
    if not metrics["crowded"]:
        return non_skewed

    # Only duplicate rows can skew a bucket. Collapse them to counts, then explode in blocks of ids.
    runs = bucketed.filter("_crowded").groupBy(*columns, "_cell", "_before").count()
    runs = runs.withColumn(
        "_before", col("_before") + _exclusive_running_count(bucket_window)
    )
    blocks = runs.selectExpr(
        "*", f"explode(sequence(_before + 1, _before + count, {cell_rows})) AS _first"
    ).repartition(df.sparkSession.sparkContext.defaultParallelism, "_first")
    ids = expr(
        f"explode(sequence(_first, least(_first + {cell_rows} - 1, _before + count)))"
    )
    return non_skewed.unionByName(blocks.select(ids.alias(key), *columns))


def _exclusive_running_count(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")
