"""Exact distribution statistics for integer measures such as minutes.

Every operator first counts the rows per distinct value. That aggregate combines map-side and yields
a few thousand rows per group regardless of flight count; later steps work on this frequency table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from flightlake.functions.sql_text import identifier
from flightlake.operators.ordering import reindex_by_labels
from flightlake.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Distance of the Tukey fences from Q1 and Q3, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def count_values(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Return the row count (``weight``) of each non-null ``value`` of the measure per group."""
    return (
        df.select(*keys, col(measure).alias("value"))
        .groupBy(*keys, "value")
        .agg(expr("count(value) AS weight"))
        .filter("weight > 0")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, standard deviation, min, max and interpolated quartiles per column."""
    unpivoted_df = df.select(posexplode(array(*columns)).alias("column_no", "cell"))
    counts_df = _with_cumulative_weights(
        count_values(unpivoted_df, "cell", "column_no"), ["column_no"]
    )
    with_mean_df = counts_df.withColumn("value", expr("double(value)")).withColumn(
        "mean", expr("sum(value * weight) OVER (PARTITION BY column_no) / total")
    )
    column_name = lit(list(columns))[col("column_no")].alias("column_name")
    summary_df = with_mean_df.groupBy("column_no").agg(
        column_name,
        expr("sum(weight) AS value_count"),
        expr("max(mean) AS mean"),
        expr(
            "sqrt(try_divide(sum(weight * pow(value - mean, 2)), sum(weight) - 1)) AS std_dev"
        ),
        expr("min(value) AS min_value"),
        *(_interpolated_quantile(p).alias(name) for name, p in QUARTILES.items()),
        expr("max(value) AS max_value"),
    )
    reindexed_df = reindex_by_labels(
        summary_df.drop("column_no"), "column_name", columns, ["value_count"]
    )
    return reindexed_df.drop("position")


def describe_by_statistic(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Transpose ``describe`` to one row per ``statistic`` and one column per input column."""
    unpivoted_df = describe(df, columns).unpivot(
        "column_name", None, "statistic", "figure"
    )
    return (
        unpivoted_df.groupBy("statistic")
        .pivot("column_name", list(columns))
        .max("figure")
    )


def compute_discrete_quantiles(
    df: DataFrame, measure: str, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``flights`` count and discrete (nearest-rank) quantiles."""
    quantile_aggs = [
        expr(f"min(value) FILTER (WHERE below + weight >= total * {probability})")
        .try_cast("int")
        .alias(name)
        for name, probability in quantiles.items()
    ]
    cumulative_df = _with_cumulative_weights(count_values(df, measure, *keys), keys)
    return cumulative_df.groupBy(*keys).agg(
        expr("sum(weight) AS flights"), *quantile_aggs
    )


def compute_histogram(df: DataFrame, measure: str, num_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge. Bins are assigned with integer arithmetic to avoid
    rounding errors at the edges. A constant measure gets a range of width 1 centred on its value.
    """
    with_bounds_df = count_values(df, measure).selectExpr(
        "*", "bigint(min(value) OVER ()) AS low", "bigint(max(value) OVER ()) AS high"
    )
    binned_df = with_bounds_df.selectExpr(
        "weight",
        "value = low AS is_lowest",
        "low - if(low = high, 0.5D, 0D) AS start",
        "greatest(high - low, 1) AS span",
        f"""if(low = high, {num_bins // 2}, least((value - low) * {num_bins} DIV (high - low), {num_bins - 1}))
            + 1 AS home""",
    )
    # Explode the minimum value's row across all bins so that empty bins appear in the output.
    explode_bins_sql = (
        f"explode(if(is_lowest, sequence(1, {num_bins}), array(int(home)))) AS bin"
    )
    return (
        binned_df.selectExpr("*", explode_bins_sql)
        .groupBy("bin")
        .agg(
            expr(f"max(start) + (bin - 1) * max(span) / {num_bins} AS lower_edge"),
            expr(f"max(start) + bin * max(span) / {num_bins} AS upper_edge"),
            expr("sum(if(bin = home, weight, 0)) AS flights"),
        )
    )


def estimate_kernel_density(
    df: DataFrame, measure: str, num_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density at evenly spaced points, using Scott's bandwidth.

    The result is empty unless the measure has at least two distinct values.
    """
    with_stats_df = count_values(df, measure).selectExpr(
        "value",
        "weight",
        "double(min(value) OVER ()) AS low",
        "double(max(value) OVER ()) AS high",
        "sum(weight) OVER () AS total",
        "sum(double(value) * weight) OVER () / sum(weight) OVER () AS mean",
    )
    std_dev_sql = (
        "sqrt(try_divide(sum(weight * pow(value - mean, 2)) OVER (), total - 1))"
    )
    grid_df = (
        with_stats_df.selectExpr("*", f"{std_dev_sql} * pow(total, -0.2D) AS bandwidth")
        .filter("low < high")
        # The global windows leave all values in one partition, so repartition before exploding.
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "value")
        .selectExpr("*", f"explode(sequence(1, {num_points})) AS point")
        .selectExpr("*", f"low + (point - 1) * (high - low) / {num_points - 1} AS x")
    )
    kernel_sql = (
        "exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    )
    return (
        grid_df.groupBy("point", "x", "bandwidth")
        .agg(expr(f"sum(weight / total * {kernel_sql}) AS density"))
        .selectExpr(
            "point",
            f"x AS {identifier(measure)}",
            "if(density < 1e-15, 0D, density) AS density",
            "bandwidth",
        )
    )


def compute_box_plot_stats(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count per key."""
    within_fences_sql = "value BETWEEN low_fence AND high_fence"
    return (
        _with_fences(count_values(df, measure, key), key)
        .groupBy(key)
        .agg(
            expr("sum(weight) AS flights"),
            *(expr(f"max({name}) AS {name}") for name in QUARTILES),
            expr(
                f"try_cast(min(value) FILTER (WHERE {within_fences_sql}) AS int) AS low_whisker"
            ),
            expr(
                f"try_cast(max(value) FILTER (WHERE {within_fences_sql}) AS int) AS high_whisker"
            ),
            expr(f"sum(if({within_fences_sql}, 0, weight)) AS outliers"),
        )
    )


def find_iqr_outliers(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Return rows outside their group's Tukey fences, with the ``side`` and ``fence`` crossed."""
    with_fences_df = _with_fences(count_values(df, measure, key), key)
    fences_df = materialize(
        with_fences_df.select(key, "low_fence", "high_fence").distinct()
    )
    measure_sql = identifier(measure)
    return (
        df.join(fences_df, key)
        .filter(f"{measure_sql} NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            *map(identifier, df.columns),
            f"if({measure_sql} < low_fence, 'low', 'high') AS side",
            f"if({measure_sql} < low_fence, low_fence, high_fence) AS fence",
        )
    )


def _with_cumulative_weights(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's ``total`` weight and the cumulative weight ``below`` each value."""
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "below": F.sum("weight").over(ordered_window) - col("weight"),
            "total": F.sum("weight").over(unbounded_window),
        }
    )


def _interpolated_quantile(probability: float) -> Column:
    """Return an aggregate that computes a linearly interpolated quantile from cumulative weights.

    The quantile is at position (n - 1) * probability in the sorted values. Linear interpolation
    equals the mean over the unit interval starting there, so each value is weighted by the overlap
    between its rank range and that interval.
    """
    position_sql = f"(total - 1) * double({probability})"
    overlap_sql = f"greatest(least(below + weight, {position_sql} + 1) - greatest(below, {position_sql}), 0)"
    return F.sum(expr(f"value * {overlap_sql}"))


def _with_fences(counts_df: DataFrame, key: str) -> DataFrame:
    group_window = Window.partitionBy(key)
    quartile_cols = {
        name: _interpolated_quantile(p).over(group_window)
        for name, p in QUARTILES.items()
    }
    return (
        _with_cumulative_weights(counts_df, [key])
        .withColumns(quartile_cols)
        .selectExpr(
            "*",
            f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS low_fence",
            f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS high_fence",
        )
    )
