"""Single-scan profiling of a table's shape, null counts and out-of-range time values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlake.functions.clock import is_out_of_range
from flightlake.functions.sql_text import identifier, string_literal
from flightlake.operators.cleaning import has_time_out_of_range
from flightlake.schemas import CLOCK_COLUMNS


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type with its row, null and non-null counts."""
    profile_structs = ", ".join(
        f"""struct({position} AS position,
                   {string_literal(field.name)} AS column_name,
                   {string_literal(field.dataType.simpleString())} AS data_type,
                   count(*) AS row_count,
                   count(*) - count({identifier(field.name)}) AS null_count,
                   count({identifier(field.name)}) AS non_null_count)"""
        for position, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({profile_structs}) AS entries").selectExpr(
        "inline(entries)"
    )


def compute_quality_metrics(
    flights: DataFrame, time_columns: Sequence[str] = CLOCK_COLUMNS
) -> DataFrame:
    """Return the count and share of rows with nulls, and with and without out-of-range times."""
    range_flags = {f"_bad_{name}": is_out_of_range(name) for name in time_columns}
    flagged = flights.withColumns(
        {**range_flags, "_bad_any": has_time_out_of_range(time_columns)}
    )
    checks = [
        *(("missing", name, f"{identifier(name)} IS NULL") for name in flights.columns),
        *(
            ("out_of_range", name, identifier(f"_bad_{name}"))
            for name in [*time_columns, "any"]
        ),
        ("consistent", "all", "NOT _bad_any"),
    ]
    metric_structs = ", ".join(
        f"""struct('{metric}' AS metric, {string_literal(name)} AS column_name,
                   count_if({condition}) AS row_count)"""
        for metric, name, condition in checks
    )
    return (
        flagged.selectExpr("count(*) AS total", f"array({metric_structs}) AS entries")
        .selectExpr("total", "inline(entries)")
        .selectExpr(
            "metric",
            "column_name",
            "row_count",
            "try_divide(row_count, total) AS share",
        )
    )
