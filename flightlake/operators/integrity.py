"""Star schema constraints, validated by query because Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull, lit

from flightlake.operators.dimensions import FACT_KEYS, Dimension
from flightlake.operators.keys import count_distinct_in_block, id_block


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table. ``key`` is its integer primary key: unique and non-null."""

    key: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


STAR_CONSTRAINTS = {
    "dim_airline": TableConstraints(
        "airline_id", unique=("code",), max_length={"code": 10, "description": 200}
    ),
    "dim_airport": TableConstraints(
        "airport_id",
        unique=("code",),
        not_null=("code",),
        max_length={"code": 10, "city_name": 100, "state_name": 100},
    ),
    "dim_date": TableConstraints(
        "date_id",
        unique=("full_date",),
        not_null=("year", "month", "day_of_month", "day_of_week", "full_date"),
    ),
    "dim_holiday": TableConstraints(
        "holiday_id",
        unique=("holiday_date",),
        not_null=("holiday_date", "month", "day", "description"),
        max_length={"description": 100},
    ),
    "fact_flights": TableConstraints("flight_id", not_null=tuple(FACT_KEYS)),
}


def count_violations(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, TableConstraints] = STAR_CONSTRAINTS,
) -> DataFrame:
    """Count ``violations`` of each rule on the given tables, including rules with none."""
    reports = [
        _count_table_violations(table, rules[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def find_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, Dimension] = FACT_KEYS
) -> DataFrame:
    """Find non-null foreign key values missing from their dimension, with a fact count for each.

    The fact table is scanned once and aggregated to distinct key values before the join.
    """
    referenced_keys = (
        tables["fact_flights"]
        .unpivot("flight_id", list(foreign_keys), "column_name", "missing_id")
        .filter("missing_id IS NOT NULL")
        .groupBy("column_name", "missing_id")
        .agg(expr("count(*) AS facts"), expr("min(flight_id) AS first_flight_id"))
    )
    dim_keys = [
        tables[dimension.table].selectExpr(
            f"'{column}' AS column_name", f"{dimension.key} AS missing_id"
        )
        for column, dimension in foreign_keys.items()
    ]
    return referenced_keys.join(
        reduce(DataFrame.union, dim_keys), ["column_name", "missing_id"], "left_anti"
    )


def _count_table_violations(table: DataFrame, rules: TableConstraints) -> DataFrame:
    key = rules.key
    checks = [
        (key, "unique", F.count(key) - count_distinct_in_block(key)),
        *(
            (name, "not_null", count_if(isnull(name)))
            for name in (key, *rules.not_null)
        ),
        *(
            (name, "length", expr(f"count_if(length({name}) > {limit})"))
            for name, limit in rules.max_length.items()
        ),
    ]
    partial_counts = [count.alias(f"{rule}_{name}") for name, rule, count in checks]
    totals = ", ".join(
        f"""struct('{name}' AS column_name, '{rule}' AS rule,
                   coalesce(sum({rule}_{name}), 0) AS violations)"""
        for name, rule, _ in checks
    )
    report = (
        table.groupBy(id_block(key))
        .agg(*partial_counts)
        .selectExpr(f"array({totals}) AS totals")
        .selectExpr("inline(totals)")
    )
    for name in rules.unique:
        duplicate_count = f"count({name}) - count(DISTINCT {name})"
        report = report.union(
            table.selectExpr(f"'{name}'", "'unique'", duplicate_count)
        )
    return report
