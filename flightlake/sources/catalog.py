"""Manage typed Parquet tables in the Spark catalog and query a table store with SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from flightlake.functions.sql_text import identifier, string_literal
from flightlake.sources.files import SharedPath
from flightlake.sources.store import TableStore


def ensure_table(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> None:
    """Create a table and its database if they don't exist, and add any missing columns.

    The table is external: dropping it from the catalog leaves its files in ``location``.
    """
    database = table.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)}")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {_quote_qualified_name(table)} ({_format_column_ddl(schema)})
            USING parquet LOCATION {string_literal(SharedPath(spark, str(location)).uri())}"""
    )
    existing_columns = spark.table(table).columns
    if missing_columns := [
        column for column in schema if column.name not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(table)} ADD COLUMNS ({_format_column_ddl(missing_columns)})"
        )


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    df.to(df.sparkSession.table(table).schema).write.insertInto(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table created by ``ensure_table``, leaving its data files in place."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote_qualified_name(table)}")


def query_store(
    store: TableStore, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the store's current tables as temporary views and run a Spark SQL query."""
    for table in store.tables():
        store.read(table).createOrReplaceTempView(table)
    return store.spark.sql(sql, args=dict(parameters or {}))


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(identifier, name.split(".")))


def _format_column_ddl(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"{identifier(c.name)} {c.dataType.simpleString()}" for c in columns
    )
