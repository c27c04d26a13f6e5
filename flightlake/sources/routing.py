"""Write a large main table and small side outputs, such as a quarantine table, in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    from_json,
    inline,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType

from flightlake.schemas import project_schema
from flightlake.session import run_concurrently, session_defaults
from flightlake.sources.files import SharedPath
from flightlake.sources.scratch import write_parquet

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

_WRITE_SETTINGS = {
    # One open writer per partition directory lets a task stream its rows without sorting them.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
    # Casting many columns in one stage generates a method too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class WriteResult(NamedTuple):
    """A table's output directory and row count. The directory exists only if rows were written."""

    folder: str
    rows: int


def write_routed(
    df: DataFrame,
    destination: Column,
    table_columns: Mapping[str, Sequence[str]],
    path: str,
    partition_by: Sequence[str] = (),
) -> dict[str, WriteResult]:
    """Write each row to the table named by ``destination``, under the new directory ``path``.

    ``table_columns`` maps each table to the exact columns to write. The first entry is the main
    table; it must have a string column and is the only one partitioned. A write has a single
    schema, so side table rows are serialized as JSON in that column and deserialized afterwards.
    """
    main_table, *side_tables = table_columns
    payload_col = next(
        name
        for name in table_columns[main_table]
        if df.schema[name].dataType == StringType()
    )
    destination_col = col("destination")
    column_exprs = {
        name: when(destination_col == main_table, col(name))
        for name in (payload_col, *partition_by)
    }
    for table in side_tables:
        payload = to_json(struct(*table_columns[table]), _MICROSECOND_TIMESTAMP_OPTIONS)
        column_exprs[payload_col] = column_exprs[payload_col].when(
            destination_col == table, payload
        )
    routed_df = df.withColumn("destination", destination).withColumns(column_exprs)
    spark = df.sparkSession
    with session_defaults(spark, _WRITE_SETTINGS):
        row_counts = write_parquet(
            routed_df.select(*table_columns[main_table], destination_col),
            path,
            ["destination", *partition_by],
            **{table: count_if(destination_col == table) for table in table_columns},
        )

    def write_side_table(table: str) -> None:
        serialized = spark.read.schema(project_schema(df.schema, [payload_col]))
        serialized = serialized.parquet(
            f"{path}/destination={table}", recursiveFileLookup=True
        )
        record = from_json(
            payload_col,
            project_schema(df.schema, table_columns[table]),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        serialized.select(inline(array(record))).write.parquet(f"{path}/{table}")
        SharedPath(spark, f"{path}/destination={table}").remove_on_exit()

    run_concurrently(
        spark,
        *(
            partial(write_side_table, table)
            for table in side_tables
            if row_counts[table]
        ),
    )
    table_paths = {
        main_table: f"{path}/destination={main_table}",
        **{table: f"{path}/{table}" for table in side_tables},
    }
    return {
        table: WriteResult(table_paths[table], row_counts[table])
        for table in table_columns
    }
