"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from flightlake.session import session_settings
from flightlake.sources.files import SharedPath
from flightlake.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SAMPLES_PER_RANGE = 32


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Write a frame under ``spark.checkpoint.dir`` and read it back.

    The table outlives any executor and is removed when the application ends. The shuffle files
    that led to it are released at once. Spark knows its true size, so a join broadcasts it only
    under the session's threshold, and otherwise shuffles it and splits the other side's hot keys.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    SharedPath(spark, path).remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same or a null ID."""
    return F.struct(
        coalesce(col(id_col).cast("bigint"), lit(0)).alias("id"),
        xxhash64(isnull(id_col), isnull(text_col), text_col).alias("digest"),
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of any length from a single literal rather than one per element."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_range_bounds(df: DataFrame, key: Column, num_ranges: int) -> list[int]:
    """Return the lower bounds of up to ``num_ranges`` key ranges with roughly equal row counts.

    Unlike ``repartitionByRange``, this reads only the key and produces deterministic bounds.
    """
    keys = df.select(key.alias("key")).dropna()
    num_rows, min_key = keys.agg(count("*"), F.min("key")).first()
    if not num_rows:
        return []
    modulus = max(1, num_rows // (num_ranges * _SAMPLES_PER_RANGE))
    sample = keys.filter(pmod(xxhash64("key"), lit(modulus)) == 0).agg(
        collect_set("key")
    )
    sorted_keys = sorted({min_key, *sample.first()[0]})
    return sorted(
        {sorted_keys[len(sorted_keys) * i // num_ranges] for i in range(num_ranges)}
    )


def range_partition_id(key: Column, lower_bounds: list[int]) -> Column:
    """Binary search for the index of the last lower bound <= ``key``. Null keys map to 0."""
    bounds_array = long_array(lower_bounds)
    steps = [lit(1 << bit) for bit in range(len(lower_bounds).bit_length(), -1, -1)]
    return aggregate(
        array(*steps),
        lit(0),
        lambda acc, step: when(
            get(bounds_array, acc + step) <= key, acc + step
        ).otherwise(acc),
    )
