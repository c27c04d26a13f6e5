"""Publish Parquet tables atomically so that an interrupted job never exposes partial results.

Plain Parquet has no transactions: an overwrite deletes the old table before the new one exists.
Jobs therefore write to new directories and commit by adding a small manifest that lists each
table's directories. Readers use the latest manifest, so they see all of a commit or none of it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from flightlake.schemas import project_schema
from flightlake.session import run_concurrently
from flightlake.sources.files import SharedPath
from flightlake.sources.literals import create_literal_df
from flightlake.sources.routing import write_routed
from flightlake.sources.scratch import new_scratch_path, write_parquet

log = logging.getLogger(__name__)


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet files or directories into one DataFrame with the given schema."""
    if not paths:
        return create_literal_df(spark, [], schema)
    df = spark.read.schema(schema).parquet(*paths)
    # Spark puts partition columns last, regardless of their position in the schema.
    return df if df.columns == schema.names else df.to(schema)


@dataclass
class _Manifest:
    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, dict[str, int]] = field(default_factory=dict)
    stream_position: int = -1

    def schema(self, table: str) -> StructType:
        if table not in self.schemas:
            raise KeyError(f"no table {table!r}; the store has {sorted(self.schemas)}")
        return StructType.fromJson(self.schemas[table])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_parquet_paths(
            spark, self.folders.get(table, []), self.schema(table)
        )


class Commit:
    """A set of changes published atomically. ``rows`` counts the rows written to each table."""

    def __init__(self, spark: SparkSession, root: str, manifest: _Manifest) -> None:
        self._spark = spark
        self._root = root
        self._manifest = manifest
        self.rows: dict[str, int] = {}

    def read(self, table: str) -> DataFrame:
        """Read a table, including this commit's pending changes."""
        return self._manifest.read(self._spark, table)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it doesn't already exist."""
        if table not in self._manifest.schemas:
            self._define(table, schema, [])

    def clone(self, table: str, paths: Sequence[str], schema: StructType) -> None:
        """Create a shallow clone of existing Parquet data. The source files are never modified."""
        self._define(
            table, schema, [SharedPath(self._spark, path).uri() for path in paths]
        )

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add any missing columns to the table's schema. They are null for existing rows."""
        schema = self._manifest.schema(table)
        missing_columns = [
            column for column in columns if column.name not in schema.names
        ]
        self._define(
            table,
            StructType(schema.fields + missing_columns),
            self._manifest.folders[table],
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``."""
        self._define(table, df.schema, [self._write(table, df, partition_by)])

    def replace_all(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple independent tables concurrently."""
        run_concurrently(
            self._spark, *(partial(self.replace, *item) for item in table_dfs.items())
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append to an unpartitioned table, creating it if needed, and return the written rows."""
        self.create(table, df.schema)
        schema = self._manifest.schema(table)
        path = self._write(table, df.to(schema))
        self._manifest.folders[table].append(path)
        return read_parquet_paths(self._spark, [path], schema)

    def route(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> dict[str, DataFrame]:
        """Overwrite or append to multiple tables in one pass and return the rows written to each.

        See ``write_routed`` for ``destination`` and ``table_columns``.
        """
        results = write_routed(
            df, destination, table_columns, self._new_folder("routed")
        )
        written_dfs = {}
        for table, (path, row_count) in results.items():
            schema = project_schema(df.schema, table_columns[table]).toNullable()
            new_paths = [path] if row_count else []
            existing_paths = self._manifest.folders.get(table, []) if append else []
            self._define(table, schema, existing_paths + new_paths)
            self.rows[table] = self.rows.get(table, 0) + row_count
            written_dfs[table] = read_parquet_paths(self._spark, new_paths, schema)
        return written_dfs

    def rewrite_parts(
        self,
        table: str,
        partition_expr: Column,
        partition_values: Sequence[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite selected partitions of a table partitioned by the integer ``partition_expr``.

        ``transform`` receives the rows of the partitions in ``partition_values``. It must return
        rows for each of those partitions and for no others.
        """
        schema = self._manifest.schema(table)
        suffixes = tuple(f"/part={value}" for value in partition_values)
        affected_paths = [
            path for path in self._manifest.folders[table] if path.endswith(suffixes)
        ]
        unchanged_paths = [
            path for path in self._manifest.folders[table] if path not in affected_paths
        ]
        output_path = self._new_folder(table)
        updated_df = transform(
            read_parquet_paths(self._spark, affected_paths, schema)
        ).withColumn("part", partition_expr)
        write_parquet(updated_df.hint("rebalance", "part"), output_path, ["part"])
        self._define(
            table,
            schema,
            unchanged_paths + [output_path + suffix for suffix in suffixes],
        )

    def forget_batches(self) -> None:
        """Clear the batch history. Use once the rows from those batches have been overwritten."""
        self._manifest.batches.clear()

    def _define(self, table: str, schema: StructType, paths: list[str]) -> None:
        self._manifest.schemas[table] = schema.toNullable().jsonValue()
        self._manifest.folders[table] = paths

    def _new_folder(self, prefix: str) -> str:
        return f"{self._root}/data/{prefix}-{uuid4().hex}"

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        path = self._new_folder(table)
        metrics = write_parquet(df, path, partition_by, rows=count("*"))
        self.rows[table] = self.rows.get(table, 0) + metrics["rows"]
        return path


class TableStore:
    """A directory of named Parquet tables that supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, str(root)).uri()
        names = SharedPath(spark, f"{self.root}/manifests").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._version = max(versions, default=0)

    @classmethod
    def for_job(
        cls, spark: SparkSession, job: str, target: str | None = None
    ) -> TableStore:
        """Open the store at ``target``, defaulting to a new scratch directory."""
        return cls(spark, target or new_scratch_path(spark, job))

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(self._latest().schemas)

    def read(self, table: str) -> DataFrame:
        """Read the table's latest snapshot. Later commits don't affect the returned DataFrame."""
        return self._latest().read(self.spark, table)

    def folders(self, table: str) -> list[str]:
        """Return the table's current Parquet directories, for use by external tools."""
        return self._latest().folders[table]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites or unfinished jobs. They are never auto-deleted."""
        active_paths = [
            path for paths in self._latest().folders.values() for path in paths
        ]
        data_dir = f"{self.root}/data"
        existing_paths = (
            f"{data_dir}/{name}" for name in SharedPath(self.spark, data_dir).names()
        )
        return [
            path
            for path in existing_paths
            if not any(active.startswith(path) for active in active_paths)
        ]

    def batches(self) -> dict[str, dict[str, int]]:
        """Return the per-table row counts and metadata of each committed batch."""
        return self._latest().batches

    def stream_position(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._latest().stream_position

    @contextmanager
    def commit(
        self,
        batch: str | None = None,
        stream_position: int | None = None,
        **metadata: int,
    ) -> Iterator[Commit]:
        """Atomically publish the changes made in a ``with`` block, unless the block raises.

        ``batch``, its ``metadata`` and ``stream_position`` are committed with the data, so that a
        restarted job can identify work that has already completed.
        """
        manifest = self._latest()
        commit = Commit(self.spark, self.root, manifest)
        yield commit
        manifest.version += 1
        if batch is not None:
            manifest.batches[batch] = commit.rows | metadata
        if stream_position is not None:
            manifest.stream_position = stream_position
        self._manifest_file(manifest.version).create_text(json.dumps(asdict(manifest)))
        log.info(
            "%s is at version %d; rows written: %s",
            self.root,
            manifest.version,
            commit.rows,
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table and return a DataFrame backed by the written files."""
        with self.commit() as commit:
            commit.replace(table, df)
        return commit.read(table)

    def _latest(self) -> _Manifest:
        version = self._version
        while self._manifest_file(version + 1).exists():
            version += 1
        self._version = version
        if not version:
            return _Manifest()
        return _Manifest(**json.loads(self._manifest_file(version).read_text()))

    def _manifest_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/manifests/{version:012d}.json")
