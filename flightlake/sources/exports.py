"""Export plain Parquet datasets to fixed paths for dashboards and other downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlake.schemas import project_schema
from flightlake.sources.files import SharedPath
from flightlake.sources.literals import create_literal_df
from flightlake.sources.routing import write_routed
from flightlake.sources.scratch import new_scratch_path
from flightlake.sources.store import read_parquet_paths


class ExportFolder:
    """A directory that stores each table as ``<table>.parquet``, also usable as a data directory.

    Tables are staged under ``_drafts`` and renamed into place once fully written. Previous
    versions are moved to ``_replaced`` and never deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, str(root)).uri()

    @classmethod
    def for_job(
        cls, spark: SparkSession, job: str, target: str | None = None
    ) -> ExportFolder:
        """Open the export directory at ``target``, defaulting to a new scratch directory."""
        return cls(spark, target or new_scratch_path(spark, job))

    def path(self, table: str) -> str:
        """Return the table's fixed output path."""
        return f"{self.root}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table has been published."""
        return SharedPath(self.spark, self.path(table)).exists()

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the current table, inferring the schema from its files if none is given."""
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        return read_parquet_paths(self.spark, [self.path(table)], schema)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        staging_path = self._new_draft()
        df.write.parquet(staging_path)
        self._put_in_place(table, staging_path)
        return self.read(table, df.schema)

    def route(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
        keep_if_empty: str | None = None,
    ) -> dict[str, int]:
        """Overwrite multiple tables in one pass (see ``write_routed``) and return their row counts.

        The table named by ``keep_if_empty`` retains its existing data if it receives no rows.
        """
        results = write_routed(
            df, destination, table_columns, self._new_draft(), partition_by
        )
        for table, (path, row_count) in results.items():
            if row_count:
                self._put_in_place(table, path)
            elif not (table == keep_if_empty and self.has(table)):
                schema = project_schema(df.schema, table_columns[table])
                self.publish(table, create_literal_df(self.spark, [], schema))
        return {table: row_count for table, (_, row_count) in results.items()}

    def _new_draft(self) -> str:
        return f"{self.root}/_drafts/{uuid4().hex}"

    def _put_in_place(self, table: str, staging_path: str) -> None:
        if self.has(table):
            backup_path = f"{self.root}/_replaced/{table}-{uuid4().hex}"
            SharedPath(self.spark, self.path(table)).move_to(backup_path)
        SharedPath(self.spark, staging_path).move_to(self.path(table))
