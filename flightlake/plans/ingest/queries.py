"""Queries that ingest, stage and merge delivered files, and return the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.jobs.redelivery import DELIVERY_KEY, apply_deliveries, file_summary
from flightlake.jobs.staging import stage_archives
from flightlake.sources.archives import read_archive_lines
from flightlake.sources.exports import ExportFolder
from flightlake.sources.scratch import materialize
from flightlake.sources.store import TableStore
from flightlake.sources.tables import STAGED_FLIGHTS_TABLE, read_table


def staging_append(
    spark: SparkSession, data_dir: str, target: str | None = None, appends: int = 2
) -> DataFrame:
    """Append the analysis columns from new ZIP archives to the staging table and return it."""
    store = TableStore.for_job(spark, "staging_append", target)
    stage_archives(read_table(spark, data_dir, "flight_archives"), store, appends)
    return store.read(STAGED_FLIGHTS_TABLE)


def redelivered_file_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each file's first delivery, merge its redeliveries, and return a summary per file."""
    lines = read_table(spark, data_dir, "flight_lines")
    first_deliveries = materialize(
        lines.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    )
    store = TableStore.for_job(spark, "redelivered_file_merge", target)
    apply_deliveries(lines.join(first_deliveries, DELIVERY_KEY, "left_semi"), store)
    apply_deliveries(lines.join(first_deliveries, DELIVERY_KEY, "left_anti"), store)
    return file_summary(store)
