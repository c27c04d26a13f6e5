"""Exactly-once ingestion of delivered CSV lines into a typed flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from flightlake import schemas
from flightlake.sources.delimited import (
    is_accepted,
    is_rejected,
    parse_flight_lines,
    with_reject_reason,
)
from flightlake.streaming.sinks import get_append_sink_path, start

_INGEST_SCHEMA = StructType(
    [
        *schemas.FLIGHT_LINES,
        *schemas.FLIGHTS,
        StructField("verdict", StringType()),
        StructField("reason", StringType()),
    ]
)


def start_csv_ingest(
    lines: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that parses CSV lines as they arrive.

    Accepted and rejected rows are partitions of one output, so they are parsed once and committed
    together. The file sink's metadata log hides files from uncommitted batches.
    """
    parsed_df = with_reject_reason(parse_flight_lines(lines))
    writer = parsed_df.writeStream.format("parquet").option(
        "path", get_append_sink_path(job_dir)
    )
    return start(writer.partitionBy("verdict"), job_dir, every)


def read_ingested_flights(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the typed flights ingested so far, with their source file name and delivery time."""
    accepted_df = (
        spark.read.schema(_INGEST_SCHEMA)
        .parquet(get_append_sink_path(job_dir))
        .filter(is_accepted())
    )
    return accepted_df.select("file_name", "delivered_at", *schemas.FLIGHTS.names)


def read_quarantined_lines(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the lines rejected so far, with their rejection reason."""
    rejected_df = (
        spark.read.schema(_INGEST_SCHEMA)
        .parquet(get_append_sink_path(job_dir))
        .filter(is_rejected())
    )
    return rejected_df.select(*schemas.FLIGHT_LINES.names, "reason")
