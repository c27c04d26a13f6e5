"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from flightlake.session import is_local
from flightlake.sources.files import SharedPath


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, grouped by application."""
    app_id = spark.conf.get("spark.app.id")
    return f"{_get_checkpoint_root(spark).rstrip('/')}/flightlake-{app_id}/{prefix}-{uuid4().hex}"


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **measures: Column
) -> dict[str, Any]:
    """Write Parquet to a new directory and return the given aggregates, observed during the write."""
    if not measures:
        frame.write.partitionBy(list(partition_by)).parquet(path)
        return {}
    observation = Observation()
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    observed_df.write.partitionBy(list(partition_by)).parquet(path)
    return observation.get


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. Files are deleted on application exit.

    This truncates the lineage and gives Spark accurate size statistics: a join then broadcasts the
    DataFrame if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return materialize_with_metrics(frame)[0]


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics computed in the same pass."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    metrics = write_parquet(frame, path, **measures)
    SharedPath(spark, path).remove_on_exit()
    return spark.read.schema(frame.schema).parquet(path), metrics


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightlake-"))
    return sc.getCheckpointDir()
