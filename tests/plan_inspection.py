"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from flightlake.session import session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explain(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def find_oversized_codegen_methods(df: DataFrame) -> list[int]:
    """Return the sizes of codegen methods within Spark's limit but too large to JIT-compile."""
    spark = df.sparkSession
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(df.select("*"), "codegen")
        )
    assert method_sizes
    huge_method_limit = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    return [size for size in map(int, method_sizes) if 8000 < size <= huge_method_limit]
