"""Resolve flight column positions from each CSV file's header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    btrim,
    col,
    concat,
    count_if,
    get,
    lit,
    lower,
    regexp_extract_all,
    repeat,
    size,
    transform,
    when,
)

from flightlake import schemas
from flightlake.sources.delimited import FIELD, judge_fields, split_fields
from flightlake.sources.scratch import materialize_with_metrics


class FileLayouts:
    """Per-file positions of the required ``columns`` (all 31 by default), from ``read_headers``.

    Matching ignores case and quotes. Extra columns are ignored, and duplicate names resolve to the
    first occurrence. A file missing any required column is rejected entirely.
    """

    def __init__(
        self, headers_df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        self._columns = list(columns or schemas.FLIGHTS.names)
        fields = regexp_extract_all(concat(lit(","), "line_text"), lit(f",({FIELD})"))
        header_names = transform(fields, lambda field: lower(btrim(field, lit('" '))))
        required = lit(self._columns)
        layouts_df = headers_df.withColumn("names", header_names).select(
            "file_name",
            size("names").alias("width"),
            transform(required, lambda name: array_position("names", name) - 1).alias(
                "places"
            ),
            array_except(required, "names").alias("missing_columns"),
        )
        self._is_usable = size("missing_columns") == 0
        self._layouts, metrics = materialize_with_metrics(
            layouts_df,
            widest=F.max(when(self._is_usable, col("width"))),
            refused=count_if(~self._is_usable),
        )
        self.refused_count: int = metrics["refused"]
        self._widest = metrics["widest"] or len(self._columns)

    def refused(self) -> DataFrame:
        """Return the ``file_name`` and ``missing_columns`` of each rejected file."""
        return self._layouts.filter(~self._is_usable).select(
            "file_name", "missing_columns"
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines like ``parse_flight_lines``, skipping those from rejected files.

        A line must have as many fields as its header. Lines are left-padded with empty fields to
        match the widest layout, so a single query plan can parse any number of layouts.
        """
        padding = self._widest - col("width")
        padded_line = concat(repeat(lit(","), padding), "line_text")
        field_names = [f"field_{position}" for position in range(self._widest)]
        split_df = (
            lines_df.join(self._layouts.filter(self._is_usable), "file_name")
            .select("*", split_fields(padded_line, field_names))
            .withColumn("fields", array(*field_names))
        )
        raw_columns = {
            f"raw_{name}": get("fields", (padding + col("places")[index]).cast("int"))
            for index, name in enumerate(self._columns)
        }
        is_header = f"lower(trim(raw_{self._columns[0]})) <=> '{self._columns[0]}'"
        return judge_fields(
            split_df.withColumns(raw_columns),
            lines_df.columns,
            self._columns,
            is_header,
        )
