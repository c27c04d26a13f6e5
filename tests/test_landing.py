"""Test CSV and ZIP ingestion against a pure-Python reference. All corrupt inputs are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import os
import re
import zipfile
from datetime import datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from flightlake import schemas
from flightlake.jobs import redelivery
from flightlake.jobs.staging import stage_archives
from flightlake.plans.ingest import queries
from flightlake.sources.archives import read_archive_lines
from flightlake.sources.literals import create_literal_df
from tests.builders import HEADER, csv_line, make_csv_text, flight, zip_bytes
from tests.comparison import collect_sorted_rows
from tests.plan_inspection import explain


def reference_parse_line(line, columns=tuple(schemas.FLIGHTS.names)):
    """Return ``(status, values)`` for a CSV line, with ``values`` None unless it is accepted."""
    fields = next(csv.reader([line]), [])
    if not fields or fields[0] == "YEAR":
        return "skipped", None
    if len(fields) != len(schemas.FLIGHTS):
        return "wrong_field_count", None
    raw_values = dict(zip(schemas.FLIGHTS.names, fields, strict=True))
    values = []
    for name in columns:
        raw_value = raw_values[name]
        data_type = schemas.FLIGHTS[name].dataType
        if not raw_value or data_type == StringType():
            values.append(raw_value or None)
            continue
        int_match = re.fullmatch(r"(-?[0-9]+)(\.0+)?", raw_value)
        limit = 2**31 if data_type == IntegerType() else 2**63
        if not int_match or not -limit <= int(int_match[1]) < limit:
            return "bad_number", None
        values.append(int(int_match[1]))
    return "accepted", tuple(values)


def parse_accepted_rows(lines, columns=tuple(schemas.FLIGHTS.names)):
    return [
        row for _, row in (reference_parse_line(line, columns) for line in lines) if row
    ]


def reference_unzip_archives(data_dir):
    """Yield the ID, name, error (or None) and lines of each archive."""
    for archive in pq.read_table(f"{data_dir}/flight_archives.parquet").to_pylist():
        error, lines = None, []
        try:
            content = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])).read(
                "flights.csv"
            )
            lines = content.decode().splitlines()
        except zipfile.BadZipFile:
            error = "damaged_archive"
        except KeyError:
            error = "missing_member"
        yield archive["archive_id"], archive["archive_name"], error, lines


def make_lines_df(spark, lines):
    return create_literal_df(spark, enumerate(lines), "line_no int, line_text string")


def make_archives_df(spark, *contents):
    rows = [
        (archive_id, f"{archive_id}.zip", content)
        for archive_id, content in enumerate(contents)
    ]
    return create_literal_df(spark, rows, schemas.FLIGHT_ARCHIVES)


def test_large_zip_member_is_split_across_tasks_on_line_boundaries(spark):
    lines = [f"{line_no} é {'x' * 200}" for line_no in range(1, 25_001)]
    archive = zip_bytes({"big.txt": "\r\n".join(lines).encode() + b"\n\xff"})
    lines_df = read_archive_lines(make_archives_df(spark, archive), "big.txt")
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate([*lines, "�"], start=1)
    )


def test_incremental_staging_keeps_existing_rows_and_appends_only_new_archives(
    spark, store
):
    archive = zip_bytes({"flights.csv": make_csv_text([flight(nas_delay="?")])})
    for num_archives in (1, 3, 3):
        stage_archives(
            make_archives_df(spark, *[archive] * num_archives), store, appends=3
        )
        assert store.read("staged_flights").count() == num_archives


@pytest.mark.parametrize("order", [["old", "new"], ["new", "old", "new"]])
def test_apply_deliveries_is_order_independent_and_idempotent(spark, store, order):
    line_ids = count()

    def make_delivery(file_name, day, *lines):
        numbered_lines = enumerate([HEADER, *lines], start=1)
        return [
            (next(line_ids), file_name, datetime(2021, 1, day), *line)
            for line in numbered_lines
        ]

    old_line = csv_line(flight(arr_delay=1))
    new_line = csv_line(flight(arr_delay=2))
    batches = {
        "old": make_delivery("a", 1, old_line, old_line)
        + make_delivery("b", 1, old_line)
        + make_delivery("c", 1, old_line),
        "new": make_delivery("a", 2, new_line) + make_delivery("b", 2, "cut,off"),
    }
    for batch_name in order:
        lines_df = create_literal_df(spark, batches[batch_name], schemas.FLIGHT_LINES)
        redelivery.apply_deliveries(lines_df, store)

    expected = [("a", 2), ("c", 1)]
    assert (
        collect_sorted_rows(
            redelivery.read_current_flights(store), "file_name", "arr_delay"
        )
        == expected
    )
    assert collect_sorted_rows(
        store.read("rejected_lines"), "file_name", "line_no"
    ) == [("b", 2)]
    summary = collect_sorted_rows(redelivery.file_summary(store))
    redelivery.drop_replaced_rows(store)
    assert (
        collect_sorted_rows(store.read("delivered_flights"), "file_name", "arr_delay")
        == expected
    )
    assert collect_sorted_rows(redelivery.file_summary(store)) == summary
