"""Read text from ZIP archives without extracting them to disk.

ZIP archives are not splittable, so each is decompressed by a single task. That task only splits the
text into line-aligned blocks, which are repartitioned to parallelize the far more expensive parsing.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer, split
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLIGHTS_MEMBER = "flights.csv"

# Error codes reported in the ``problem`` column.
DAMAGED_ARCHIVE = "damaged_archive"
MISSING_MEMBER = "missing_member"

_BLOCK_BYTES = 1 << 20

_BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_name": pa.string(),
        "problem": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)

# Raised by the standard library for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ZIP files under ``path``. Only metadata is read, so there is no file size limit."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option("pathGlobFilter", "*.[zZ][iI][pP]").load(str(path))
    return files_df.selectExpr(
        "xxhash64(path) AS archive_id", "_metadata.file_path AS archive_name"
    )


def read_archive_lines(
    archives_df: DataFrame, member: str = FLIGHTS_MEMBER
) -> DataFrame:
    """Read ``member`` from each archive, returning one row per line.

    ``archives_df`` has ``archive_id``, ``archive_name`` and optionally ``zip_bytes``. Without
    ``zip_bytes``, the archive is streamed from the URI in ``archive_name``. The result adds
    ``line_no`` and ``line_text``. An archive that is corrupt or lacks the member produces a single
    row with ``problem`` set and null line columns.
    """
    return (
        archives_df.mapInArrow(
            partial(_unzip_batches, member=member), from_arrow_schema(_BLOCK_SCHEMA)
        )
        .repartition("archive_id", "first_line_no")
        .select("*", posexplode_outer(split("text", "\n")).alias("offset", "line_text"))
        .selectExpr(
            "archive_id",
            "archive_name",
            "problem",
            "first_line_no + offset AS line_no",
            "line_text",
        )
    )


def _unzip_batches(
    batches: Iterator[pa.RecordBatch], member: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.to_pylist():
            metadata = {name: archive[name] for name in ("archive_id", "archive_name")}
            with _open_archive(archive) as source:
                for block in _read_line_blocks(source, member):
                    yield pa.RecordBatch.from_pylist([metadata | block], _BLOCK_SCHEMA)


def _open_archive(archive: dict) -> IO[bytes]:
    if "zip_bytes" in archive:
        return io.BytesIO(archive["zip_bytes"])
    file_system, path = FileSystem.from_uri(
        archive["archive_name"].replace("s3a://", "s3://", 1)
    )
    return file_system.open_input_file(path)


def _read_line_blocks(source: IO[bytes], member: str) -> Iterator[dict]:
    if error_code := _find_archive_error(source, member):
        yield {"problem": error_code}
        return
    line_no = 1
    with zipfile.ZipFile(source) as archive, archive.open(member) as stream:
        while block := stream.read(_BLOCK_BYTES) + stream.readline():
            lines = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
            text = lines.decode(
                "utf-8-sig" if line_no == 1 else "utf-8", errors="replace"
            )
            yield {"first_line_no": line_no, "text": text}
            line_no += block.count(b"\n")


def _find_archive_error(source: IO[bytes], member: str) -> str | None:
    """Return an error code or None, reading the whole member to verify its checksum up front."""
    # For a remote file an OSError may be transient, so let it propagate and trigger a task retry.
    corruption_errors = (
        (*_CORRUPT_ARCHIVE_ERRORS, OSError)
        if isinstance(source, io.BytesIO)
        else _CORRUPT_ARCHIVE_ERRORS
    )
    try:
        with zipfile.ZipFile(source) as archive:
            if member not in archive.namelist():
                return MISSING_MEMBER
            with archive.open(member) as stream:
                while stream.read(_BLOCK_BYTES):
                    pass
    except corruption_errors:
        return DAMAGED_ARCHIVE
    return None
