"""Load the analysis columns of zipped flight files into a staging table for sampling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightlake import schemas
from flightlake.session import run_concurrently
from flightlake.sources.archives import FLIGHTS_MEMBER, read_archive_lines
from flightlake.sources.delimited import is_accepted, parse_flight_lines
from flightlake.sources.store import TableStore
from flightlake.sources.tables import STAGED_FLIGHTS_TABLE

STAGED_ARCHIVES = "staged_archives"

_ARCHIVE_KEY = ["archive_id", "archive_name"]


def stage_archives(
    archives: DataFrame,
    store: TableStore,
    appends: int = 1,
    member: str = FLIGHTS_MEMBER,
) -> None:
    """Append flights from unprocessed archives to the staging table, creating it if needed.

    Archives are split by id across up to ``appends`` commits. Each commit records its archives by
    id and name, so reruns and interruptions never stage an archive twice. Only the analysis columns
    are validated, so malformed values in other fields do not cause a flight to be rejected.
    """
    if STAGED_FLIGHTS_TABLE not in store.tables():
        with store.commit() as commit:
            commit.create(STAGED_FLIGHTS_TABLE, schemas.STAGING)
            commit.create(
                STAGED_ARCHIVES,
                schemas.project_schema(schemas.FLIGHT_ARCHIVES, _ARCHIVE_KEY),
            )
    new_archives = archives.join(store.read(STAGED_ARCHIVES), _ARCHIVE_KEY, "left_anti")
    for batch in _split_by_id_range(new_archives, appends):
        lines = (
            read_archive_lines(batch, member)
            .filter("problem IS NULL")
            .select("line_text")
        )
        flights = parse_flight_lines(lines, schemas.ANALYSIS_COLUMNS).filter(
            is_accepted()
        )
        with store.commit() as commit:
            run_concurrently(
                store.spark,
                partial(commit.append, STAGED_FLIGHTS_TABLE, flights),
                partial(commit.append, STAGED_ARCHIVES, batch),
            )


def _split_by_id_range(archives: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the archives into at most ``max_batches`` contiguous, non-overlapping id ranges."""
    min_id, max_id = archives.agg(F.min("archive_id"), F.max("archive_id")).collect()[0]
    if min_id is None:
        return []
    range_size = (max_id - min_id) // max_batches + 1
    return [
        archives.filter(
            col("archive_id").between(start, min(start + range_size - 1, max_id))
        )
        for start in range(min_id, max_id + 1, range_size)
    ]
