"""The command line: run a named query, or one of the jobs that fill and maintain a store."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flightlake.jobs import (
    database,
    incremental,
    landing,
    maintenance,
    resumable,
    warehouse,
)
from flightlake.jobs.staging import stage_archives
from flightlake.plans.registry import discover_queries
from flightlake.session import build_session
from flightlake.sources.archives import FLIGHTS_MEMBER, list_archives
from flightlake.sources.catalog import append_table, ensure_table, query_store
from flightlake.sources.exports import ExportFolder
from flightlake.sources.jdbc import Database
from flightlake.sources.store import TableStore
from flightlake.sources.tables import read_flights, read_table

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flightlake").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positionals:
            command.add_argument(argument)
        return command

    add_command("list", _list_queries)
    query = add_command("query", _run_query, "name", "data_dir")
    query.add_argument(
        "--target", help="where a query that writes tables keeps them between runs"
    )
    for command in query, add_command("sql", _run_sql, "store", "statement"):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
    land_csv = add_command("land-csv", _land_csv, "flights", "target")
    land_archives = add_command("land-archives", _land_archives, "archives", "target")
    for command in land_archives, add_command("stage", _stage, "archives", "store"):
        command.add_argument(
            "--member",
            default=FLIGHTS_MEMBER,
            help="the flight file's name inside each archive",
        )
    load = add_command("load", _load, "flights", "airlines", "store")
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail if a carrier or airport cannot be matched",
    )
    for command in land_csv, load:
        command.add_argument(
            "--by-position",
            action="store_true",
            help="assume the standard order of columns",
        )
    add_command("load-batches", _load_batches, "data_dir", "store").add_argument(
        "--batches", type=int, default=12
    )
    add_command("append", _append, "data_dir", "store")
    add_command("enrich", _enrich, "store")
    add_command("repair", _repair, "store")
    add_command("remove-replays", _remove_replays, "store")
    add_command(
        "to-catalog", _to_catalog, "store", "table", "catalog_table", "location"
    )
    add_command("publish", _publish, "store", "jdbc_url")
    add_command("folders", _list_folders, "store")
    return parser


def _list_queries(_: Arguments) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: Arguments) -> None:
    """Run a named query over a data folder or a store."""
    query = discover_queries().get(arguments.name)
    if query is None:
        raise SystemExit(f"no query is named {arguments.name!r}; see 'flightlake list'")
    options = {"target": arguments.target} if arguments.target else {}
    if options and "target" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} takes no target; use --output to save its result"
        )
    _output_result(query(build_session(), arguments.data_dir, **options), arguments)


def _run_sql(arguments: Arguments) -> None:
    """Run Spark SQL over the tables of a store."""
    _output_result(query_store(_open_store(arguments), arguments.statement), arguments)


def _land_csv(arguments: Arguments) -> None:
    """Convert flight CSV files to typed Parquet."""
    land_files = (
        landing.land_csv_files if arguments.by_position else landing.land_by_header
    )
    print(
        land_files(arguments.flights, ExportFolder(build_session(), arguments.target))
    )


def _land_archives(arguments: Arguments) -> None:
    """Convert zipped flight CSV files to typed Parquet."""
    exports = ExportFolder(build_session(), arguments.target)
    archives = list_archives(exports.spark, arguments.archives)
    print(landing.land_archives(archives, exports, arguments.member))


def _stage(arguments: Arguments) -> None:
    """Append the analysis columns of new zipped flight files to a store's staging table."""
    store = _open_store(arguments)
    stage_archives(
        list_archives(store.spark, arguments.archives), store, member=arguments.member
    )


def _load(arguments: Arguments) -> None:
    """Load flight and airline CSV files into a star schema."""
    options = {
        "allow_unknown": not arguments.strict,
        "by_header": not arguments.by_position,
    }
    paths = arguments.flights, arguments.airlines
    print(warehouse.load_csv_files(*paths, _open_store(arguments), **options))


def _load_batches(arguments: Arguments) -> None:
    """Load typed flights in committed batches; run it again to resume."""
    store = _open_store(arguments)
    flights = read_flights(store.spark, arguments.data_dir)
    airlines = read_table(store.spark, arguments.data_dir, "airlines")
    resumable.load_in_batches(flights, airlines, store, arguments.batches)
    print(store.batches())


def _append(arguments: Arguments) -> None:
    """Append typed flights to a loaded star schema."""
    store = _open_store(arguments)
    ids, added = incremental.append_flights(
        read_flights(store.spark, arguments.data_dir), store
    )
    print(f"{len(ids)} facts {'added' if added else 'were there already'}")


def _enrich(arguments: Arguments) -> None:
    """Fill the derived columns of the fact table."""
    print(maintenance.enrich_warehouse(_open_store(arguments)))


def _repair(arguments: Arguments) -> None:
    """Collapse repeated dimension rows and repoint their facts."""
    maintenance.deduplicate_dimensions(_open_store(arguments))


def _remove_replays(arguments: Arguments) -> None:
    """Quarantine the batches of facts that a restarted load inserted again."""
    print(maintenance.remove_replayed_facts(_open_store(arguments)))


def _to_catalog(arguments: Arguments) -> None:
    """Append a store's table to a table of Spark's catalog, which is created or widened to fit."""
    df = _open_store(arguments).read(arguments.table)
    ensure_table(
        df.sparkSession, arguments.catalog_table, df.schema, arguments.location
    )
    append_table(df, arguments.catalog_table)


def _publish(arguments: Arguments) -> None:
    """Copy the star schema to a relational database."""
    store = _open_store(arguments)
    target = Database(store.spark, arguments.jdbc_url)
    print(database.publish_star(warehouse.read_star(store), target))


def _list_folders(arguments: Arguments) -> None:
    """List the Parquet folders of each table of a store, and those no longer in use."""
    store = _open_store(arguments)
    for table in store.tables():
        for folder in store.folders(table):
            print(f"{table}\t{folder}")
    for folder in store.unused_folders():
        print(f"(unused)\t{folder}")


def _open_store(arguments: Arguments) -> TableStore:
    return TableStore(build_session(), arguments.store)


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
