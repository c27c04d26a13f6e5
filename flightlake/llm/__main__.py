"""Apply a corpus operator to a data directory and write the result to a new Parquet directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from flightlake.llm import queries
from flightlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="python -m flightlake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir")
            subparser.add_argument("output")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
