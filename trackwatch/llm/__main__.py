"""Run one of the corpus queries on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from trackwatch.llm import queries
from trackwatch.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m trackwatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "spark" in inspect.signature(query).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "tables", help="folder with one <table>.parquet per table"
            )
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
