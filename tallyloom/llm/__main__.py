"""Command-line interface for the corpus queries: ``python -m tallyloom.llm QUERY FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyloom.llm import queries
from tallyloom.session import build_session
from tallyloom.sources.filesystem import require_disjoint_paths
from tallyloom.sources.tables import write_table
from tallyloom.workspace import remove_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as a Parquet table."""
    parser = argparse.ArgumentParser(
        prog="tallyloom.llm", description="Text corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("folder", help="a corpus folder")
            subparser.add_argument(
                "output", help="a path without a complete table, for a Parquet table"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyloom {args.query.__name__}"
    )
    require_disjoint_paths(spark, args.folder, args.output)
    try:
        write_table(args.query(spark, args.folder), args.output)
    finally:
        remove_scratch(spark)


if __name__ == "__main__":
    main()
