"""List the built-in queries, or run one by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stumpline.cli import write_or_show, start_application
from stumpline.queries import analytics, audits, ingest, learning, models, streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (ingest, models, audits, analytics, streams, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """The command line of ``python -m stumpline.queries``; its help says what each query returns."""
    parser = argparse.ArgumentParser(
        prog="python -m stumpline.queries",
        description="Run a ready-made query over a folder of input tables.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the names below"
    )
    parser.add_argument("folder", help="the folder of input tables")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet (default: show its first rows)",
    )
    args = parser.parse_args(argv)
    write_or_show(QUERIES[args.query](start_application(), args.folder), args.output)
