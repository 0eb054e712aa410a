"""Command-line interface with one subcommand per job, each run against the warehouse at ``--root``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stumpline.plans.building import (
    DataTestResult,
    build_and_test,
    register_warehouse_views,
)
from stumpline.plans.cleaning import clean_day, clean_days, clean_files
from stumpline.plans.history import append_innings_history, append_match_history
from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.landing import land_files, land_polls
from stumpline.plans.loading import (
    compact,
    create_base_tables,
    import_base_table,
    load_clean_days,
)
from stumpline.plans.refreshing import (
    refresh_from_documents,
    refresh_from_polls,
    refresh_marts_and_test,
)
from stumpline.schemas import BASE_TABLES, GEOGRAPHY, POLL
from stumpline.session import build_session
from stumpline.sources.dataset import Dataset
from stumpline.sources.documents import stream_document_files, stream_landed_documents
from stumpline.sources.geography import default_geography
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming import live, stalls
from stumpline.streaming.loads import (
    start_cleaning,
    start_ingest,
    start_landing,
    start_refresh,
)
from stumpline.streaming.runner import read_poll_stream

_LIVE_VIEWS = {view.name: view for view in live.VIEWS}


def start_application() -> SparkSession:
    """Enable INFO logging for the package and return the active Spark session, creating one if needed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return SparkSession.getActiveSession() or build_session()


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write a DataFrame to a new Parquet directory, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _load_geography(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.geography:
        return warehouse.spark.read.schema(GEOGRAPHY).parquet(args.geography)
    return default_geography(warehouse.spark)


def _read_polls(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.schema(POLL).parquet(args.polls)


def _check_base_table_overwrite(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if not args.replace and any(
        warehouse.table(spec).folder.partitions() for spec in BASE_TABLES
    ):
        raise SystemExit(
            f"{warehouse.root} has base tables already; pass --replace to discard them"
        )


def _run_setup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    _check_base_table_overwrite(warehouse, args)
    create_base_tables(warehouse)


def _run_import(warehouse: Warehouse, args: argparse.Namespace) -> None:
    _check_base_table_overwrite(warehouse, args)
    exported = Dataset(warehouse.spark, args.folder)
    for spec in BASE_TABLES:
        import_base_table(warehouse, spec, exported.base(spec))


def _run_land(warehouse: Warehouse, args: argparse.Namespace) -> None:
    land_polls(warehouse, _read_polls(warehouse, args))


def _run_land_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    land_files(warehouse, args.folder)


def _run_clean(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if args.files:
        clean_files(warehouse, args.files)
    elif args.all_days:
        clean_days(warehouse)
    else:
        clean_day(warehouse, args.run_date)


def _run_stream_clean(warehouse: Warehouse, args: argparse.Namespace) -> None:
    documents = (
        stream_document_files(warehouse.spark, args.files)
        if args.files
        else stream_landed_documents(warehouse)
    )
    queries = start_cleaning(warehouse, documents, args.every)
    # Poll each query in turn so that a failure in any of them is raised.
    while not all([query.awaitTermination(1) for query in queries]):
        continue


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    load_clean_days(warehouse, through=args.through)


def _run_ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    ingest_polls(warehouse, _read_polls(warehouse, args))


def _run_history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    append_match_history(warehouse, _read_polls(warehouse, args))
    append_innings_history(warehouse, _read_polls(warehouse, args))


def _run_build(warehouse: Warehouse, args: argparse.Namespace) -> DataTestResult:
    return build_and_test(warehouse, _load_geography(warehouse, args), args.as_of)


def _run_renew(warehouse: Warehouse, args: argparse.Namespace) -> DataTestResult:
    return refresh_marts_and_test(
        warehouse, _load_geography(warehouse, args), args.as_of
    )


def _run_refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataTestResult:
    if args.polls:
        return refresh_from_polls(
            warehouse,
            _read_polls(warehouse, args),
            _load_geography(warehouse, args),
            args.as_of,
        )
    return refresh_from_documents(
        warehouse, _load_geography(warehouse, args), args.as_of
    )


def _run_compact(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    compact(warehouse)


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    polls = read_poll_stream(warehouse.spark, args.folder, args.max_bytes)
    if args.job == "refresh":
        query = start_refresh(
            warehouse, polls, _load_geography(warehouse, args), args.as_of, args.every
        )
    elif args.job == "land":
        query = start_landing(warehouse, polls, args.every)
    elif args.job == "ingest":
        query = start_ingest(warehouse, polls, every=args.every)
    elif args.job == stalls.NAME:
        query = stalls.start_stall_watch(warehouse, polls, args.every)
    else:
        query = _LIVE_VIEWS[args.job].start(warehouse, polls, args.every)
    query.awaitTermination()


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    register_warehouse_views(warehouse, args.as_of)
    write_or_show(warehouse.spark.sql(args.statement), args.output)


_ARGUMENTS = {
    "folder": {"help": "the folder to read"},
    "polls": {"help": "a Parquet table of polls"},
    "job": {"choices": ["refresh", "land", "ingest", stalls.NAME, *_LIVE_VIEWS]},
    "statement": {"help": "SQL over the base tables and models"},
    "--polls": {
        "help": "a Parquet table of polls to ingest, instead of taking up the landed documents"
    },
    "--files": {
        "help": "dated folders with one JSON file per document, instead of the landed documents"
    },
    "--replace": {
        "action": "store_true",
        "help": "discard the base tables if they hold rows",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day to clean (default: today in India)",
    },
    "--all-days": {
        "action": "store_true",
        "help": "clean every day that has raw documents",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "the last run date to load (default: all)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "open matches before this day are outdated (default: today)",
    },
    "--geography": {"help": "a Parquet city lookup (default: the built-in one)"},
    "--every": {
        "help": "an interval such as '30 minutes' (default: stop when caught up)"
    },
    "--max-bytes": {
        "type": int,
        "help": "work through a backlog in increments of about this size",
    },
    "--output": {
        "help": "a new folder for the whole answer as Parquet (default: show its first rows)"
    },
}

# Name, handler, help text and arguments of each subcommand.
_COMMANDS = (
    ("setup", _run_setup, "create both base tables empty", ("--replace",)),
    (
        "import",
        _run_import,
        "create both base tables from exported ones",
        ("folder", "--replace"),
    ),
    ("land", _run_land, "land each feed's last valid poll of each day", ("polls",)),
    ("land-files", _run_land_files, "land JSON files from dated folders", ("folder",)),
    (
        "clean",
        _run_clean,
        "flatten raw documents into the clean folders",
        ("--run-date", "--all-days", "--files"),
    ),
    (
        "stream-clean",
        _run_stream_clean,
        "flatten each document once, as it arrives",
        ("--files", "--every"),
    ),
    ("load", _load, "upsert the clean folders that are due", ("--through",)),
    ("ingest", _run_ingest, "validate, land, clean and upsert polls", ("polls",)),
    (
        "history",
        _run_history,
        "keep every state of every match and innings that polls show",
        ("polls",),
    ),
    (
        "build",
        _run_build,
        "rebuild the marts and run the data tests",
        ("--as-of", "--geography"),
    ),
    (
        "renew",
        _run_renew,
        "renew the mart rows that loads have touched, and test",
        ("--as-of", "--geography"),
    ),
    (
        "refresh",
        _run_refresh,
        "take new documents or polls through to the marts",
        ("--polls", "--as-of", "--geography"),
    ),
    ("compact", _run_compact, "rewrite the match table with one row per merge key", ()),
    (
        "stream",
        _run_stream,
        "follow arriving polls",
        ("job", "folder", "--every", "--max-bytes", "--as-of", "--geography"),
    ),
    (
        "sql",
        _run_sql,
        "answer SQL over the published names",
        ("statement", "--as-of", "--output"),
    ),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stumpline", description="Run a job on a cricket warehouse."
    )
    parser.add_argument(
        "--root",
        required=True,
        help="the warehouse folder, on storage that all executors share",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, summary, arguments in _COMMANDS:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a data test failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    test_result = args.run(Warehouse(start_application(), args.root), args)
    return 1 if test_result and not test_result.passed else 0
