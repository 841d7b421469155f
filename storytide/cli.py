"""Trend analytics over polled feeds of stories and comments."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from storytide import catalog
from storytide.operators.capture import STORIES_PER_LISTING
from storytide.operators.trends import TOP_N
from storytide.plans.backfill import backfill
from storytide.plans.erasure import erase_deleted_comments
from storytide.plans.publish import get_configured_database, export_dataset, publish
from storytide.plans.rankings import read_poll_rankings
from storytide.plans.refresh import poll_cycle, refresh_all
from storytide.plans.retention import expire_silver, count_silver_rows_by_day
from storytide.schemas import BRONZE
from storytide.session import build_session
from storytide.sources.dataset import Dataset
from storytide.sources.inbox import Inbox
from storytide.sources.warehouse import Warehouse
from storytide.streaming.job import POLL_INTERVAL

MAX_DISPLAY_ROWS = 100


def _open_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    seed = Dataset(spark, arguments.seed) if arguments.seed else None
    return Warehouse(spark, arguments.warehouse, seed)


def _cycle(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Process the landed polls through all layers and show their rankings."""
    rankings_df = poll_cycle(
        spark,
        arguments.data_dir,
        arguments.warehouse,
        arguments.head,
        strict=arguments.strict,
    )
    return rankings_df.orderBy(
        "computed_at", "ranking", "rank", ascending=[False, True, True]
    )


def _refresh(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Refresh silver and gold from a dataset's bronze table and show row counts per poll."""
    dataset = Dataset(spark, arguments.data_dir)
    warehouse = Warehouse(spark, arguments.warehouse, dataset)
    # After an erasure the warehouse has its own copy of the dataset's bronze table.
    bronze_df = warehouse.seed_rows(BRONZE)
    refresh_all(
        warehouse, dataset.bronze if bronze_df is None else bronze_df, arguments.strict
    )
    return warehouse.refresh_log.read().orderBy("computed_at", ascending=False)


def _top(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show a poll's top keywords, stories and domains from the warehouse."""
    rankings_df = read_poll_rankings(
        Warehouse(spark, arguments.warehouse), arguments.poll, arguments.n
    )
    return rankings_df.orderBy("ranking", "rank")


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Compute the gold tables for every poll in the silver layer."""
    dataset = Dataset(spark, arguments.data_dir)
    backfill(Warehouse(spark, arguments.warehouse, dataset), dataset.polls)


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    job_class = catalog.discover_streams()[arguments.name]
    job = job_class(Inbox(spark, arguments.inbox), _open_warehouse(spark, arguments))
    job.start(None if arguments.once else arguments.every).awaitTermination()


def _print_superseded_dirs(warehouse: Warehouse) -> None:
    for directory in warehouse.superseded():
        print(f"No longer read, and yours to remove: {directory}")


def _expire(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Archive the silver rows that no later poll can use and show row counts per day."""
    warehouse = _open_warehouse(spark, arguments)
    expire_silver(warehouse)
    _print_superseded_dirs(warehouse)
    return count_silver_rows_by_day(warehouse).orderBy(
        "day", "table_name", ascending=[False, True]
    )


def _erase(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Erase the author and text of the comments that the site has deleted."""
    warehouse = _open_warehouse(spark, arguments)
    erased_df = erase_deleted_comments(warehouse)
    _print_superseded_dirs(warehouse)
    return erased_df.orderBy("deleted_at", "comment_id", ascending=[False, True])


def _publish(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load a warehouse's silver and gold tables into the configured database."""
    return publish(
        _open_warehouse(spark, arguments),
        get_configured_database(spark),
        arguments.since,
    )


def _export(spark: SparkSession, arguments: Namespace) -> None:
    """Copy the configured database's silver tables into a new dataset."""
    export_dataset(get_configured_database(spark), arguments.data_dir)


def _run(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Run one job over a dataset, and show or save its result."""
    result_df = catalog.discover_jobs()[arguments.name](spark, arguments.data_dir)
    if arguments.output is None:
        return result_df
    result_df.write.parquet(arguments.output)
    return None


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise ArgumentTypeError(
            "expected a time with a zone, such as 2026-08-20T12:00Z"
        )
    return timestamp


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="storytide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` knows.")
    describe_parser = subparsers.add_parser(
        "describe", help="Say what a job returns and what it is for."
    )

    def add_command(name: str, action: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.add_argument(
            "--conf", type=_parse_setting, action="append", help="a Spark NAME=VALUE"
        )
        subparser.set_defaults(action=action)
        return subparser

    data_help = "folder of input tables"
    warehouse_help = "folder of the written tables"
    seed_help = (
        "dataset with the silver tables and stopwords that the warehouse starts from"
    )

    run_parser = add_command("run", _run)
    for job_parser in (describe_parser, run_parser):
        job_parser.add_argument(
            "name",
            choices=catalog.discover_jobs(),
            metavar="name",
            help="a job; see `list`",
        )
    run_parser.add_argument("data_dir", help=data_help)
    run_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )

    cycle_parser = add_command("cycle", _cycle)
    refresh_parser = add_command("refresh", _refresh)
    for batch_parser in (
        cycle_parser,
        refresh_parser,
        add_command("backfill", _backfill),
    ):
        batch_parser.add_argument("data_dir", help=data_help)
        batch_parser.add_argument("warehouse", help=warehouse_help)
    cycle_parser.add_argument(
        "--head", type=int, default=STORIES_PER_LISTING, help="stories per listing"
    )
    for batch_parser in (cycle_parser, refresh_parser):
        batch_parser.add_argument(
            "--strict", action="store_true", help="let one bad row fail its poll"
        )

    top_parser = add_command("top", _top)
    top_parser.add_argument("warehouse", help=warehouse_help)
    top_parser.add_argument("--poll", help="a poll id; default the latest")
    top_parser.add_argument("-n", type=int, default=TOP_N, help="entries per ranking")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=catalog.discover_streams())
    stream_parser.add_argument("inbox", help="folder in which the input files arrive")
    stream_parser.add_argument("warehouse", help=warehouse_help)
    stream_parser.add_argument("--seed", help=seed_help)
    stream_parser.add_argument(
        "--every",
        type=_parse_minutes,
        default=POLL_INTERVAL,
        help="minutes; default 30",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when all arrivals are done"
    )

    publish_parser = add_command("publish", _publish)
    for warehouse_parser in (
        publish_parser,
        add_command("expire", _expire),
        add_command("erase", _erase),
    ):
        warehouse_parser.add_argument("warehouse", help=warehouse_help)
        warehouse_parser.add_argument("--seed", help=seed_help)
    publish_parser.add_argument(
        "--since", type=_parse_timestamp, help="send only the polls from this time on"
    )

    add_command("export", _export).add_argument(
        "data_dir", help="new folder for the tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(catalog.discover_jobs().items()):
            print(f"{name:30}{_get_docstring_summary(job)}")
        return
    if arguments.command == "describe":
        print(inspect.getdoc(catalog.discover_jobs()[arguments.name]))
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("storytide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(arguments.conf or [])
    )
    result_df = arguments.action(spark, arguments)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
