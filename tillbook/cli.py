"""Build, validate, update and query the shop's warehouse.

The exit status is 1 if a validation check fails or a build is rejected, so that a scheduler can stop the pipeline.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.model.tables import Shop
from tillbook.plans import loading, publishing, refresh, updating
from tillbook.registry import discover_queries, default_parameters, parse_parameters
from tillbook.session import build_session
from tillbook.sources.csv_files import write_csv
from tillbook.sources.exports import has_export, read_delivery, read_export
from tillbook.sources.schemas import FEEDS
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.jobs import STREAMS
from tillbook.streaming.runner import FILES_PER_BATCH, StreamRunner

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
EXIT_FAILURE = 1


def _refresh(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the raw, staging and mart layers from the five CSV sources, publish the views and validate."""
    options = dict(
        database=given.database, strict=given.strict, quarantine=given.quarantine
    )
    refresh.full_refresh(spark, given.sources, given.warehouse, **options).show(
        vertical=True
    )


def _resume(spark: SparkSession, given: Namespace) -> None:
    """Resume a refresh that stopped after the load step, reusing the completed tables."""
    warehouse = Warehouse(spark, given.warehouse)
    refresh.finish_refresh(
        warehouse, given.database, given.strict, given.quarantine
    ).show(vertical=True)


def _validate(spark: SparkSession, given: Namespace) -> int | None:
    """Run the 25 validation checks on the stored layers."""
    check_results = refresh.record_validation(Warehouse(spark, given.warehouse))
    check_results.orderBy("block", "check_name").show(MAX_DISPLAY_ROWS, truncate=False)
    return (
        None
        if check_results.filter("check_status = 'FAIL'").isEmpty()
        else EXIT_FAILURE
    )


def _promote(spark: SparkSession, given: Namespace) -> int | None:
    """Publish the star schema and its views to a serving warehouse if all primary key checks pass."""
    shop = Shop(spark, given.folder)
    serving = Warehouse(spark, given.warehouse)
    try:
        publishing.publish_if_keys_hold(
            serving, publishing.screened(spark, shop) if given.screen else shop
        )
    except publishing.BrokenKeysError as error:
        log.error("refused the build: %s", error)
        return EXIT_FAILURE
    publishing.publish_views(serving, given.database)
    return None


def _apply_feed(spark: SparkSession, given: Namespace, feed: str) -> Warehouse:
    warehouse = Warehouse(spark, given.warehouse)
    updating.apply_feeds(warehouse, {feed: read_delivery(spark, given.delivery, feed)})
    return warehouse


def _load_records(spark: SparkSession, given: Namespace) -> None:
    """Ingest a batch of raw sales files into all layers, loading each file once, and show the rejected files."""
    _apply_feed(spark, given, "sales_csv_records")[loading.REFUSED_FILES].show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _correct_sales(spark: SparkSession, given: Namespace) -> None:
    """Apply a batch of sales corrections to the stored fact tables."""
    _apply_feed(spark, given, "sales_corrections")


def _update_customers(spark: SparkSession, given: Namespace) -> None:
    """Upsert a batch of customer updates into the stored customer dimension."""
    _apply_feed(spark, given, "customer_updates")


def _update(spark: SparkSession, given: Namespace) -> int | None:
    """Apply all feeds in a folder in one commit, including rate changes, and reconcile the two sales fact tables."""
    warehouse = Warehouse(spark, given.warehouse)
    available_feeds = [name for name in FEEDS if has_export(spark, given.feeds, name)]
    updating.apply_feeds(
        warehouse,
        {name: read_export(spark, given.feeds, name) for name in available_feeds},
    )
    log.info("applied: %s", ", ".join(available_feeds) or "nothing")
    return None if updating.reconcile(warehouse.snapshot()) else EXIT_FAILURE


def _stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job that updates a table from the Parquet files in a landing folder."""
    warehouse = Warehouse(spark, given.warehouse)
    runner = StreamRunner(warehouse, given.interval, given.state_partitions)
    STREAMS[given.table].start(
        runner, given.landing, warehouse, given.files_per_batch
    ).awaitTermination()


def _list_unused_folders(spark: SparkSession, given: Namespace) -> None:
    """List the superseded and orphaned folders of a warehouse, for a retention policy to remove."""
    for folder in Warehouse(spark, given.warehouse).unused_folders():
        print(folder)


def _query(spark: SparkSession, given: Namespace) -> None:
    """Run one of the queries shown by the "list" command."""
    _output_result(
        discover_queries()[given.name](spark, given.folder, **given.parameters), given
    )


def _sql(spark: SparkSession, given: Namespace) -> None:
    """Run a Spark SQL query on the raw, staging and mart tables and the vw_ views."""
    publishing.name_tables_and_views(Shop(spark, given.folder))
    _output_result(spark.sql(given.statement), given)


def _output_result(result: DataFrame, given: Namespace) -> None:
    if not given.output:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif given.format == "csv":
        write_csv(result, given.output)
    else:
        result.write.save(given.output, format=given.format)


_ARGUMENTS = {
    "sources": dict(
        help="folder with the five sources, each <name>.csv: a file or a folder of files"
    ),
    "warehouse": dict(help="location of the stored tables"),
    "folder": dict(help="a warehouse, or a folder of Parquet exports"),
    "delivery": dict(help="Parquet file or folder"),
    "feeds": dict(
        help=f"folder with any of these, each <name>.parquet: {', '.join(FEEDS)}"
    ),
    "landing": dict(help="folder in which new files arrive"),
    "table": dict(choices=STREAMS, help="the table to keep"),
    "name": dict(choices=discover_queries(), metavar="name", help="the query"),
    "statement": dict(help="the SQL text"),
    "--database": dict(
        help="keep the KPI views in this database of the catalog, for other applications"
    ),
    "--strict": dict(
        action="store_true",
        help="fail on impossible dates and tax rates that are not numbers",
    ),
    "--quarantine": dict(
        action="store_true",
        help="set faulty source rows aside and build the mart from the rest",
    ),
    "--screen": dict(action="store_true", help="leave out the rows that break a key"),
    "--interval": dict(
        help='keep running with a batch this often, e.g. "1 minute", instead of ending when caught up'
    ),
    "--files-per-batch": dict(
        type=int, default=FILES_PER_BATCH, help="default: %(default)s"
    ),
    "--state-partitions": dict(
        type=int, help="fixed at the first start; default: the shuffle partitions"
    ),
    "--set": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter of the query",
    ),
    "--output": dict(
        help=f"write the whole result to this new folder instead of showing {MAX_DISPLAY_ROWS} rows"
    ),
    "--format": dict(
        choices=("parquet", "csv", "json", "orc"),
        default="parquet",
        help="default: %(default)s",
    ),
}

_COMMANDS = {
    "refresh": (
        _refresh,
        "sources",
        "warehouse",
        "--database",
        "--strict",
        "--quarantine",
    ),
    "resume": (_resume, "warehouse", "--database", "--strict", "--quarantine"),
    "validate": (_validate, "warehouse"),
    "promote": (_promote, "folder", "warehouse", "--screen", "--database"),
    "load-records": (_load_records, "delivery", "warehouse"),
    "correct-sales": (_correct_sales, "delivery", "warehouse"),
    "update-customers": (_update_customers, "delivery", "warehouse"),
    "update": (_update, "feeds", "warehouse"),
    "stream": (
        _stream,
        "table",
        "landing",
        "warehouse",
        "--interval",
        "--files-per-batch",
        "--state-partitions",
    ),
    "unused": (_list_unused_folders, "warehouse"),
    "query": (_query, "name", "folder", "--set", "--output", "--format"),
    "sql": (_sql, "statement", "folder", "--output", "--format"),
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _list_queries() -> None:
    """List the built-in queries with their descriptions and parameters."""
    for name, query in discover_queries().items():
        defaults = "".join(
            f" [{parameter}={value}]"
            for parameter, value in default_parameters(query).items()
        )
        print(f"{name:33}{_docstring_summary(query)}{defaults}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; default: what spark-submit was given",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help=_docstring_summary(_list_queries))
    for name, (handler, *arguments) in _COMMANDS.items():
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    if args.command == "query":
        try:
            args.parameters = parse_parameters(discover_queries()[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.run(build_session(args.master), args) or 0
