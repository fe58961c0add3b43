"""Command-line interface. Any command that returns rows can save them with ``--result``."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.catalog import jobs
from ledgerloom.defaults import SOURCE_ID
from ledgerloom.feeds.items import lookup_items
from ledgerloom.feeds.payables_feeds import PAYABLES_FEEDS
from ledgerloom.feeds.purchase_orders import lookup_order_documents
from ledgerloom.feeds.sales_orders import SALES_ORDERS, lookup_sales_order_documents
from ledgerloom.operators.paging import Page
from ledgerloom.orders.staging import StagingArea, open_staging
from ledgerloom.parameters import (
    ParameterError,
    require_mandatory_options,
    require_known_options,
)
from ledgerloom.plans.database_extract import pull_extracts
from ledgerloom.plans.extract_load import LAYOUTS, loaded_tables
from ledgerloom.plans.feed_run import payables_feed_run
from ledgerloom.plans.order_run import carry_orders
from ledgerloom.plans.page_files import publish_pages
from ledgerloom.serving.collections import COLLECTIONS
from ledgerloom.serving.requests import resolve_page
from ledgerloom.serving.store import DocumentStore
from ledgerloom.session import build_session
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.documents import COMPRESSIONS
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.database import Database
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import SchemaError, Source, open_tables, table_path
from ledgerloom.streaming import inbox_monitors, orders, payables
from ledgerloom.streaming.micro_batches import read_stream

_FEEDS = PAYABLES_FEEDS | {SALES_ORDERS.name: SALES_ORDERS}
_STREAMS = (
    "intake",
    "export",
    "intake-monitor",
    "resubmissions",
    "order-totals",
    "voucher-balances",
    "receipt-matches",
)
_LOOKUPS = {
    "purchase-orders": (lookup_order_documents, "po_no bigint, company_no string"),
    "sales-orders": (lookup_sales_order_documents, "reference string"),
    "items": (lookup_items, "requested_id string"),
}
_USAGE_ERROR = 2


def _parse_key_value(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    return name, value


def _parse_json_key_value(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` argument, decoding the value as JSON where possible (e.g. 3, 0.8, null or a list)."""
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _resolve_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    """Resolve ``--input`` to its latest load if it contains load batches, or else treat it as a folder of extracts."""
    return (
        loaded_tables(spark, arguments.input)
        if BatchLog(spark, arguments.input).numbers()
        else arguments.input
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run any job by name."""
    job = jobs()[arguments.job]
    options = dict(arguments.set)
    require_known_options(job, options)
    require_mandatory_options(job, options)
    return job(spark, _resolve_source(spark, arguments), **options)


def _publish_payables(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Publish the payables feeds. Rerun the command to resume an interrupted run."""
    return payables_feed_run(
        spark,
        _resolve_source(spark, arguments),
        output=arguments.output,
        feeds=arguments.feeds,
        source_id=arguments.source_id,
        compression=arguments.compression,
    )


def _publish_feed(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Publish one feed in full, as a single page, or as page files."""
    feed = _FEEDS[arguments.feed]
    tables = open_tables(spark, _resolve_source(spark, arguments))
    filters = dict(arguments.filter)
    if arguments.page_files:
        output = BatchLog(spark, arguments.output)
        return publish_pages(
            tables, feed, output, arguments.limit, arguments.source_id, **filters
        )
    page = Page.of_payables(arguments.page, arguments.limit)
    is_paginated = arguments.page is not None or arguments.limit is not None
    feed.write(
        tables,
        arguments.output,
        arguments.source_id,
        page if is_paginated else None,
        **filters,
    )
    return feed.envelope(tables, page, **filters).select(
        "*" if is_paginated else "total"
    )


def _run_lookup(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the lookups in a CSV file with one request per line and no header row."""
    lookup, schema = _LOOKUPS[arguments.kind]
    requests = spark.read.csv(arguments.requests, schema, escape='"')
    return lookup(open_tables(spark, _resolve_source(spark, arguments)), requests)


def _query_document_store(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Query the store written by document_store_build by lookup key, modification time or page."""
    store = DocumentStore(spark, arguments.store, arguments.collection)
    if arguments.requests:
        return store.lookup(
            spark.read.csv(
                arguments.requests, store.collection.lookup.request_schema, escape='"'
            )
        )
    if arguments.changed_since:
        return store.changed_since(arguments.changed_since)
    page = resolve_page(store, arguments.page, arguments.limit)
    return (
        store.page_after(arguments.after, page.size)
        if arguments.after
        else store.page(page)
    ).orderBy("position")


def _ingest_and_export_orders(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Ingest order requests and export all pending orders. Rerun the command to resume an interrupted run."""
    if arguments.json_files:
        inbox = Folder(spark, arguments.inbox)
    else:
        inbox = spark.read.schema(SCHEMAS["orders_received"]).parquet(arguments.inbox)
    prior_sets = arguments.earlier_sets and spark.read.schema(
        SCHEMAS["staged_orders"]
    ).parquet(arguments.earlier_sets)
    return carry_orders(
        inbox,
        StagingArea(spark, arguments.staging, prior_sets),
        Folder(spark, arguments.output),
    )


def _extract_database(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Extract the source tables from the ERP database."""
    properties = json.load(arguments.properties) if arguments.properties else {}
    database = Database(
        spark, arguments.url, properties, dict(arguments.rename), arguments.connections
    )
    return pull_extracts(
        database,
        arguments.output,
        tables=arguments.tables,
        updated_since=arguments.updated_since,
        buckets=arguments.buckets,
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job over new files in the input table folders."""
    tables = open_tables(spark, arguments.input)
    state_dir = arguments.state
    interval = None if arguments.once else timedelta(minutes=arguments.minutes)

    def read_table_stream(table: str) -> DataFrame:
        return read_stream(
            spark, table, table_path(arguments.input, table), arguments.files_per_batch
        )

    match arguments.stream:
        case "intake":
            json_dir = arguments.json_files
            inbox = (
                Folder(spark, json_dir)
                if json_dir
                else read_table_stream("orders_received")
            )
            query = orders.start_order_intake(
                inbox, open_staging(spark, tables, state_dir), interval
            )
        case "export":
            staged_orders = read_table_stream("staged_orders")
            staging = StagingArea(spark, state_dir)
            query = orders.start_order_export(
                staged_orders,
                staging,
                Folder(spark, arguments.output or f"{state_dir}/files"),
                interval,
            )
        case "intake-monitor":
            query = inbox_monitors.start_intake_monitor(
                read_table_stream("orders_received"), state_dir, interval
            )
        case "resubmissions":
            query = inbox_monitors.start_resubmission_alerts(
                read_table_stream("orders_received"), state_dir, interval
            )
        case "order-totals":
            query = payables.start_order_totals(
                read_table_stream("po_line"), tables, state_dir, interval
            )
        case "voucher-balances":
            query = payables.start_voucher_balances(
                read_table_stream("payment_detail"), tables, state_dir, interval
            )
        case _:
            max_delay = (
                None
                if arguments.longest_delay_days is None
                else timedelta(days=arguments.longest_delay_days)
            )
            input_streams = read_table_stream("receipt_line"), read_table_stream(
                "apinv_hdr"
            )
            query = payables.start_receipt_voucher_match(
                *input_streams, state_dir, interval, max_delay, arguments.salts
            )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Spark jobs for ERP feeds, orders and reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' knows.")
    key_value_kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        if handler is not _run_stream:
            subparser.add_argument(
                "--result",
                help="a new folder for the returned rows as Parquet; else some are shown",
            )
        return subparser

    run_parser = add_command("run", _run, "input")
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--set",
        type=_parse_json_key_value,
        **key_value_kwargs,
        help="a parameter of the job",
    )

    payables_parser = add_command(
        "publish-payables", _publish_payables, "input", "output"
    )
    payables_parser.add_argument("--feeds", nargs="+", choices=PAYABLES_FEEDS)
    payables_parser.add_argument("--source-id", default=SOURCE_ID)
    payables_parser.add_argument("--compression", choices=COMPRESSIONS, default="gzip")

    feed_parser = add_command("publish-feed", _publish_feed, "input", "output")
    feed_parser.add_argument("feed", choices=_FEEDS)
    feed_parser.add_argument(
        "--filter",
        type=_parse_key_value,
        **key_value_kwargs,
        help="such as company=C1 or updated_since=2024-07-01",
    )
    feed_parser.add_argument("--source-id", default=SOURCE_ID)
    feed_parser.add_argument("--limit", type=int, help="documents per page")
    paging_group = feed_parser.add_mutually_exclusive_group()
    paging_group.add_argument("--page", type=int)
    paging_group.add_argument("--page-files", action="store_true")

    add_command("lookup", _run_lookup, "input", "requests").add_argument(
        "kind", choices=_LOOKUPS
    )

    query_parser = add_command("answer", _query_document_store, "store")
    query_parser.add_argument("collection", choices=COLLECTIONS)
    query_parser.add_argument("--limit", type=int, help="documents per page")
    query_group = query_parser.add_mutually_exclusive_group()
    query_group.add_argument("--requests", help="a CSV file with one lookup per line")
    query_group.add_argument("--changed-since")
    query_group.add_argument("--page", help="a number, or 'last'")
    query_group.add_argument(
        "--after",
        metavar="CURSOR",
        help="the page after the document that had this cursor",
    )

    orders_parser = add_command(
        "carry-orders", _ingest_and_export_orders, "inbox", "staging", "output"
    )
    orders_parser.add_argument(
        "--json-files",
        action="store_true",
        help="the inbox is a folder with one request per file",
    )
    orders_parser.add_argument(
        "--earlier-sets",
        help="Parquet table of the sets staged before the staging folder existed",
    )

    extract_parser = add_command("pull-database", _extract_database, "url", "output")
    extract_parser.add_argument(
        "--properties",
        type=argparse.FileType(),
        help="JSON file of connection properties",
    )
    extract_parser.add_argument(
        "--rename",
        type=_parse_key_value,
        **key_value_kwargs,
        help="a relation and what this database calls it",
    )
    extract_parser.add_argument("--connections", type=int, default=Database.connections)
    extract_parser.add_argument("--tables", nargs="+")
    extract_parser.add_argument("--updated-since")
    extract_parser.add_argument(
        "--buckets",
        type=int,
        help="store the large tables in this many buckets of their key",
    )
    extract_parser.add_argument(
        "--layout",
        choices=LAYOUTS,
        help="store them by time for changed-since runs, or for lookups",
    )

    stream_parser = add_command("stream", _run_stream, "input", "state")
    stream_parser.add_argument("stream", choices=_STREAMS)
    stream_parser.add_argument(
        "--json-files",
        help="a folder of request files for 'intake', in place of the inbox table",
    )
    stream_parser.add_argument("--output", help="where 'export' writes its files")
    stream_parser.add_argument(
        "--minutes", type=float, default=orders.EXPORT_INTERVAL / timedelta(minutes=1)
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="works off a backlog of table files in steps",
    )
    stream_parser.add_argument(
        "--longest-delay-days",
        type=float,
        help="lets 'receipt-matches' forget rows older than this",
    )
    stream_parser.add_argument(
        "--salts",
        type=int,
        default=payables.MATCH_SALTS,
        help="tasks per order in 'receipt-matches'",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in jobs().items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return 0
    try:
        result = arguments.handler(build_session(), arguments)
    except (ParameterError, SchemaError) as error:
        print(f"ledgerloom: {error}", file=sys.stderr)
        return _USAGE_ERROR
    if result is not None and arguments.result:
        result.write.parquet(arguments.result)
    elif result is not None:
        result.show()
    return 0
