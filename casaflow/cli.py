"""Command-line interface with one subcommand per job, for use with a scheduler or `spark-submit`."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casaflow.functions.vocabulary import OPERATIONS
from casaflow.jobs.database import load_pending
from casaflow.operators import search, valuation
from casaflow.plans.catalog import QUERIES
from casaflow.session import build_session
from casaflow.sources.csv_exports import Exports, csv_folder, csv_table
from casaflow.sources.database import Database
from casaflow.sources.inputs import table_path
from casaflow.sources.stored import StoredTable
from casaflow.streaming.runtime import read_csv_file_stream
from casaflow.warehouse import MODELS, PORTALS, STREAMS, Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casaflow", description="Property-listing data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, warehouse: bool = True, exports: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="folder of input tables, each as NAME.parquet"
        )
        if warehouse:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="folder of the tables that the jobs maintain",
            )
        if exports:
            subparser.add_argument(
                "--csv-folder",
                help="read exports from these files instead of listing_files",
            )
            subparser.add_argument(
                "--url-prefix",
                default="",
                help="a file's url is this plus its path in the folder",
            )
        return subparser

    subparsers.add_parser("list", help="list the named queries")
    query_parser = add_command("query", "run a named query", warehouse=False)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    export_parser = add_command(
        "load-export",
        "clean raw_listings into the history and merge them into the current ads",
    )
    export_parser.add_argument(
        "number",
        type=int,
        help="rises from export to export; a repeated number is ignored",
    )
    for ingest_parser in (
        add_command("ingest", "load pending exports into the history", exports=True),
        add_command(
            "ingest-database",
            "load pending exports into the CASAFLOW_DB_* database",
            False,
            exports=True,
        ),
        add_command(
            "update-and-answer",
            "ingest, refresh all portals and answer, in one run",
            exports=True,
        ),
    ):
        ingest_parser.add_argument(
            "--multiline",
            action="store_true",
            help="keep records with quoted line breaks",
        )

    refresh_parser = add_command(
        "refresh", "replace sources of the live table by their latest crawl"
    )
    refresh_parser.add_argument(
        "--keep-last-good",
        action="store_true",
        help="pass over crawls without postings",
    )
    refresh_parser.add_argument(
        "--broken-pages",
        action="store_true",
        help="also read damaged pages, card by card",
    )
    for source_parser in (
        refresh_parser,
        add_command(
            "publish-live",
            "copy sources of the live table to the CASAFLOW_DB_* database",
        ),
    ):
        source_parser.add_argument(
            "--portal", nargs="+", choices=PORTALS, default=list(PORTALS)
        )
        source_parser.add_argument(
            "--operation", nargs="+", choices=OPERATIONS.spellings
        )

    add_command("plan-crawl", "write the first requests of the next crawl")
    add_command(
        "repair-types", "correct the card portal's property types in the live table"
    )
    add_command(
        "archive", "store new crawls, their price versions and their history rows"
    )
    add_command("answer", "answer the chat updates that weren't handled yet")
    add_command("publish-lookup", "replace the table of precomputed valuations")
    add_command(
        "train", "train a model and print the folder that it is saved in"
    ).add_argument("name", choices=MODELS)
    add_command("compact", "rewrite a stored table into well-sized files").add_argument(
        "table"
    )

    stream_parser = add_command("stream", "run a streaming job", exports=True)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help='time between batches, like "1 minute"; without it, catch up and stop',
    )

    search_parser = add_command("search", "show the first live listings that match")
    search_parser.add_argument("operation", choices=OPERATIONS.spellings)
    for column in search.FILTER_COLUMNS:
        search_parser.add_argument(
            f"--{column.replace('_', '-')}",
            type=int if column in ("rooms", "price") else str,
        )

    estimate_parser = add_command("estimate", "show what a home is worth")
    estimate_parser.add_argument("neighborhood")
    estimate_parser.add_argument("--rooms", type=int)
    estimate_parser.add_argument(
        "--property-type", help="Departamento, PH or Casa, in any case"
    )
    estimate_parser.add_argument("--surface", type=int, help="total square metres")
    return parser


def _read_exports(spark: SparkSession, args: argparse.Namespace) -> Exports:
    if args.csv_folder:
        return csv_folder(spark, args.csv_folder, args.url_prefix, args.multiline)
    return csv_table(spark, table_path(args.data, "listing_files"), args.multiline)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a subcommand and return the DataFrame to display, if any."""
    warehouse = (
        Warehouse(spark, args.data, args.warehouse) if "warehouse" in args else None
    )
    match args.command:
        case "query" if args.output:
            QUERIES[args.name](spark, args.data).write.parquet(args.output)
        case "query":
            return QUERIES[args.name](spark, args.data)
        case "load-export":
            warehouse.load_export(args.number)
        case "ingest":
            warehouse.ingest(_read_exports(spark, args))
        case "ingest-database":
            load_pending(
                spark, Database.from_settings(os.environ), _read_exports(spark, args)
            )
        case "refresh":
            warehouse.refresh(
                args.portal, args.operation, args.keep_last_good, args.broken_pages
            )
        case "update-and-answer":
            warehouse.update_and_answer(_read_exports(spark, args))
        case "plan-crawl":
            warehouse.plan_crawl()
        case "publish-live":
            warehouse.publish_live(
                Database.from_settings(os.environ), args.portal, args.operation
            )
        case "repair-types":
            warehouse.live().repair_card_types()
        case "archive":
            warehouse.archive()
        case "answer":
            warehouse.answer()
        case "publish-lookup":
            warehouse.publish_lookup_table()
        case "train":
            print(warehouse.train(args.name))
        case "compact":
            StoredTable(spark, warehouse.path(args.table)).compact()
        case "stream":
            files_df = (
                read_csv_file_stream(spark, args.csv_folder, args.url_prefix)
                if args.csv_folder
                else None
            )
            warehouse.stream(args.name, args.every, files_df).awaitTermination()
        case "search":
            filters = {
                column: getattr(args, column) for column in search.FILTER_COLUMNS
            }
            return search.search(warehouse.live().listings(), args.operation, **filters)
        case "estimate":
            home_attrs = (
                args.neighborhood,
                args.rooms,
                args.property_type,
                args.surface,
            )
            return valuation.estimate_home_value(
                warehouse.history().read(), warehouse.desk().rate(), *home_attrs
            )
    return None


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casaflow").setLevel(logging.INFO)
    if (
        result_df := _run_command(build_session(f"casaflow-{args.command}"), args)
    ) is not None:
        result_df.show(truncate=False)
