"""Marketplace reports and playlist loads on Spark.

A SOURCE is a catalog table or a path, read as JSON Lines if named *.json or *.jsonl and otherwise as Parquet.
"""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilltune.plans.crawls import assembly, dated, etl, incremental, raw_load
from tilltune.plans.marketplace import activity, gmv
from tilltune.plans.marketplace.definitions import Scope, Thresholds
from tilltune.plans.playlists.audit import audit_tables
from tilltune.plans.playlists.json_records import read_flat_listing_records
from tilltune.registry import QUERIES, has_parameter
from tilltune.session import build_session
from tilltune.sources import schemas
from tilltune.sources.tables import scan_table

# Large enough to print either marketplace report in full.
_MAX_PRINTED_ROWS = 200

_SOURCE_SCHEMAS = {
    "orders": schemas.ORDERS,
    "items": schemas.ORDER_ITEMS,
    "products": schemas.PRODUCTS,
    "runs": schemas.CRAWL_RUNS,
    "responses": schemas.RESPONSES,
    "documents": schemas.DOCUMENTS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or save it as Parquet."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(f"{name:32} {query.__doc__}" for name, query in QUERIES.items())
        )
        return
    if (
        options.command == "query"
        and options.out
        and not has_parameter(QUERIES[options.name], "out_dir")
    ):
        parser.error(f"{options.name} keeps no tables; use --save to store its result")
    if (
        options.command == "query"
        and _build_scope(options) != Scope()
        and not has_parameter(QUERIES[options.name], "scope")
    ):
        parser.error(f"{options.name} takes no --year or --status")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_MAX_PRINTED_ROWS, truncate=False)


def _active_sellers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report monthly active sellers, with weekly and daily averages."""
    thresholds = Thresholds(options.daily, options.weekly, options.monthly)
    return activity.active_sellers_report(
        *_read_sources(spark, options), _build_scope(options), thresholds
    )


def _gmv_growth(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report weekly GMV and growth for one month's best-selling categories."""
    return gmv.gmv_growth_report(
        *_read_sources(spark, options),
        _build_scope(options),
        options.month,
        options.top,
    )


def _playlist_etl(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one category's crawls into six CSV tables, and report the faults of rejected crawls."""
    tables = etl.playlist_etl(
        *_read_sources(spark, options),
        options.out,
        options.category,
        options.with_index,
    )
    return tables[etl.FAULT_REPORT]


def _load_categories(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load several categories into six CSV tables partitioned by category, and report row counts."""
    return etl.load_categories(
        *_read_sources(spark, options), options.out, options.categories
    )


def _load_dated(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a snapshot of the six CSV tables for each pending crawl date, and report row counts."""
    dated.load_daily_snapshots(
        *_read_sources(spark, options), options.out, options.until
    )
    return dated.read_snapshot_row_counts(spark, options.out)


def _load_raw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest a delivery of JSON Lines responses into the raw table, and count stored responses by verdict."""
    raw_load.load_delivery(spark, options.delivery, options.out)
    return (
        raw_load.read_response_inventory(spark, options.out).groupBy("verdict").count()
    )


def _load_incremental(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load crawls from the raw table, reusing unchanged playlists, and report the faults of rejected crawls."""
    (runs, docs), responses = _read_sources(
        spark, options
    ), raw_load.read_stored_responses(spark, options.warehouse)
    return incremental.load_incrementally(
        runs, responses, docs, options.out, options.categories
    )[etl.FAULT_REPORT]


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate the ids in the six output CSV tables, and report unusable tables and failed checks."""
    reports = audit_tables(spark, options.tables, options.out)
    return reports["table_problems"].unionByName(
        reports["audit_results"].filter("failures > 0"), True
    )


def _flatten_listings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Flatten JSON Lines listing entries into rows."""
    return read_flat_listing_records(
        spark, options.records, None if options.infer else schemas.LISTINGS
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a registered query on a directory containing each input table as <name>.parquet."""
    query = QUERIES[options.name]
    optional_kwargs = {"out_dir": options.out, "scope": _build_scope(options)}
    return query(
        spark,
        options.data,
        **{
            name: value
            for name, value in optional_kwargs.items()
            if has_parameter(query, name)
        },
    )


def _read_sources(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    return [
        scan_table(spark, getattr(options, name), _SOURCE_SCHEMAS[name])
        for name in options.sources
    ]


def _build_scope(options: Namespace) -> Scope:
    return Scope(options.year, options.status)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tilltune", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe all queries.")

    def add_command(name: str, handler: Callable, *sources: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(run=handler, sources=sources)
        for source in sources:
            subparser.add_argument(f"--{source}", required=True, metavar="SOURCE")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the result, instead of printing it",
        )
        return subparser

    sellers_parser = add_command("active-sellers", _active_sellers, "orders", "items")
    sellers_parser.add_argument(
        "--daily",
        type=int,
        default=Thresholds.daily,
        help="orders that make a day active",
    )
    sellers_parser.add_argument(
        "--weekly", type=int, default=Thresholds.weekly, help="the same for a week"
    )
    sellers_parser.add_argument(
        "--monthly", type=int, default=Thresholds.monthly, help="the same for a month"
    )
    growth_parser = add_command(
        "gmv-growth", _gmv_growth, "orders", "items", "products"
    )
    growth_parser.add_argument(
        "--month",
        type=date.fromisoformat,
        default=gmv.RANKING_MONTH,
        help="month to rank by",
    )
    growth_parser.add_argument(
        "--top", type=int, default=gmv.TOP_CATEGORIES, help="number of categories"
    )

    etl_parser = add_command("playlist-etl", _playlist_etl, "runs", "responses")
    etl_parser.add_argument(
        "--category", default=assembly.DEFAULT_CATEGORY, help="category to load"
    )
    etl_parser.add_argument(
        "--with-index", action="store_true", help="number the rows of three tables"
    )
    categories_parser = add_command(
        "load-categories", _load_categories, "runs", "responses"
    )
    categories_parser.add_argument(
        "--categories", nargs="+", help="categories to replace; all if not given"
    )
    dated_parser = add_command("load-dated", _load_dated, "runs", "responses")
    dated_parser.add_argument(
        "--until",
        type=date.fromisoformat,
        default=date.max,
        help="last day that has landed",
    )
    raw_parser = add_command("load-raw", _load_raw)
    raw_parser.add_argument("--delivery", required=True, metavar="PATH")
    incremental_parser = add_command(
        "load-incremental", _load_incremental, "runs", "documents"
    )
    incremental_parser.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="the --out of load-raw"
    )
    incremental_parser.add_argument(
        "--categories", nargs="+", help="categories to load; all if not given"
    )
    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument("--tables", required=True, metavar="FOLDER")
    for job_parser in (
        etl_parser,
        categories_parser,
        dated_parser,
        raw_parser,
        incremental_parser,
        audit_parser,
    ):
        job_parser.add_argument("--out", required=True, metavar="FOLDER")

    flatten_parser = add_command("flatten-listings", _flatten_listings)
    flatten_parser.add_argument("--records", required=True, metavar="PATH")
    flatten_parser.add_argument(
        "--infer", action="store_true", help="infer the schema from all records"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--out", metavar="FOLDER", help="where a job keeps its tables from run to run"
    )
    for report_parser in (sellers_parser, growth_parser, query_parser):
        report_parser.add_argument(
            "--year", type=int, default=Scope.year, help="year of purchase"
        )
        report_parser.add_argument(
            "--status", default=Scope.status, help="status of the orders that count"
        )
    return parser
