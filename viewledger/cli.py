"""Command-line interface for the daily pipeline, its individual stages, and the predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from viewledger.maintenance.enriched import purge_dropped_channels, reconcile_enriched
from viewledger.plans.crawl import crawl
from viewledger.plans.daily import Warehouse, run_daily
from viewledger.plans.enrich import DEFAULT_MARK, PartitionLayout, read_high_water_mark
from viewledger.plans.ingest import IngestError, ingest_snapshot
from viewledger.plans.publish import build_charts, publish_reports, stack_charts
from viewledger.plans.refresh import refresh_all, refresh_on_arrival
from viewledger.registry import discover_queries
from viewledger.schemas import DATASETS
from viewledger.session import build_session
from viewledger.sources.catalog import create_database
from viewledger.sources.responses import Responses
from viewledger.sources.tables import load_table, register_history_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master, catalog and scratch directory come from the Spark configuration."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except IngestError as error:
        raise SystemExit(f"viewledger: {error}") from error


def _run_daily(arguments: argparse.Namespace) -> None:
    """Run the ingest, catalog, load and report stages for one run date."""
    spark, warehouse = _open_warehouse(arguments)
    run_daily(
        spark,
        arguments.run_date,
        arguments.data,
        arguments.raw_root,
        warehouse,
        arguments.strict,
    )


def _run_ingest(arguments: argparse.Namespace) -> None:
    """Convert one date's landed API responses to raw CSV snapshots."""
    responses = Responses.load(build_session(), arguments.data)
    ingest_snapshot(responses, arguments.raw_root, arguments.run_date, arguments.strict)


def _run_refresh(arguments: argparse.Namespace) -> None:
    """Register the raw partitions of the datasets referenced in upload notifications."""
    spark, warehouse = _open_warehouse(arguments)
    refresh_on_arrival(
        load_table(spark, arguments.data, "file_notifications"),
        arguments.raw_root,
        warehouse.raw,
    )


def _run_enrich(arguments: argparse.Namespace) -> None:
    """Load new raw snapshots into the enriched tables."""
    spark, warehouse = _open_warehouse(arguments)
    refresh_all(spark, arguments.raw_root, warehouse.raw)
    warehouse.load(spark, arguments.run_date, arguments.reload_from)


def _run_report(arguments: argparse.Namespace) -> None:
    """Publish the five reports for a run date and show the first rows of each."""
    spark, warehouse = _open_warehouse(arguments)
    for name, report_df in publish_reports(
        spark, warehouse.enriched, arguments.run_date, warehouse.reports
    ).items():
        print(name)
        report_df.orderBy(*report_df.columns).show(10, truncate=False)


def _run_charts(arguments: argparse.Namespace) -> None:
    """Write the pie, trend line and bar chart data for a run date to a new Parquet directory."""
    spark, warehouse = _open_warehouse(arguments)
    charts = build_charts(
        spark, warehouse.enriched, arguments.run_date, arguments.channel
    )
    stack_charts(charts).write.partitionBy("chart").parquet(arguments.output)


def _run_crawl(arguments: argparse.Namespace) -> None:
    """Load changed raw files into typed tables using each file's header, adding any new columns."""
    spark = build_session()
    create_database(
        spark, arguments.database, f"{arguments.warehouse}/{arguments.database}"
    )
    for dataset in DATASETS.values():
        print(
            dataset.name, *crawl(spark, arguments.raw_root, dataset, arguments.database)
        )


def _run_reconcile(arguments: argparse.Namespace) -> None:
    """Compare the enriched tables with the raw layer, repair the dates that differ, and show them."""
    spark, warehouse = _open_warehouse(arguments)
    refresh_all(spark, arguments.raw_root, warehouse.raw)
    result_df = reconcile_enriched(
        spark, warehouse.raw, warehouse.enriched, warehouse.archive, arguments.after
    )
    result_df.where("repaired").orderBy("table_name", "inserted_date").show(1000)


def _run_purge(arguments: argparse.Namespace) -> None:
    """Remove the channels that are no longer fetched from the enriched tables."""
    spark, warehouse = _open_warehouse(arguments)
    if (
        arguments.run_date - read_high_water_mark(spark, warehouse.enriched)
    ).days >= arguments.grace_days:
        raise SystemExit(
            "viewledger: no run was loaded within the grace period, so every channel would be removed"
        )
    removals_df = purge_dropped_channels(
        spark, warehouse.enriched, arguments.run_date, arguments.grace_days
    )
    removals_df.groupBy("table_name").sum("rows_removed").orderBy("table_name").show()


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a predefined query, and write its result or show the first rows."""
    query = discover_queries()[arguments.name]
    options = {"as_of": arguments.as_of} if arguments.as_of else {}
    if options and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"viewledger: {arguments.name} takes no --as-of")
    result_df = query(build_session(), arguments.data, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(arguments: argparse.Namespace) -> tuple[SparkSession, Warehouse]:
    spark = build_session()
    warehouse = Warehouse(
        arguments.warehouse,
        raw=arguments.raw_db,
        enriched=arguments.enriched_db,
        reports=arguments.reports_db,
        archive=arguments.archive_db or ("archive" if arguments.history else None),
        layout=PartitionLayout(
            arguments.dimension_by_playlist, arguments.monthly_by_channel
        ),
    )
    warehouse.open(spark)
    if arguments.history:
        register_history_tables(spark, arguments.history, warehouse.archive)
    return spark, warehouse


def _build_parser() -> argparse.ArgumentParser:
    data, run_date, raw_root, strict, warehouse = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, each named <table>.parquet",
    )
    today = datetime.now(timezone.utc).date()
    run_date.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="default: today in UTC",
    )
    raw_root.add_argument(
        "--raw-root", required=True, help="root of the raw CSV folders"
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid response instead of skipping it",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder for databases that do not exist yet"
    )
    for layer in ("raw", "enriched", "reports"):
        warehouse.add_argument(
            f"--{layer}-db", default=layer, help="database name (default: %(default)s)"
        )
    warehouse.add_argument(
        "--archive-db", help="database with the raw history from before the CSV folders"
    )
    warehouse.add_argument(
        "--history", help="folder with that history as Parquet, if the catalog lacks it"
    )
    warehouse.add_argument(
        "--dimension-by-playlist",
        action="store_true",
        help="also partition by playlist",
    )
    warehouse.add_argument(
        "--monthly-by-channel",
        action="store_true",
        help="also partition by channel name",
    )

    parser = argparse.ArgumentParser(prog="viewledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _run_daily, run_date, data, raw_root, warehouse, strict)
    add_command("ingest", _run_ingest, run_date, data, raw_root, strict)
    add_command("refresh", _run_refresh, data, raw_root, warehouse)
    enrich = add_command("enrich", _run_enrich, run_date, raw_root, warehouse)
    enrich.add_argument(
        "--reload-from",
        type=date.fromisoformat,
        help="replace this date and all later ones",
    )
    add_command("report", _run_report, run_date, warehouse)
    charts = add_command("charts", _run_charts, run_date, warehouse)
    charts.add_argument(
        "--channel",
        action="append",
        required=True,
        help="a channel name to chart; may be repeated",
    )
    charts.add_argument("--output", required=True, help="new folder for the points")
    crawler = add_command("crawl", _run_crawl, raw_root)
    crawler.add_argument(
        "--warehouse",
        required=True,
        help="folder for the database, if it does not exist yet",
    )
    crawler.add_argument(
        "--database", default="crawled", help="database name (default: %(default)s)"
    )
    reconcile = add_command("reconcile", _run_reconcile, raw_root, warehouse)
    reconcile.add_argument(
        "--after",
        type=date.fromisoformat,
        default=DEFAULT_MARK,
        help="compare only later dates",
    )
    purge = add_command("purge", _run_purge, run_date, warehouse)
    purge.add_argument(
        "--grace-days",
        type=int,
        default=3,
        help="days without a row (default: %(default)s)",
    )
    query = add_command("query", _run_query, data)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="end of the trailing windows, if the query has any",
    )
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    add_command("list", _list_queries)
    return parser
