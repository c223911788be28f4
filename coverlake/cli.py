"""Command-line interface with one subcommand per scheduled job. Locations can be any path accessible to Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlake.plans.lake.assets import index_assets, load_lab_results
from coverlake.plans.lake.catalog import SOURCE_PATTERNS, register_sources
from coverlake.plans.quoting.policies import quote_to_policy
from coverlake.plans.refresh.refresh import refresh
from coverlake.plans.reports.stored import StoredReports
from coverlake.plans.study.study import run_study
from coverlake.plans.warehouse import audit, staging
from coverlake.plans.warehouse.load import WarehouseLoad, load_warehouse
from coverlake.schemas.inputs import (
    APPLICATIONS,
    COUNTY,
    FEEDS,
    LAKE_ASSET,
    STG_CLAIM,
    STG_PROVIDER,
)
from coverlake.schemas.warehouse import ALL_TABLES, QUARANTINE_TABLES
from coverlake.session import build_session
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore
from coverlake.streaming.applications import start_policy_issuance_stream
from coverlake.streaming.batches import read_file_stream
from coverlake.streaming.claims import start_claim_load_stream
from coverlake.streaming.files import FILE_FINGERPRINT, FILE_VERSION

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_PREVIEW_ROWS = 20
_WAREHOUSE_TABLES = {
    table.name: table
    for table in (
        *ALL_TABLES,
        *QUARANTINE_TABLES.values(),
        FILE_FINGERPRINT,
        FILE_VERSION,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If it returns a DataFrame, write it to ``--output`` when set, otherwise show a preview."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coverlake").setLevel(logging.INFO)
    result_df = args.run(build_session(args.master), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def _stage_extracts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the six staging tables from CSV extracts and return their control totals."""
    store = TableStore(spark, args.warehouse)
    staging.load_staging_tables(args.csv_folder, store, multiline=args.multiline)
    return staging.compute_control_totals(store.snapshot())


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the extracts into the warehouse. Rerun to resume an interrupted load."""
    load_warehouse(
        spark, args.inputs, args.warehouse, name=args.name, staged=args.staged
    )


def _load_plans(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the plans that applicants can choose from. Policies are only issued for these plans."""
    WarehouseLoad(
        InputTables.in_folder(spark, args.inputs), TableStore(spark, args.warehouse)
    ).listed_plans()


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows, orphans and duplicate keys of every loaded table."""
    return audit.build_integrity_report(
        TableStore.existing(spark, args.warehouse).snapshot()
    )


def _index_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Link data lake assets to members and claims, and load the lab results they contain."""
    store = TableStore.existing(spark, args.warehouse)
    index_assets(InputTables.in_folder(spark, args.inputs)[LAKE_ASSET], store)
    load_lab_results(store)


def _register_source(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a source in the catalog. A feed is refreshed only if a registered source name matches its pattern."""
    lake_ids = {} if args.lake_id is None else {args.name: args.lake_id}
    register_sources(
        TableStore(spark, args.warehouse), {args.name: args.path}, lake_ids
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild county indicators, profiles and risk tiers if the content of a feed has changed."""
    paths = {feed: getattr(args, feed.lower()) for feed in FEEDS}
    county_df = InputTables.in_folder(spark, args.inputs)[COUNTY]
    patterns = {feed: getattr(args, f"{feed.lower()}_source") for feed in FEEDS}
    store = TableStore(spark, args.warehouse)
    result = refresh(
        store,
        paths,
        county_df,
        force=args.force,
        multiline=args.multiline,
        patterns=patterns,
    )
    skipped = [
        f"{feed} is {status}"
        for feed, status in result.feeds.items()
        if status in ("MISSING", "UNREGISTERED")
    ]
    print(result.status, *skipped, sep="\n")


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the disease-prevalence study, write it to a new folder, and return the exported county tiers."""
    return run_study(InputTables.in_folder(spark, args.inputs), args.study_folder)


def _quote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quote a table of applications, issue policies for the approved ones, and return each outcome."""
    return quote_to_policy(spark, args.applications, args.warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report against a loaded and refreshed warehouse."""
    snapshot = TableStore.existing(spark, args.warehouse).snapshot()
    reports = StoredReports(snapshot, args.year or args.as_of.year - 1, args.as_of)
    return getattr(reports, args.name)()


def _stream_applications(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream applications from Parquet files in a landing folder and issue policies."""
    stream_df = read_file_stream(spark, APPLICATIONS, args.landing)
    start_policy_issuance_stream(
        stream_df, TableStore.existing(spark, args.warehouse), every=args.every
    ).awaitTermination()


def _stream_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream claims from Parquet files in a landing folder into the warehouse."""
    stream_df = read_file_stream(spark, STG_CLAIM, args.landing)
    providers_df = InputTables.in_folder(spark, args.inputs)[STG_PROVIDER]
    warehouse = TableStore.existing(spark, args.warehouse)
    start_claim_load_stream(
        stream_df, providers_df, warehouse, every=args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files and revisions that a stream has added to a warehouse table."""
    TableStore.existing(spark, args.warehouse).compact(_WAREHOUSE_TABLES[args.table])


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coverlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.set_defaults(run=handler)
        return subparser

    stage_parser = add_command("stage", _stage_extracts, "csv_folder", "warehouse")
    load_parser = add_command("load", _load, "inputs", "warehouse")
    audit_parser = add_command("audit", _audit, "warehouse")
    add_command("index-lake", _index_lake, "inputs", "warehouse")
    add_command("list-plans", _load_plans, "inputs", "warehouse")
    register_parser = add_command(
        "register", _register_source, "warehouse", "name", "path"
    )
    refresh_parser = add_command("refresh", _refresh, "inputs", "warehouse")
    study_parser = add_command("study", _run_study, "inputs", "study_folder")
    quote_parser = add_command("quote", _quote, "applications", "warehouse")
    report_parser = add_command("report", _report, "warehouse")
    applications_parser = add_command(
        "follow-applications", _stream_applications, "landing", "warehouse"
    )
    claims_parser = add_command(
        "follow-claims", _stream_claims, "landing", "inputs", "warehouse"
    )
    add_command("compact", _compact, "warehouse").add_argument(
        "table", choices=_WAREHOUSE_TABLES, metavar="table"
    )

    load_parser.add_argument(
        "--staged",
        action="store_true",
        help="take the extracts from the staging tables",
    )
    load_parser.add_argument(
        "--name",
        help="the name for this load's quarantined rows (after the input folder's path)",
    )
    register_parser.add_argument(
        "--lake-id",
        type=int,
        help="the id that the source's deliveries carry in the lake",
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="rebuild even if no feed changed"
    )
    for feed in FEEDS:
        refresh_parser.add_argument(
            f"--{feed.lower()}",
            required=True,
            metavar="CSV",
            help=f"the {feed} file or folder",
        )
        refresh_parser.add_argument(
            f"--{feed.lower()}-source",
            default=SOURCE_PATTERNS[feed],
            metavar="PATTERN",
            help="the LIKE pattern of its name in the catalog (%(default)s)",
        )
    report_parser.add_argument("name", choices=StoredReports.names())
    report_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the report date (today)",
    )
    report_parser.add_argument(
        "--year", type=int, help="the service year (the one before the report date)"
    )
    for subparser in (stage_parser, refresh_parser):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks in fields: one task per file",
        )
    for subparser in (
        stage_parser,
        audit_parser,
        study_parser,
        quote_parser,
        report_parser,
    ):
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    for subparser in (applications_parser, claims_parser):
        subparser.add_argument(
            "--every",
            help="keep running at an interval such as '1 minute', not only to catch up",
        )
    return parser
