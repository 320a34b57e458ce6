"""Command-line interface: ``python -m labmeter <command>`` or ``spark-submit labmeter/__main__.py <command>``."""

from __future__ import annotations

import inspect
import json
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from labmeter import learning, plans, streaming
from labmeter.export.feed import FeedExport
from labmeter.export.packing import ByteLimit
from labmeter.export.relay import relay_downloads
from labmeter.export.reports import publish_report
from labmeter.functions.clock import from_millis, in_trailing_window
from labmeter.functions.replies import parse_acknowledgement
from labmeter.loads.access import import_access_tables
from labmeter.loads.automation import automation_stats_load
from labmeter.loads.extract import extract_table
from labmeter.loads.incremental import IncrementalExtract
from labmeter.loads.reservation_state import ReservationState
from labmeter.session import build_session
from labmeter.settings import MAX_CHUNK_BYTES, Settings
from labmeter.sources.database import Database, scan_tenant
from labmeter.sources.lab import Lab
from labmeter.sources.schemas import ACCESS_TABLES, TENANT_TABLES
from labmeter.sources.stream import read_stream
from labmeter.storage.files import list_dir
from labmeter.storage.scratch import new_scratch_path

QUERIES = {
    name: getattr(package, name)
    for package in (plans, learning)
    for name in package.__all__
}
STREAMS = {
    "bookings": streaming.StandingBookings,
    "sessions": streaming.SessionFeed,
    "test-totals": streaming.DailyTestTotals,
    "unclosed-opens": streaming.UnclosedOpens,
    "visits": streaming.UserVisits,
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on a failed upload or an unreachable tenant, so a scheduler can retry."""
    args = _build_parser().parse_args(argv)
    return args.run(build_session(), args) or 0


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, analysis or model."""
    query = QUERIES[args.name]
    options = {"settings": _load_settings(args), "ordered": not args.parquet}
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        _open_lab(spark, args),
        **{name: value for name, value in options.items() if name in query_params},
    )
    if args.csv:
        publish_report(result_df, args.csv)
    elif args.parquet:
        result_df.write.parquet(args.parquet)
    else:
        result_df.show(truncate=False)


def _run_export(spark: SparkSession, args: Namespace) -> int:
    """Export the feed from each tenant's last sync date up to the run date."""
    job = FeedExport(spark, args.folder, args.destination)
    lab = _open_lab(spark, args)
    settings = _load_settings(args)
    if args.on_premises:
        run = job.run_on_premises(lab, args.on_premises, settings)
    else:
        run = job.run_hosted(lab, settings, ByteLimit(args.max_bytes))
        _show_if_nonempty("Skipped for want of a host name or time zone:", run.skipped)
        _show_if_nonempty(
            "Sent once for each of their registry entries:",
            run.outcome.where("entries > 1"),
        )
    _show_if_nonempty(f"Delivered in {run.run_id}:", run.outcome.where("succeeded"))
    return int(
        _show_if_nonempty(
            "Refused, to be sent again:", run.outcome.where("NOT succeeded")
        )
    )


def _run_relay(spark: SparkSession, args: Namespace) -> int:
    """Send the downloaded test statistics that the destination has not accepted yet."""
    downloads_df = _open_lab(spark, args).automation_downloads
    if args.last_hours:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        is_recent = in_trailing_window(
            from_millis("end_millis"), now, timedelta(hours=args.last_hours)
        )
        downloads_df = downloads_df.where(is_recent)
    receipts_df = relay_downloads(downloads_df, args.folder, args.destination)
    return int(
        _show_if_nonempty(
            "Refused, to be sent again:",
            receipts_df.where(~parse_acknowledgement("body")),
        )
    )


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract full tables from the active tenants' databases."""
    for table in args.tables:
        extract_table(
            _open_lab(spark, args).tenants,
            _load_database_config(args),
            table,
            args.folder,
            _load_settings(args),
        )


def _pull(spark: SparkSession, args: Namespace) -> int:
    """Incrementally extract tables from the active tenants' databases."""
    any_unreachable = False
    for table in args.tables:
        source = partial(scan_tenant, spark, _load_database_config(args), table)
        results_df = IncrementalExtract(spark, args.folder, table).run(
            _open_lab(spark, args).tenants, source, _load_settings(args)
        )
        any_unreachable |= _show_if_nonempty(
            f"Not reached for {table}:", results_df.where("NOT reached")
        )
    return int(any_unreachable)


def _import_access(spark: SparkSession, args: Namespace) -> None:
    """Extract the five role, group and link tables, and union them for downstream jobs."""
    tenants_df = _open_lab(spark, args).tenants
    staging_path = new_scratch_path(spark, "access")
    tables = {
        name: extract_table(
            tenants_df,
            _load_database_config(args),
            name,
            staging_path,
            _load_settings(args),
        )
        for name in ACCESS_TABLES
    }
    import_access_tables(args.folder, **tables)


def _load_statistics(spark: SparkSession, args: Namespace) -> None:
    """Parse the downloaded test statistics into a typed table and a quarantine table."""
    automation_stats_load(spark, _open_lab(spark, args), args.folder).groupBy(
        "verdict"
    ).count().show()


def _merge_reservations(spark: SparkSession, args: Namespace) -> None:
    """Merge the source's reservation log into the current-state table."""
    ReservationState(spark, args.folder).merge(
        _open_lab(spark, args).reservation_events
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files arriving in a source table."""
    job_class = STREAMS[args.job]
    options = (
        {"directory": args.source, "settings": _load_settings(args)}
        if job_class is streaming.SessionFeed
        else {}
    )
    job = job_class(spark, args.folder, **options)
    streaming_lab = Lab(
        lambda table: read_stream(spark, f"{args.source}/{table}.parquet", table)
    )
    stream_df = _apply_tenant_filter(streaming_lab, args).table(job_class.table)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _show_if_nonempty(heading: str, df: DataFrame) -> bool:
    """Print the first rows, if any, under a heading. Return whether ``df`` has rows."""
    if df.isEmpty():
        return False
    print(heading)
    df.show(100, truncate=100)
    return True


def _open_lab(spark: SparkSession, args: Namespace) -> Lab:
    table_names = set(TENANT_TABLES).intersection(
        list_dir(spark, args.pulled) if args.pulled else ()
    )
    pulled_tables = {
        table: IncrementalExtract(spark, args.pulled, table).read()
        for table in table_names
    }
    return _apply_tenant_filter(
        Lab.open(spark, args.source).with_tables(**pulled_tables), args
    )


def _load_database_config(args: Namespace) -> Database:
    return Database(**json.loads(args.database.read_text(encoding="utf-8")))


def _apply_tenant_filter(lab: Lab, args: Namespace) -> Lab:
    return lab.for_tenant(args.tenant) if args.tenant else lab


def _load_settings(args: Namespace) -> Settings:
    """Load the settings file and apply command-line overrides. The run date defaults to today (UTC)."""
    file_settings = (
        json.loads(args.settings.read_text(encoding="utf-8")) if args.settings else {}
    )
    options = {
        name: getattr(args, name)
        for name in ("run_date", "report_start", "email_pattern", "as_of")
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    return Settings.from_mapping(
        {"run_date": datetime.now(timezone.utc).date(), **file_settings, **overrides}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="labmeter", description="Analytics and exports for shared device labs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, folder_help: str | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[_build_common_parser()], help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if folder_help:
            subparser.add_argument(
                "--folder", required=True, help=f"where to keep {folder_help}"
            )
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    output_group = query_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", help="write CSV to this new folder instead of showing the first rows"
    )
    output_group.add_argument("--parquet", help="write Parquet to this new folder")

    export_parser = add_command(
        "export", _run_export, "sync dates, receipts and the files sent"
    )
    export_parser.add_argument(
        "--on-premises",
        nargs="+",
        metavar="site",
        help="these hosts, in chunks by row count",
    )
    export_parser.add_argument(
        "--max-bytes",
        type=int,
        default=MAX_CHUNK_BYTES,
        help="cap on a hosted chunk's records",
    )
    relay_parser = add_command("relay", _run_relay, "receipts")
    relay_parser.add_argument(
        "--last-hours", type=float, help="only downloads whose day ended this recently"
    )
    for command_parser in (export_parser, relay_parser):
        command_parser.add_argument(
            "--destination",
            required=True,
            type=pkgutil.resolve_name,
            help="module:function",
        )

    extract_parser = add_command("extract", _run_extract, "the extracted tables")
    pull_parser = add_command("pull", _pull, "the pulled tables")
    for command_parser in (extract_parser, pull_parser):
        command_parser.add_argument(
            "--tables", nargs="+", choices=TENANT_TABLES, default=TENANT_TABLES
        )
    for command_parser in (
        extract_parser,
        pull_parser,
        add_command("import-access", _import_access, "the two stacked tables"),
    ):
        command_parser.add_argument(
            "--database",
            required=True,
            type=Path,
            help="JSON file with the fields of Database",
        )

    add_command("load-statistics", _load_statistics, "the parsed tables")
    add_command("merge-reservations", _merge_reservations, "the state table")

    stream_parser = add_command(
        "stream", _run_stream, "the stream's progress and output"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running with this pause between batches, such as '1 hour'"
    )
    return parser


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--source",
        required=True,
        help="folder that holds the tables as <table>.parquet",
    )
    parser.add_argument(
        "--pulled", help="folder of the pull command, whose tables replace the source's"
    )
    parser.add_argument("--tenant", help="only this host name")
    parser.add_argument(
        "--settings", type=Path, help="JSON file with fields of Settings"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="first day left out; today by default",
    )
    parser.add_argument(
        "--report-start", type=date.fromisoformat, help="first day that reports cover"
    )
    parser.add_argument(
        "--as-of", nargs="+", help="UTC instants for the trailing-day statistics"
    )
    parser.add_argument(
        "--email-pattern", help="LIKE pattern that narrows the per-user reports"
    )
    return parser
