"""Command-line interface for scheduled jobs, named reports and ad-hoc SQL."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradelake.analytics import queries as analytics
from tradelake.defaults import LOOKBACK_DAYS, today
from tradelake.functions.names import NATIVE_DEX
from tradelake.learning import queries as learning
from tradelake.markets import queries as markets
from tradelake.metrics import queries as metrics
from tradelake.metrics.dashboard import publish_overview
from tradelake.metrics.view import TimeRange
from tradelake.plans import nightly
from tradelake.plans import queries as plans
from tradelake.plans.warehouse import TABLES, Warehouse, backfill, refresh
from tradelake.quality import queries as quality
from tradelake.quality.suites import store_failures, validate
from tradelake.session import build_session, checkpoint
from tradelake.sources import queries as sources
from tradelake.sources.catalog import Source
from tradelake.sources.mirror import mirror
from tradelake.sources.reader import register_dataset_views
from tradelake.sources.remote import connect_bucket
from tradelake.streaming import jobs
from tradelake.streaming.runner import read_fills_stream

MAX_DISPLAY_ROWS = 40


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def day_range(text: str) -> TimeRange:
    """Parse a date range such as '2026-04-04..2026-05-03'."""
    start, end = text.split("..")
    return TimeRange(date.fromisoformat(start), date.fromisoformat(end))


_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: seconds,
    TimeRange: day_range,
    int: int,
    float: float,
    str: str,
}


def _discover_functions(
    second_parameter: str, *modules: ModuleType
) -> dict[str, Callable]:
    """Find the public functions defined in ``modules`` whose second parameter has the given name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[1:2] == [second_parameter]
    }


REPORTS = _discover_functions(
    "source", plans, sources, markets, metrics, quality, analytics, learning
)
STREAMS = _discover_functions("root", jobs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for failed quality checks or stale data, and 2 for invalid arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        has_failures = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except FileNotFoundError as exc:
        parser.error(str(exc))
    return 1 if has_failures else 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new data and rebuild the warehouse tables."""
    source = _build_source(spark, options)
    warehouse = refresh(
        spark,
        source,
        options.warehouse,
        options.as_of,
        options.full_refresh,
        options.lookback_days,
    )
    _write_or_show(warehouse.totals())


def _nightly(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check source freshness, refresh and validate the warehouse, and publish the dashboard."""
    warehouse = nightly.run_nightly(
        spark, _build_source(spark, options), options.warehouse, options.as_of
    )
    stale_df = (
        nightly.get_report_table(warehouse, nightly.FRESHNESS_PATH)
        .read()
        .filter(col("status") == "error")
    )
    failed_df = (
        nightly.get_report_table(warehouse, nightly.ASSERTIONS_PATH)
        .read()
        .filter(~col("passed"))
    )
    for df in (warehouse.totals(), stale_df, failed_df):
        _write_or_show(df)
    return not (stale_df.isEmpty() and failed_df.isEmpty())


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill missing historical and late-arriving fills, and restate the trader tables."""
    source = replace(_build_source(spark, options), first_day=None)
    backfill(spark, source, options.warehouse, options.since, options.until)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List paths no longer referenced by warehouse tables, so the storage owner can expire them."""
    for name in TABLES:
        for path in (
            Warehouse(spark, options.warehouse)
            .table(name)
            .unused_folders(options.retention)
        ):
            print(path)


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run data quality checks on an existing warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    report_df = checkpoint(validate(warehouse))
    _write_or_show(
        report_df.orderBy("passed", "table_name", "check_name", "column_names")
    )
    if options.offenders:
        store_failures(warehouse, report_df, options.offenders)
    return not report_df.filter(~col("passed")).isEmpty()


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the overview dashboard datasets from an existing warehouse."""
    Warehouse(spark, options.warehouse).expose_views()
    publish_overview(
        spark, options.target, TimeRange.ending(options.as_of, options.days)
    )


def _freshness(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check source data freshness against the current time."""
    freshness_df = checkpoint(
        quality.source_freshness(
            spark, _build_source(spark, options), (), options.warn, options.error
        )
    )
    _write_or_show(freshness_df)
    return not freshness_df.filter(col("status") == "error").isEmpty()


def _mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy new or modified files from a data lake."""
    print(
        f"copied {mirror(spark, _build_source(spark, options), options.target)} files"
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the fill files that have arrived since the job last ran."""
    fills_df = read_fills_stream(spark, options.landing, options.files_per_batch)
    STREAMS[options.job](fills_df, options.root)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL against views of the raw datasets and, optionally, the warehouse tables."""
    register_dataset_views(spark, _build_source(spark, options))
    if options.warehouse:
        Warehouse(spark, options.warehouse).expose_views(TABLES)
    _write_or_show(spark.sql(options.statement), options.output)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report by name."""
    report = REPORTS[options.report]
    report_kwargs = {
        name.removeprefix("report."): value
        for name, value in vars(options).items()
        if "." in name
    }
    _write_or_show(
        report(spark, _build_source(spark, options), **report_kwargs), options.output
    )


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    root = (
        connect_bucket(spark, options.source, options.region)
        if options.region
        else options.source
    )
    return Source(root, options.dex, options.since, options.until, options.native_dex)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "source", help="a lake, or a folder with one Parquet table per dataset"
    )
    source_args.add_argument(
        "--dex", action="append", help="read only this venue; may be repeated"
    )
    source_args.add_argument(
        "--since", type=date.fromisoformat, help="the first day folder to read"
    )
    source_args.add_argument(
        "--until", type=date.fromisoformat, help="the last day folder to read"
    )
    source_args.add_argument(
        "--native-dex",
        default=NATIVE_DEX,
        help="the venue whose markets carry no prefix",
    )
    source_args.add_argument(
        "--region", help="read the source as a requester-pays S3 bucket in this region"
    )
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the folder of the warehouse")
    as_of_args = argparse.ArgumentParser(add_help=False)
    as_of_args.add_argument(
        "--as-of", type=date.fromisoformat, default=today(), help="default: today"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write Parquet to this new folder instead of showing the first rows",
    )

    parser = argparse.ArgumentParser(prog="tradelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, source_args, warehouse_args, as_of_args
    )
    refresh_parser.add_argument(
        "--full-refresh", action="store_true", help="discard the staged fills first"
    )
    refresh_parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    add_command("nightly", _nightly, source_args, warehouse_args, as_of_args)
    add_command("backfill", _backfill, source_args, warehouse_args)
    superseded_parser = add_command("superseded", _superseded, warehouse_args)
    superseded_parser.add_argument(
        "--retention", type=int, default=0, help="the number of old versions to spare"
    )
    add_command("validate", _validate, warehouse_args).add_argument(
        "--offenders", help="store offending rows in this folder"
    )
    dashboard_parser = add_command("dashboard", _dashboard, warehouse_args, as_of_args)
    dashboard_parser.add_argument("target", help="the folder for the widgets' datasets")
    dashboard_parser.add_argument("--days", type=int, default=LOOKBACK_DAYS)
    freshness_parser = add_command("freshness", _freshness, source_args)
    freshness_parser.add_argument(
        "--warn", type=float, default=quality.WARN_HOURS, metavar="HOURS"
    )
    freshness_parser.add_argument(
        "--error", type=float, default=quality.ERROR_HOURS, metavar="HOURS"
    )
    add_command("mirror", _mirror, source_args).add_argument(
        "target", help="the root of the mirror"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("landing", help="the folder in which fill files arrive")
    stream_parser.add_argument(
        "root", help="the job's own folder, for its table and its progress"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    sql_parser = add_command("sql", _sql, source_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--warehouse")
    report_parsers = add_command("report", _report).add_subparsers(
        required=True, dest="report", metavar="name"
    )
    for name, report in sorted(REPORTS.items()):
        doc = inspect.getdoc(report)
        subparser = report_parsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            parents=[source_args, output_args],
        )
        _add_report_arguments(subparser, report)
    return parser


def _add_report_arguments(parser: argparse.ArgumentParser, report: Callable) -> None:
    """Add a CLI option for each report-specific parameter whose type can be parsed from a string."""
    for name, parameter in list(inspect.signature(report).parameters.items())[2:]:
        annotation = parameter.annotation
        arg_types = [
            arg_type
            for arg_type in get_args(annotation) or [annotation]
            if arg_type is not type(None)
        ]
        if len(arg_types) == 1 and arg_types[0] in _PARSERS:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                dest=f"report.{name}",
                type=_PARSERS[arg_types[0]],
                nargs="+" if get_origin(annotation) is Sequence else None,
                default=argparse.SUPPRESS,
                required=parameter.default is parameter.empty,
                metavar={timedelta: "SECONDS", TimeRange: "FIRST..LAST"}.get(
                    arg_types[0], arg_types[0].__name__.upper()
                ),
            )
