"""Command-line interface: ``python -m repeatscan`` locally, or ``spark-submit`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from repeatscan.dates import as_date, month_dates
from repeatscan.functions.documents import InvalidDocumentError
from repeatscan.plans.sheets import SheetFolder, SheetRun
from repeatscan.plans.stored_report import StoredReport
from repeatscan.queries.catalog import ENTRY_POINTS
from repeatscan.session import NAME_SALT_SETTING, start_session
from repeatscan.settings import (
    DisplaySettings,
    LinkAddresses,
    RepeatRule,
    ReportSettings,
)
from repeatscan.sources.checks import count_orphans, profile_columns
from repeatscan.sources.extract import SourceStore
from repeatscan.sources.tables import SchemaError, read_sources, read_tables
from repeatscan.streaming.base import read_stream
from repeatscan.streaming.patches import KitTransfers, PatchResends, RequestStates
from repeatscan.streaming.report import STATIC_SOURCES, LiveReport
from repeatscan.streaming.requests import (
    DailyRepeats,
    FacilityDayCounts,
    FollowUpAlerts,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Job name -> (job class, streaming tables, static tables).
_STREAM_JOBS = {
    "repeats": (DailyRepeats, ["requests"], ["patches", "products"]),
    "alerts": (FollowUpAlerts, ["requests"], []),
    "facility-counts": (FacilityDayCounts, ["requests"], []),
    "request-states": (RequestStates, ["patches"], []),
    "resends": (PatchResends, ["patches"], []),
    "kit-transfers": (KitTransfers, ["requests", "patches"], []),
    "report": (LiveReport, ["requests", "patches"], STATIC_SOURCES),
}

_RULE_OPTIONS = ("lookback_days", "max_gap_days", "refined_slug", "placeholder")


def _build_report_settings(args: argparse.Namespace) -> ReportSettings:
    day_options = {
        "lookback_days": args.lookback_days,
        "max_gap_days": args.max_gap_days,
    }
    rule = RepeatRule(
        **{name: value for name, value in day_options.items() if value is not None},
        refined_slug=args.refined_slug,
        placeholder_names=tuple(map(tuple, args.placeholder or ())),
    )
    return ReportSettings(rule, args.ties, args.strict_json, args.transfer_endpoint)


def _get_report_kwargs(
    target: Callable[..., object], args: argparse.Namespace
) -> dict[str, object]:
    """Convert non-default report options to keyword arguments for a query or job."""
    defaults = vars(_build_report_parser().parse_args([]))
    params = inspect.signature(target).parameters
    kwargs = {
        name: value
        for name in defaults
        if (value := getattr(args, name)) != defaults[name]
    }
    if kwargs and "settings" in params:
        return {"settings": _build_report_settings(args)}
    if "rule" in params:
        kwargs = {
            name: value for name, value in kwargs.items() if name not in _RULE_OPTIONS
        }
        kwargs["rule"] = _build_report_settings(args).rule
    if unsupported := sorted(kwargs.keys() - params.keys()):
        raise SystemExit(
            f"--{unsupported[0].replace('_', '-')} does not apply to {target.__name__}"
        )
    return kwargs


def _get_secret_salt(spark: SparkSession) -> str:
    salt = spark.conf.get(NAME_SALT_SETTING, None)
    if not salt:
        raise SystemExit(
            f"set {NAME_SALT_SETTING} to a secret before writing sheets or tokens"
        )
    return salt


def _build_sheet_folder(spark: SparkSession, args: argparse.Namespace) -> SheetFolder:
    links = {
        link.name: getattr(args, f"{link.name}_url") for link in fields(LinkAddresses)
    }
    display = DisplaySettings(
        not args.no_links, args.show_initials, LinkAddresses(**links)
    )
    return SheetFolder(
        spark, args.out, _get_secret_salt(spark), _build_report_settings(args), display
    )


def _print_run_summary(run: SheetRun) -> None:
    for sheet in run.sheets.values():
        print(sheet)
    print(
        f"{len(run.sheets)} sheet(s), {run.invalid_documents} invalid document(s) skipped"
    )


def _day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sheet of one date."""
    _print_run_summary(
        _build_sheet_folder(spark, args).write(
            read_sources(spark, args.data), [args.date]
        )
    )


def _month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a sheet for every day of a month; the current month ends yesterday."""
    dates = month_dates(args.year, args.month, args.today)
    _print_run_summary(
        _build_sheet_folder(spark, args).write(read_sources(spark, args.data), dates)
    )


def _month_to_date(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sheets of the current month up to yesterday."""
    folder = _build_sheet_folder(spark, args)
    _print_run_summary(
        folder.write_month_to_date(read_sources(spark, args.data), args.today)
    )


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute some dates of the stored report, replacing what it holds for them."""
    report = StoredReport(spark, args.out, _build_report_settings(args))
    report.run(read_sources(spark, args.data), args.dates)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a range of dates of the stored report, going on where an earlier run stopped."""
    report = StoredReport(spark, args.out, _build_report_settings(args))
    for dates in report.backfill_steps(
        read_sources(spark, args.data), args.first, args.last
    ):
        print(f"completed {min(dates)} to {max(dates)}")


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the sources against their schemas, profile them and count broken links."""
    sources = read_sources(spark, args.data)
    profile_columns(sources).orderBy("table_name", "column_name").show(
        100, truncate=False
    )
    count_orphans(sources).orderBy("link").show(100, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any entry point of repeatscan.queries and write its rows to a new Parquet folder."""
    query = ENTRY_POINTS[args.name]
    parameters = dict(args.parameters)
    if "salt" in inspect.signature(query).parameters:
        parameters["salt"] = _get_secret_salt(spark)
    query(
        spark, args.data, **_get_report_kwargs(query, args) | parameters
    ).write.parquet(args.out)


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _load_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files, in one subfolder per table, into tables that all other commands can read."""
    store = SourceStore(spark, args.out)
    store.load(args.data)
    print(
        f"{store.requests().count()} request(s) stored, {store.quarantine().count()} set aside"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current while files land in the folders of the source tables."""
    job_class, stream_names, static_names = _STREAM_JOBS[args.job]
    static_tables = read_tables(spark, args.data, *static_names)
    job = job_class(
        spark, args.out, *static_tables, **_get_report_kwargs(job_class, args)
    )
    streams = [
        read_stream(spark, f"{args.data}/{name}.parquet", name, args.max_files)
        for name in stream_names
    ]
    job.start(*streams, interval=args.every).awaitTermination()


def _build_report_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--lookback-days", type=int, help="days to search back, usually 30")
    add("--max-gap-days", type=int, help="largest gap in a group, usually 30")
    add(
        "--refined-slug",
        default=RepeatRule.refined_slug,
        help="product matched on its tests too",
    )
    add(
        "--placeholder",
        nargs=2,
        action="append",
        help="a first and last name to leave out",
    )
    add(
        "--transfer-endpoint",
        default=ReportSettings.transfer_endpoint,
        help="moves a kit",
    )
    add(
        "--ties",
        choices=["all", "one"],
        default="all",
        help="rows for patches that tie on time",
    )
    add(
        "--strict-json",
        action="store_true",
        help="fail on invalid JSON instead of counting it",
    )
    return parser


def _build_sheet_parser() -> argparse.ArgumentParser:
    parser = _build_report_parser()
    add = parser.add_argument
    add(
        "--no-links",
        action="store_true",
        help="write plain text in place of link formulas",
    )
    add("--show-initials", action="store_true", help="add the patient's initials")
    for link in fields(LinkAddresses):
        add(
            f"--{link.name}-url",
            default=link.default,
            help=f"base address of {link.name} links",
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="repeatscan", description="Report repeat requests."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        run: Command,
        *parents: argparse.ArgumentParser,
        has_output: bool = True,
    ) -> Callable[..., argparse.Action]:
        sub = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("--data", required=True, help="folder to read from")
        if has_output:
            sub.add_argument("--out", required=True, help="folder to write to")
        return sub.add_argument

    today_kwargs = {"type": as_date, "help": "by default the current UTC date"}
    add_command("day", _day, _build_sheet_parser())(
        "date", type=as_date, help="as YYYY-MM-DD"
    )
    add = add_command("month", _month, _build_sheet_parser())
    add("year", type=int)
    add("month", type=int, choices=range(1, 13))
    add("--today", **today_kwargs)
    add_command("month-to-date", _month_to_date, _build_sheet_parser())(
        "--today", **today_kwargs
    )
    add_command("store", _store, _build_report_parser())(
        "dates", type=as_date, nargs="+"
    )
    add = partial(
        add_command("backfill", _backfill, _build_report_parser()), type=as_date
    )
    add("first")
    add("last")
    add_command("check", _check, has_output=False)
    add = add_command("query", _query, _build_report_parser())
    add("name", choices=ENTRY_POINTS, metavar="name", help="see docs/queries.md")
    add(
        "parameters",
        type=_parameter,
        nargs="*",
        help="such as report_date=2024-01-31 or top=10",
    )
    add_command("load-extract", _load_extract)
    add = add_command("stream", _stream, _build_report_parser())
    add("job", choices=_STREAM_JOBS)
    add("--every", help='such as "5 minutes"; without it the job catches up and stops')
    add("--max-files", type=int, help="most files per table in one batch")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid source data exits with an error message and a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(start_session(), args)
    except (SchemaError, InvalidDocumentError) as error:
        raise SystemExit(f"repeatscan: {error}") from error
