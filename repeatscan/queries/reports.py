"""Entry points for the full report and its sheets.

Functions that write output accept a ``folder``, which defaults to a scratch folder kept for the
lifetime of the application. They return rows read back from the written output. The ``salt`` used
to derive name colors defaults to the session's salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repeatscan.dates import DateLike
from repeatscan.plans.report import build_report
from repeatscan.plans.sheets import SheetFolder, present
from repeatscan.plans.staleness import summarize_stale_dates, stale_requests
from repeatscan.queries.defaults import REPORT_DATE, TODAY, name_salt
from repeatscan.settings import DisplaySettings, RepeatRule, ReportSettings
from repeatscan.sources.tables import read_sources, read_tables
from repeatscan.storage.batches import CommitLog
from repeatscan.storage.scratch import materialize, create_scratch_folder


def _create_sheet_folder(
    spark: SparkSession, folder: str | None, salt: str | None, settings: ReportSettings
) -> SheetFolder:
    return SheetFolder(
        spark,
        folder or create_scratch_folder(spark),
        salt or name_salt(spark),
        settings,
    )


def daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Return the 28 raw columns of one date's report, in report order."""
    report = build_report(read_sources(spark, data_dir), [report_date], settings)
    return report.rows.drop("report_date")


def extended_range_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    lookback_days: int = 90,
    max_gap_days: int = 90,
) -> DataFrame:
    """Return the daily report with a longer lookback window and maximum gap."""
    settings = ReportSettings(RepeatRule(lookback_days, max_gap_days))
    return daily_report(spark, data_dir, report_date=report_date, settings=settings)


def daily_report_without_ties(
    spark: SparkSession, data_dir: str, *, report_date: DateLike = REPORT_DATE
) -> DataFrame:
    """Return the daily report, breaking ties by patch id so resent patches don't duplicate rows."""
    settings = ReportSettings(ties="one")
    return daily_report(spark, data_dir, report_date=report_date, settings=settings)


def daily_report_plain_view(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    display: DisplaySettings = DisplaySettings(links=False, show_names=True),
) -> DataFrame:
    """Format the daily report for display with labels, initials and plain text instead of links."""
    return present(daily_report(spark, data_dir, report_date=report_date), display)


def daily_report_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_DATE.year,
    month: int = REPORT_DATE.month,
    day: int = REPORT_DATE.day,
    folder: str | None = None,
    salt: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write one date's sheet."""
    output = _create_sheet_folder(spark, folder, salt, settings)
    run = output.write_day(read_sources(spark, data_dir), year, month, day)
    return output.sheets.read(run.sheets).drop("report_date")


def daily_sheet_colors(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    folder: str | None = None,
    salt: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write one date's sheet and return the colors for its rows."""
    output = _create_sheet_folder(spark, folder, salt, settings)
    run = output.write(read_sources(spark, data_dir), [report_date])
    return output.colors.read(run.sheets).drop("report_date")


def monthly_report_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_DATE.year,
    month: int = REPORT_DATE.month,
    today: DateLike | None = TODAY,
    folder: str | None = None,
    salt: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write a sheet for every day of a month. ``today=None`` uses the current UTC date."""
    output = _create_sheet_folder(spark, folder, salt, settings)
    run = output.write_month(read_sources(spark, data_dir), year, month, today)
    return output.sheets.read(run.sheets)


def month_to_date_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike | None = TODAY,
    folder: str | None = None,
    salt: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write this month's sheets through yesterday. ``today=None`` uses the current UTC date."""
    output = _create_sheet_folder(spark, folder, salt, settings)
    run = output.write_month_to_date(read_sources(spark, data_dir), today)
    return output.sheets.read(run.sheets)


def stale_report_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    morning_hour: int = 6,
    lookback_days: int = RepeatRule.lookback_days,
    max_gap_days: int = RepeatRule.max_gap_days,
    folder: str | None = None,
) -> DataFrame:
    """Find dates whose next-morning report would change on rerun and summarize affected requests.

    Each run writes the added, removed or changed request ids as a new batch in ``stale_requests/``.
    """
    arrivals = read_tables(spark, data_dir, "request_arrivals", "patch_arrivals")
    settings = ReportSettings(RepeatRule(lookback_days, max_gap_days))
    requests = stale_requests(
        read_sources(spark, data_dir), *arrivals, morning_hour, settings
    )
    requests = materialize(requests)
    commit_log = CommitLog(
        spark, f"{folder or create_scratch_folder(spark)}/stale_requests"
    )
    commit_log.write("whole", requests.dropna(subset="change"))
    return summarize_stale_dates(requests)
