"""Test sheet and stored report writes: layout, ordering, reruns and failure recovery."""

import csv
from datetime import date
from pathlib import Path

import pytest

from repeatscan.dates import date_range
from repeatscan.plans.report import build_report
from repeatscan.plans.sheets import SheetFolder
from repeatscan.plans.stored_report import StoredReport
from repeatscan.queries.detection_sql import REPORT_ROW_ORDER
from repeatscan.queries.enrichment import name_tokens, request_highlights
from repeatscan.queries.reports import daily_report, daily_sheet_colors
from repeatscan.settings import DisplaySettings
from repeatscan.sources.tables import read_sources
from repeatscan.storage.dated import DatePartitionedTable
from tests.support import (
    REPORT_DATE,
    assert_same_rows,
    request,
    run_sql,
    session_settings,
    find_shuffles,
    sources,
    collect_tuples,
)

# Dummy value for tests only.
SALT = "test salt"


def read_csv(folder):
    """Read a sheet's CSV part files, each with a header, in filename order without Spark."""
    rows = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def make_sources_with_duplicates(spark, *days):
    """Build sources with one pair of duplicate requests per day, each for a different person."""
    rows = [
        request(2 * i + offset, f"{day} 10:00", last_name=day)
        for i, day in enumerate(days)
        for offset in (0, 1)
    ]
    return sources(spark, requests=rows)


def test_write_month_produces_sorted_sheets_with_aligned_colors(
    spark, awkward_dir, tmp_path
):
    folder = SheetFolder(spark, tmp_path, SALT, display=DisplaySettings(links=False))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run = folder.write_month(
            read_sources(spark, awkward_dir), 2024, 1, today="2024-02-15"
        )

    assert (
        list(run.sheets)
        == folder.sheets.dates()
        == date_range("2024-01-01", "2024-01-31")
    )
    assert run.invalid_documents > 0
    assert len(get_part_file_mtimes(tmp_path / "sheets")) > 31
    ranked = run_sql(awkward_dir, REPORT_ROW_ORDER).to_pylist()
    rank_by_key = {
        (row["report_date"], row["request_id"]): row["sort_rank"] for row in ranked
    }
    for day, path in run.sheets.items():
        ids = [row["id"] for row in read_csv(path)]
        ranks = [rank_by_key[day, int(request_id)] for request_id in ids]
        assert ranks and ranks == sorted(ranks)
        assert [row["request_id"] for row in read_csv(folder.colors.path(day))] == ids
    assert list(read_csv(run.sheets[REPORT_DATE])[0]) == folder.sheets.schema.names[1:]


def test_sheet_and_color_writes_share_one_sort(
    spark, awkward_dir, tmp_path, monkeypatch
):
    shuffles_per_write = []
    original_replace = DatePartitionedTable.replace

    def record_and_replace(table, dates, rows):
        shuffles_per_write.append(list(find_shuffles(rows)))
        original_replace(table, dates, rows)

    monkeypatch.setattr(DatePartitionedTable, "replace", record_and_replace)
    SheetFolder(spark, tmp_path, SALT).write(
        read_sources(spark, awkward_dir), [REPORT_DATE]
    )
    assert shuffles_per_write == [[], []]
    assert (
        len(get_part_file_mtimes(tmp_path / "sheets"))
        == len(get_part_file_mtimes(tmp_path / "colors"))
        == 1
    )


def test_sheet_colors_match_per_request_colors(spark, awkward_dir):
    backgrounds = name_tokens(spark, awkward_dir).selectExpr(
        "request_id", "color AS name_color"
    )
    expected = (
        daily_report(spark, awkward_dir)
        .selectExpr("id AS request_id")
        .join(backgrounds, "request_id")
        .join(request_highlights(spark, awkward_dir), "request_id")
    )
    assert_same_rows(daily_sheet_colors(spark, awkward_dir), expected)


def test_rerun_overwrites_only_target_partition(spark, tmp_path):
    folder = SheetFolder(spark, tmp_path, SALT)
    folder.write(
        make_sources_with_duplicates(spark, "2023-01-31", "2024-01-31"),
        ["2023-01-31", "2024-01-31"],
    )
    prior_year_mtimes = get_part_file_mtimes(folder.sheets.path(date(2023, 1, 31)))

    run = folder.write_day(sources(spark), 2024, 1, 31)

    assert (
        collect_tuples(folder.sheets.read(), "report_date")
        == [(date(2023, 1, 31),)] * 2
    )
    assert folder.colors.read([REPORT_DATE]).count() == 0
    assert (
        get_part_file_mtimes(folder.sheets.path(date(2023, 1, 31))) == prior_year_mtimes
    )
    (empty_sheet,) = get_part_file_mtimes(run.sheets[REPORT_DATE])
    assert empty_sheet.read_text().splitlines() == [
        ",".join(folder.sheets.schema.names[1:])
    ]


def test_write_month_to_date_excludes_today_and_does_not_duplicate_rows(
    spark, tmp_path
):
    lab = make_sources_with_duplicates(spark, "2024-02-01", "2024-02-02", "2024-02-03")
    folder = SheetFolder(spark, tmp_path, SALT)
    for today, sheet_count in [("2024-02-01", 0), ("2024-02-02", 1), ("2024-02-03", 2)]:
        assert len(folder.write_month_to_date(lab, today).sheets) == sheet_count
        assert folder.sheets.read().count() == 2 * sheet_count


def test_rerun_without_repeats_clears_stored_partition(spark, tmp_path):
    report = StoredReport(spark, tmp_path)
    report.run(
        make_sources_with_duplicates(spark, "2024-01-30", "2024-01-31"),
        ["2024-01-30", "2024-01-31"],
    )
    prior_day_mtimes = get_part_file_mtimes(report.rows.path(date(2024, 1, 30)))

    report.run(sources(spark), [REPORT_DATE])

    stored = spark.read.parquet(report.rows.folder)
    assert collect_tuples(stored, "report_date") == [(date(2024, 1, 30),)] * 2
    assert get_part_file_mtimes(report.rows.path(date(2024, 1, 30))) == prior_day_mtimes


def test_backfill_resumes_after_failure_between_write_and_commit(
    spark, tmp_path, monkeypatch
):
    lab = make_sources_with_duplicates(spark, "2024-01-30", "2024-02-02")
    start_date, end_date = "2024-01-29", "2024-02-02"
    report = StoredReport(spark, tmp_path)
    original_replace = DatePartitionedTable.replace

    def fail_after_january_write(table, dates, rows):
        original_replace(table, dates, rows)
        if REPORT_DATE in dates:
            raise OSError("lost the cluster")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(DatePartitionedTable, "replace", fail_after_january_write)
        report.backfill(lab, start_date, end_date)
    assert report.completed_dates() == set(date_range("2024-02-01", end_date))
    february_mtimes = get_part_file_mtimes(report.rows.path(date(2024, 2, 2)))

    assert report.backfill(lab, start_date, end_date) == date_range(
        start_date, "2024-01-31"
    )
    assert report.backfill(lab, start_date, end_date) == []
    assert get_part_file_mtimes(report.rows.path(date(2024, 2, 2))) == february_mtimes
    assert_same_rows(
        report.rows.read(), build_report(lab, date_range(start_date, end_date)).rows
    )
    totals = report.daily_totals(start_date, end_date).orderBy("report_date")
    assert collect_tuples(totals, "row_count") == [(0,), (2,), (0,), (0,), (2,)]
