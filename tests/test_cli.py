"""Tests for the command-line interface."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from repeatscan.cli import main
from repeatscan.operators.detection import find_candidates
from repeatscan.session import NAME_SALT_SETTING
from repeatscan.sources.tables import read_sources
from repeatscan.storage import csv_files
from repeatscan.streaming.requests import FollowUpAlerts
from tests.support import (
    PRODUCTS,
    patch,
    plan_of,
    request,
    session_settings,
    table,
    collect_tuples,
    write_extracts,
    write_tables,
)

REQUESTS = [request(1, "2024-01-20 10:00"), request(2)]


@pytest.fixture
def folders(spark, tmp_path):
    """Yield CLI path options for a dataset with one repeat and one truncated JSON document."""
    write_tables(
        tmp_path, requests=REQUESTS, products=PRODUCTS, patches=[patch(1, 1, "{")]
    )
    # Dummy salt, for tests only.
    with session_settings(spark, {NAME_SALT_SETTING: "test salt"}):
        yield ["--data", str(tmp_path), "--out", str(tmp_path / "out")]


def test_day_writes_sheet(folders, tmp_path, capsys):
    main(["day", "2024-01-31", "--request-url", "https://lab.example/r/", *folders])
    (sheet,) = (tmp_path / "out/sheets/report_date=2024-01-31").glob("part-*.csv")
    assert "https://lab.example/r/2" in sheet.read_text()
    assert "1 sheet(s), 1 invalid document(s) skipped" in capsys.readouterr().out


def test_month_lists_sheets_newest_first(folders, capsys):
    main(["month", "2024", "2", "--today", "2024-02-03", *folders])
    listed_dates = [line[-10:] for line in capsys.readouterr().out.splitlines()[:-1]]
    assert listed_dates == ["2024-02-02", "2024-02-01"]


def test_backfill_applies_lookback_option(spark, folders, tmp_path, capsys):
    main(["backfill", "2024-01-30", "2024-01-31", "--lookback-days", "7", *folders])
    assert capsys.readouterr().out == "completed 2024-01-30 to 2024-01-31\n"
    assert spark.read.parquet(f"{tmp_path}/out/rows").count() == 0


def test_rerun_can_exclude_placeholder_patient(spark, folders, tmp_path):
    for options, row_count in [([], 2), (["--placeholder", "ann", "LEE"], 0)]:
        main(["store", "2024-01-31", *options, *folders])
        assert spark.read.parquet(f"{tmp_path}/out/rows").count() == row_count


def test_strict_json_exits_with_error_message(folders):
    with pytest.raises(SystemExit, match="not valid JSON"):
        main(["store", "2024-01-31", "--strict-json", *folders])


def test_writing_sheets_requires_salt(spark, tmp_path):
    with pytest.raises(SystemExit, match=NAME_SALT_SETTING):
        main(["month-to-date", "--data", str(tmp_path), "--out", str(tmp_path)])


def test_check_profiles_valid_sources_and_reports_missing_column(
    folders, tmp_path, capsys
):
    main(["check", *folders[:2]])
    assert "patches.request_id" in capsys.readouterr().out
    pq.write_table(pa.table({"id": [1]}), tmp_path / "kits.parquet")
    with pytest.raises(SystemExit, match="kits.order_id is missing"):
        main(["check", *folders[:2]])


def test_query_accepts_parameters(spark, folders, tmp_path):
    main(
        [
            "query",
            "lookback_sensitivity",
            "report_date=2024-01-31",
            "ranges=[[20,20]]",
            *folders,
        ]
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out")) == [(20, 20, 2, 2, 1)]


def test_load_extract_reports_row_counts(spark, tmp_path, capsys):
    extract_dir = str(tmp_path / "extract")
    table(spark, "requests", REQUESTS).write.options(**csv_files.WRITE_OPTIONS).csv(
        extract_dir
    )
    main(["load-extract", "--data", extract_dir, "--out", str(tmp_path / "out")])
    assert capsys.readouterr().out == "2 request(s) stored, 0 set aside\n"


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    table(spark, "requests", REQUESTS).write.parquet(f"{tmp_path}/requests.parquet")
    main(["stream", "alerts", "--data", str(tmp_path), "--out", f"{tmp_path}/out"])
    assert collect_tuples(FollowUpAlerts(spark, f"{tmp_path}/out").read()) == [
        (2, 1, 11)
    ]


def test_query_and_stream_apply_lookback_and_gap_options(spark, tmp_path):
    write_tables(
        tmp_path, requests=[request(1, "2023-12-01"), request(2)], products=PRODUCTS
    )
    spark.read.parquet(f"{tmp_path}/requests.parquet").write.save(
        f"{tmp_path}/in/requests.parquet"
    )
    range_options = ["--lookback-days", "90", "--max-gap-days", "90"]
    for out, options, repeat_count in [
        (tmp_path / "a", [], 0),
        (tmp_path / "b", range_options, 1),
    ]:
        main(
            [
                "query",
                "repeat_requests",
                *options,
                "--data",
                str(tmp_path),
                "--out",
                f"{out}/q",
            ]
        )
        assert spark.read.parquet(f"{out}/q").count() == 2 * repeat_count
        main(
            [
                "stream",
                "alerts",
                *options,
                "--data",
                f"{tmp_path}/in",
                "--out",
                f"{out}/s",
            ]
        )
        assert FollowUpAlerts(spark, f"{out}/s").read().count() == repeat_count


def test_query_rejects_unsupported_option(folders):
    with pytest.raises(
        SystemExit, match="--max-gap-days does not apply to latest_status"
    ):
        main(["query", "latest_status", "--max-gap-days", "7", *folders])


@pytest.mark.parametrize("name", ["name_tokens", "daily_report_sheet"])
def test_query_requires_salt_to_write_tokens(spark, tmp_path, name):
    with pytest.raises(SystemExit, match=NAME_SALT_SETTING):
        main(["query", name, "--data", str(tmp_path), "--out", f"{tmp_path}/out"])


def test_day_builds_sheet_from_loaded_extracts(spark, folders, tmp_path):
    sources = read_sources(spark, tmp_path)
    store_dir = f"{tmp_path}/store"
    extract_dir = write_extracts(tmp_path / "delivery", **vars(sources))
    main(["load-extract", "--data", extract_dir, "--out", store_dir])
    main(["day", "2024-01-31", "--data", store_dir, *folders[2:]])
    (sheet,) = (tmp_path / "out/sheets/report_date=2024-01-31").glob("part-*.csv")
    assert len(sheet.read_text().splitlines()) == 3
    candidates_df = find_candidates(
        read_sources(spark, store_dir).requests, ["2024-01-31"]
    )
    assert "PartitionFilters: [isnotnull(created_date" in plan_of(candidates_df)
