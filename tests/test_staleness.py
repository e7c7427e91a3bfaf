"""Tests for stale report dates, checked against each date's morning and current reports."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from repeatscan.operators.history import (
    PatchHistory,
    parse_patches,
    drop_superseded_patches,
)
from repeatscan.plans import staleness
from repeatscan.queries.reports import stale_report_dates
from repeatscan.queries.reports_sql import report
from repeatscan.queries.shared_sql import ALL_REPORT_DATES, utc_start
from repeatscan.settings import TRANSFER_ENDPOINT
from repeatscan.storage.scratch import materialize
from tests.support import (
    PRODUCTS,
    parse_utc,
    make_patch_document,
    patch,
    request,
    run_sql,
    table,
    collect_tuples,
    with_status,
    write_tables,
)


def query_rows_by_request(data_dir, sql):
    rows_by_request = defaultdict(Counter)
    for row in run_sql(data_dir, sql).to_pylist():
        rows_by_request[row["report_date"], row["id"]][tuple(row.values())] += 1
    return dict(rows_by_request)


def build_morning_report_sql(day, morning_hour, days):
    cutoff = f"""{utc_start(f"DATE '{day}' + 1")} + {morning_hour * 3_600_000_000}"""
    return f"""
    WITH requests AS (
        FROM requests ANTI JOIN request_arrivals
        ON request_id = id AND epoch_us(arrived_at) >= {cutoff}
    ), patches AS (
        FROM patches ANTI JOIN patch_arrivals ON patch_id = id AND epoch_us(arrived_at) >= {cutoff}
    ) {report(f"SELECT DATE '{day}' AS report_date", days)}
    """


@pytest.mark.parametrize(
    "tables, hour, days", [("awkward_dir", 6, 30), ("sample_dir", 0, 7)]
)
def test_changes_match_diff_of_morning_and_current_reports(
    spark, request, tmp_path, tables, hour, days
):
    data_dir = request.getfixturevalue(tables)
    counts = stale_report_dates(
        spark,
        data_dir,
        morning_hour=hour,
        lookback_days=days,
        max_gap_days=days,
        folder=tmp_path,
    )
    counts = {day: day_counts for day, *day_counts in collect_tuples(counts)}
    written = spark.read.parquet(f"{tmp_path}/stale_requests")
    written = collect_tuples(written, "report_date", "request_id", "change")

    current_reports = query_rows_by_request(data_dir, report(ALL_REPORT_DATES, days))
    change_totals = Counter()
    dates_with_losses = sorted(
        day for day, day_counts in counts.items() if day_counts[3]
    )[:3]
    for day in {
        *(date(2023, 12, 27) + timedelta(7 * week) for week in range(8)),
        *dates_with_losses,
    }:
        morning = query_rows_by_request(
            data_dir, build_morning_report_sql(day, hour, days)
        )
        current = {key: rows for key, rows in current_reports.items() if key[0] == day}
        changes = {
            (
                *key,
                (
                    "gained"
                    if key not in morning
                    else "lost" if key not in current else "changed"
                ),
            )
            for key in morning | current
            if morning.get(key) != current.get(key)
        }
        assert {row for row in written if row[0] == day} == changes
        change_counts = Counter(change for *_, change in changes)
        expected = [
            len(morning),
            len(current),
            change_counts["gained"],
            change_counts["lost"],
            change_counts["changed"],
        ]
        assert counts.get(day) == (expected if changes else None)
        change_totals += change_counts
    assert change_totals["gained"] and change_totals["changed"]


def test_late_predecessor_removes_request_from_report(spark, tmp_path):
    timestamps = ["2024-01-31 20:00", "2024-01-31 21:00", "2024-01-01 01:00"]
    data_dir = write_tables(
        tmp_path,
        requests=[request(i, timestamp) for i, timestamp in enumerate(timestamps)],
        request_arrivals=[
            {"request_id": 2, "arrived_at": parse_utc("2024-02-01 06:00")}
        ],
        products=PRODUCTS,
    )
    assert collect_tuples(stale_report_dates(spark, data_dir)) == [
        (date(2024, 1, 31), 2, 2, 1, 1, 0)
    ]
    assert collect_tuples(stale_report_dates(spark, data_dir, morning_hour=7)) == []


def test_morning_reports_with_same_patches_reuse_history(spark, tmp_path, monkeypatch):
    days, patch_counts = range(1, 21), []

    def count_and_build_history(patches):
        patch_counts.append(patches.count())
        return PatchHistory(patches)

    monkeypatch.setattr(staleness, "PatchHistory", count_and_build_history)
    late_patch = patch(99, 1, with_status("Canceled"), "2024-02-01 00:00")
    data_dir = write_tables(
        tmp_path,
        requests=[request(day, f"2024-01-{day:02} 10:00") for day in days],
        patches=[
            late_patch,
            *(patch(day, day, with_status("Submitted")) for day in days),
        ],
        patch_arrivals=[{"patch_id": 99, "arrived_at": parse_utc("2024-01-04 12:00")}],
        products=PRODUCTS,
    )
    stale_dates = sorted(collect_tuples(stale_report_dates(spark, data_dir)))
    assert stale_dates == [(date(2024, 1, day), day, day, 0, 0, 1) for day in (2, 3)]
    # Each patch is processed once, plus request 1's early patch for cutoffs before its late patch.
    assert sum(patch_counts) == len(days) + 2


def test_request_is_materialized_once_across_report_dates(spark, tmp_path, monkeypatch):
    days, row_counts = range(1, 21), []

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(staleness, "materialize", materialize_and_count)
    data_dir = write_tables(
        tmp_path,
        requests=[request(day, f"2024-01-{day:02} 10:00") for day in days],
        patches=[patch(day, day, with_status("Submitted")) for day in days],
        products=PRODUCTS,
    )
    assert collect_tuples(stale_report_dates(spark, data_dir)) == []
    assert max(row_counts) == len(days)


def test_diff_handles_duplicate_ids_and_nulls(spark, tmp_path):
    on_time = parse_utc("2024-01-31 12:00")
    late = parse_utc("2024-02-03 00:00")
    duplicate_row = request(1, dob=None)
    unique_row = request(3, last_name="Ray")
    data_dir = write_tables(
        tmp_path,
        requests=[
            duplicate_row,
            duplicate_row,
            request(2, dob=None),
            unique_row,
            request(4, last_name="Ray"),
        ]
        + [request(5, first_name=None), request(6, None)],
        # A duplicate arrival record duplicates the request, so it counts as a repeat of itself.
        request_arrivals=[{"request_id": 3, "arrived_at": on_time}] * 2
        + [
            {"request_id": 2, "arrived_at": None},
            {"request_id": 4, "arrived_at": late},
        ],
        patches=[
            patch(1, 2, with_status("Canceled")),
            patch(2, 1, None, None),
            patch(3, None),
        ],
        patch_arrivals=[{"patch_id": 1, "arrived_at": late}] * 2,
        products=PRODUCTS,
    )
    # Request 4 is gained, 2 has a new status, and 1 and 3 had more rows in the morning report.
    assert collect_tuples(stale_report_dates(spark, data_dir)) == [
        (date(2024, 1, 31), 3, 4, 1, 0, 3)
    ]


def test_pruning_patch_history_preserves_counts(spark, awkward_dir, monkeypatch):
    def compute_counts(history_threshold):
        monkeypatch.setattr(staleness, "_LONG_HISTORY", history_threshold)
        return sorted(collect_tuples(stale_report_dates(spark, awkward_dir)))

    assert compute_counts(0) == compute_counts(10**9)


def test_only_superseded_patches_are_dropped(spark):
    sent_document = with_status("Sent")
    rows = [
        patch(i, 1, sent_document, f"2024-01-31 10:{(i + 20) % 30:02}")
        for i in range(30)
    ]
    rows[3] |= {"created_by_endpoint": TRANSFER_ENDPOINT}
    rows[5], rows[6] = patch(5, 1, make_patch_document("a")), patch(
        6, 1, make_patch_document("b")
    )
    parsed = parse_patches(table(spark, "patches", rows)).selectExpr(
        "*", "patch_id < 20 AS early"
    )
    retained_ids = collect_tuples(drop_superseded_patches(parsed, "early"), "patch_id")
    assert sorted(patch_id for (patch_id,) in retained_ids) == [
        0,
        3,
        5,
        6,
        9,
        19,
        20,
        29,
    ]


def test_empty_tables_have_no_stale_dates(spark, empty_dir):
    assert collect_tuples(stale_report_dates(spark, empty_dir)) == []
