"""Test the physical plan properties that the jobs depend on at scale."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from repeatscan.functions.utc import utc_date
from repeatscan.operators import lookups
from repeatscan.operators.detection import find_candidates
from repeatscan.operators.history import PatchHistory, parse_patches
from repeatscan.plans.report import build_patch_facts, join_facts
from repeatscan.queries import detection, follow_ups, history, linkage, quality, reports
from repeatscan.queries.reports_sql import DAILY_REPORT
from repeatscan.settings import ReportSettings
from repeatscan.sources.tables import read_table, read_tables
from repeatscan.storage.scratch import materialize
from repeatscan.streaming.report import STATIC_SOURCES, LiveReport
from tests.support import (
    assert_matches_sql,
    find_broadcasts,
    patch,
    plan_of,
    session_settings,
    find_shuffles,
    find_sorts,
    sources,
    collect_tuples,
    with_status,
)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_scan_pushes_down_lookback_filter_and_prunes_columns(spark, sample_dir):
    scans = re.findall(
        "FileScan.*", plan_of(detection.repeat_candidates(spark, sample_dir))
    )
    assert scans
    for scan in scans:
        assert "GreaterThan(created_at," in scan and "LessThan(created_at," in scan
        assert "barcode" not in scan


def test_find_candidates_uses_one_scan_and_one_shuffle_without_skew(spark, sample_dir):
    plan = plan_of(find_candidates(read_table(spark, sample_dir, "requests")))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_distant_report_dates_push_down_separate_ranges(spark, sample_dir):
    requests = read_table(spark, sample_dir, "requests")
    plan = plan_of(find_candidates(requests, ["2023-11-05", "2024-02-20"]))
    assert "Or(And(GreaterThan(created_at," in plan


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet, including intermediate tables."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def test_large_report_drops_json_and_prefilters_sources_before_shuffle(
    spark, sample_dir, written, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            reports.daily_report(spark, sample_dir), sample_dir, DAILY_REPORT
        )
        second_pass = detection.repeat_requests(spark, sample_dir)
        shuffles = [
            shuffle for df in [*written, second_pass] for shuffle in find_shuffles(df)
        ]
    assert not [columns for columns, _ in shuffles if "data" in columns]
    for source in ("patches", "lab_orders", "kits", "samples"):
        first_shuffle = min(
            (plan for _, plan in shuffles if f"/{source}.parquet" in plan), key=len
        )
        assert re.search(r"BroadcastHashJoin .*_block.*LeftSemi", first_shuffle)


def test_live_report_does_not_broadcast_per_request_or_per_date_facts(
    spark, awkward_dir, written, tmp_path
):
    requests, patches, *static_tables = read_tables(
        spark, awkward_dir, "requests", "patches", *STATIC_SOURCES
    )
    events = requests.select(struct("*").alias("request"))
    events = events.unionByName(patches.select(struct("*").alias("patch")), True)
    job = LiveReport(spark, str(tmp_path), *static_tables)
    for batch in range(2):
        job.process(
            str(batch),
            events.filter(f"pmod(coalesce(request.id, patch.id), 2) = {batch}"),
        )
    broadcasts = [columns for df in written for columns, _ in find_broadcasts(df)]
    # Affected persons, keyed by time bucket, are broadcast because a count showed they are few.
    broadcast_columns = {
        name
        for columns in broadcasts
        if "_wanted_block" not in columns
        for name in columns
    }
    assert "product_name" in broadcast_columns
    assert not broadcast_columns & {
        "barcode_volume",
        "clinic_barcode_volume",
        "redo_to",
        "searches",
        "tests",
    }


def test_live_report_sorts_full_rows_only_after_shuffle(
    spark, awkward_dir, written, tmp_path
):
    requests, patches, *static_tables = read_tables(
        spark, awkward_dir, "requests", "patches", *STATIC_SOURCES
    )
    events = requests.select(struct("*").alias("request"))
    events = events.unionByName(patches.select(struct("*").alias("patch")), True)
    job = LiveReport(spark, str(tmp_path), *static_tables)
    for batch in range(2):
        job.process(
            str(batch),
            events.filter(f"pmod(coalesce(request.id, patch.id), 2) = {batch}"),
        )

    def filter_full_row_plans(nodes):
        return [
            plan for columns, plan in nodes if {"old", "clinic_name"} & set(columns)
        ]

    changes = written[-1]
    assert len(filter_full_row_plans(find_shuffles(changes))) == 1
    # One sort pairs up the rows; the other orders the changed rows for the output file.
    assert len(filter_full_row_plans(find_sorts(changes))) == 2
    read_sorts = filter_full_row_plans(find_sorts(job.read()))
    assert read_sorts and all("Exchange" in plan for plan in read_sorts)

    (latest_date,) = requests.agg(F.max(utc_date("created_at"))).first()
    volumes = [df for df in written if "barcode_volume" in df.columns][-1]
    assert volumes.agg(F.max("report_date")).first()[0] == latest_date


def test_latest_values_use_one_scan_and_preserve_ties_and_nulls(spark):
    def make_specimen(barcode):
        return {"specimen": {"barcode": barcode}}

    patches = [
        patch(1, 1, make_specimen("a") | with_status("Sent")),
        *[patch(2, 1, make_specimen("b"))] * 2,
        patch(3, 1, with_status(None), "2024-01-31 12:00"),
        patch(4, 1, with_status("Held"), "2024-01-31 12:00"),
        patch(5, 1, make_specimen("undated"), None),
        patch(6, 2, with_status("Sent")),
        patch(7, 3),
    ]
    lab = sources(spark, patches=patches)
    parsed = materialize(parse_patches(lab.patches))
    facts = build_patch_facts(PatchHistory(parsed), lab.users, ReportSettings())
    joined = join_facts(spark.range(1, 4).toDF("request_id"), facts)
    assert Counter(
        collect_tuples(joined, "request_id", "specimen_barcode", "status", "copies")
    ) == Counter(
        [(1, "a", None, 1), (1, "a", "Held", 1), (1, "b", None, 2), (1, "b", "Held", 2)]
        + [(2, None, "Sent", 1), (3, None, None, 1)]
    )
    # One scan for the creators, and one for all latest values.
    assert plan_of(joined).count("FileScan") == 2


def test_near_name_patterns_and_labels_are_computed_once(spark, sample_dir, written):
    pairs_plan = plan_of(linkage.near_name_pairs(spark, sample_dir))
    assert pairs_plan.count("FileScan") == 3 and "Generate" not in pairs_plan

    written.clear()
    repeats = linkage.repeats_by_near_name(spark, sample_dir)
    plans = "\n".join(map(plan_of, [*written, repeats]))
    scans = re.findall(r"FileScan.*requests\.parquet.*", plans)
    assert len(scans) == 3 and all("GreaterThan(created_at," in scan for scan in scans)


def test_report_parses_json_once_without_nested_loop_joins_or_python_udfs(
    spark, sample_dir, written
):
    report = reports.daily_report(spark, sample_dir)
    plans = "\n".join(map(plan_of, [*written, report]))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plans)
    assert plans.count("parseJson") == 1
    (patch_scan,) = re.findall(r"FileScan.*patches\.parquet.*", plans)
    assert "GreaterThanOrEqual(request_id," in patch_scan


@pytest.mark.parametrize(
    "query",
    [history.request_state_as_of, history.latest_status, history.request_test_lists],
)
def test_json_documents_are_parsed_once(spark, sample_dir, query):
    assert plan_of(query(spark, sample_dir)).count("parseJson") == 1


def test_parsed_patches_are_not_auto_broadcast(spark, sample_dir):
    threshold = os.path.getsize(f"{sample_dir}/patches.parquet") // 5
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        statuses = follow_ups.status_at_follow_up(spark, sample_dir)
        assert not [
            columns
            for columns, plan in find_broadcasts(statuses)
            if "parseJson" in plan
        ]


def test_late_request_profile_is_partitioned_by_slice(spark, sample_dir):
    plan = plan_of(quality.late_request_profile(spark, sample_dir))
    assert "_slice" in plan and not re.search("NestedLoop|SinglePartition", plan)


def test_patch_summary_prunes_json_column(spark, sample_dir):
    assert "data:string" not in plan_of(
        history.request_patch_summary(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [history.request_test_lists, follow_ups.top_repeat_creators]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query", [history.status_periods, follow_ups.follow_up_differences]
)
def test_windows_use_one_shuffle_without_skew(spark, sample_dir, query):
    assert plan_of(query(spark, sample_dir)).count("Exchange") == 1
