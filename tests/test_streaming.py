"""Tests that streaming jobs converge to the batch result despite out-of-order data and failures."""

import random
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, count, count_distinct, expr

from repeatscan.functions.utc import DAY, utc_date
from repeatscan.operators.detection import find_repeats
from repeatscan.operators.follow_ups import Timeline
from repeatscan.operators.history import PatchHistory, is_transfer
from repeatscan.plans.report import build_report
from repeatscan.sources.tables import SchemaError, read_sources
from repeatscan.storage import batches
from repeatscan.storage.batches import BatchTable
from repeatscan.streaming.base import batch_time_range_filter, read_stream
from repeatscan.streaming.patches import KitTransfers, PatchResends, RequestStates
from repeatscan.streaming.report import STATIC_SOURCES, LiveReport
from repeatscan.streaming.requests import (
    DailyRepeats,
    FacilityDayCounts,
    FollowUpAlerts,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_utc,
    make_patch_document,
    patch,
    plan_of,
    request,
    session_settings,
    sources,
    table,
    collect_tuples,
)


def all_repeats(lab):
    return find_repeats(lab.requests, lab.patches, lab.products)


def all_alerts(lab):
    return (
        Timeline(lab.requests)
        .follow_ups()
        .select("request_id", "previous_id", "gap_days")
    )


def all_day_counts(lab):
    return (
        lab.requests.filter(
            "first_name <> '' AND last_name <> '' AND facility_id IS NOT NULL"
        )
        .groupBy("facility_id", utc_date("created_at").alias("created_date"))
        .agg(
            count("*").alias("request_count"),
            count_distinct(array("barcode")).alias("barcode_count"),
        )
    )


def all_states(lab):
    history = PatchHistory(lab.patches)
    counts = history.summary().select("request_id", "patch_count", "transfer_count")
    return counts.join(history.state(), "request_id", "left")


def all_survivors(lab):
    return (
        lab.patches.groupBy(lab.patches.drop("id").columns)
        .agg(F.min("id").alias("id"), count("*").alias("copy_count"))
        .select(*lab.patches.columns, "copy_count")
    )


def all_transfers(lab):
    delay = "(unix_micros(p.created_at) - unix_micros(r.created_at))"
    return (
        lab.patches.alias("p")
        .join(lab.requests.alias("r"), expr("r.id = request_id"))
        .filter(is_transfer() & expr(delay).between(0, 30 * DAY))
        .selectExpr(
            "p.id", "request_id", "facility_id", "barcode", f"{delay} div 1000000"
        )
        .toDF("patch_id", "request_id", "facility_id", "barcode", "delay_seconds")
    )


def whole_report(lab):
    (dates,) = lab.requests.agg(collect_set(utc_date("created_at"))).first()
    return build_report(lab, dates).rows


class StreamingJobCase(NamedTuple):
    job_type: type
    streamed: list[str]
    expected: Callable
    static: tuple[str, ...] = ()
    writes_per_batch: int = 2


parametrize_jobs = pytest.mark.parametrize(
    "case",
    [
        StreamingJobCase(
            DailyRepeats, ["requests"], all_repeats, ("patches", "products")
        ),
        StreamingJobCase(FollowUpAlerts, ["requests"], all_alerts),
        StreamingJobCase(FacilityDayCounts, ["requests"], all_day_counts),
        StreamingJobCase(RequestStates, ["patches"], all_states),
        StreamingJobCase(PatchResends, ["patches"], all_survivors),
        StreamingJobCase(KitTransfers, ["requests", "patches"], all_transfers),
        StreamingJobCase(
            LiveReport, ["requests", "patches"], whole_report, STATIC_SOURCES, 3
        ),
    ],
    ids=lambda case: case.job_type.__name__,
)


class StreamingJobHarness:
    """Manage a job's landing folders and recreate the job on each run to simulate a restart."""

    def __init__(self, case, lab, folder):
        self._case = case
        self._lab = lab
        self._folder = folder
        for name in case.streamed:
            (folder / name).mkdir()

    def land(self, name, rows):
        file_index = len(list((self._folder / name).iterdir()))
        pq.write_table(
            make_arrow_table(name, rows), self._folder / name / f"{file_index}.parquet"
        )

    def run(self):
        spark, case = self._lab.spark, self._case
        job = case.job_type(
            spark, self._folder / "job", *(self._lab[name] for name in case.static)
        )
        streams = [
            read_stream(spark, f"{self._folder}/{name}", name, 1)
            for name in case.streamed
        ]
        job.start(*streams).awaitTermination()
        return job.read()


@pytest.fixture(scope="module")
def lab(spark, awkward_dir):
    return read_sources(spark, awkward_dir)


@parametrize_jobs
def test_matches_batch_with_out_of_order_data_and_failure_after_each_write(
    case, lab, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(case, lab, tmp_path)
    for name in case.streamed:
        rows = generate_edge_case_tables()[name]
        random.Random(3).shuffle(rows)
        harness.land(name, rows[::2])
        harness.land(name, rows[1::2])

    original_write = BatchTable._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("lost the cluster")

    monkeypatch.setattr(BatchTable, "_write", write_and_fail)
    failures = 0
    while True:
        try:
            result = harness.run()
            break
        except StreamingQueryException as error:
            failures += 1
            assert (
                "lost the cluster" in str(error)
                and failures <= 2 * case.writes_per_batch
            )
    assert failures >= 2 and result.count() > 0
    assert_same_rows(result, case.expected(lab))


@parametrize_jobs
def test_matches_batch_with_empty_micro_batch_reverse_order_and_compaction(
    case, lab, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_STEPS_PER_MERGE", 2)
    harness = StreamingJobHarness(case, lab, tmp_path)
    for name in case.streamed:
        harness.land(name, [])
    assert harness.run().count() == 0

    for batch_slice in (slice(0, 500), slice(500, 520), slice(520, None)):
        for name in case.streamed:
            rows = sorted(
                generate_edge_case_tables()[name],
                key=lambda row: str(row["created_at"]),
            )
            harness.land(name, rows[::-1][batch_slice])
        result = harness.run()
    assert_same_rows(result, case.expected(lab))


def test_read_stream_rejects_schema_mismatch(spark, tmp_path):
    pq.write_table(make_arrow_table("patches", []), tmp_path / "0.parquet")
    with pytest.raises(SchemaError, match="requests.uuid is missing"):
        read_stream(spark, str(tmp_path), "requests")


def test_rejects_existing_tables_without_checkpoint(spark, lab, tmp_path):
    FacilityDayCounts(spark, tmp_path).process("0", lab.requests)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        FacilityDayCounts(spark, tmp_path)


def test_late_request_can_retract_repeats_on_later_date(spark, tmp_path):
    harness = StreamingJobHarness(
        StreamingJobCase(
            DailyRepeats, ["requests"], all_repeats, ("patches", "products")
        ),
        sources(spark),
        tmp_path,
    )
    harness.land(
        "requests", [request(1, "2024-01-31 20:00"), request(2, "2024-01-31 21:00")]
    )
    assert sorted(collect_tuples(harness.run(), "request_id")) == [(1,), (2,)]
    # The late request becomes request 1's predecessor, with a gap of more than 30.5 days.
    harness.land("requests", [request(3, "2024-01-01 01:00")])
    assert sorted(collect_tuples(harness.run(), "request_id")) == [(2,), (3,)]


def test_late_request_in_large_group_writes_only_two_alerts(spark, tmp_path):
    start = parse_utc("2024-01-01 00:00")
    group = [
        request(i) | {"created_at": start + timedelta(minutes=i)} for i in range(5000)
    ]
    job = FollowUpAlerts(spark, tmp_path)
    job.process("0", table(spark, "requests", group))
    job.process("1", table(spark, "requests", [request(9000, "2024-01-01 01:00:30")]))
    written = spark.read.parquet(f"{tmp_path}/alerts/step=2/batch=1")
    assert sorted(collect_tuples(written, "request_id", "previous_id")) == [
        (61, 9000),
        (9000, 60),
    ]


def test_time_range_filter_selects_only_nearby_history_for_old_outlier(spark):
    def make_requests(*timestamps):
        return table(
            spark,
            "requests",
            [request(i, timestamp) for i, timestamp in enumerate(timestamps)],
        )

    history = make_requests(
        "2020-01-07", "2020-01-08", "2020-01-12 23:59", "2022-06-01", "2024-01-30"
    )
    filtered = history.filter(
        batch_time_range_filter(
            make_requests("2020-01-10 12:00", "2024-01-31 12:00"), days=2
        )
    )
    assert sorted(collect_tuples(filtered, "id")) == [(1,), (2,), (4,)]


def test_duplicate_lookup_pushes_down_batch_date_range(spark, tmp_path, monkeypatch):
    job, plans = PatchResends(spark, tmp_path), []
    job.process(
        "0", table(spark, "patches", [patch(1, 1, created_at="2020-01-01 10:00")])
    )
    monkeypatch.setattr(
        BatchTable, "append", lambda _table, _, df: plans.append(plan_of(df))
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        job.process("1", table(spark, "patches", [patch(2, 1), patch(3, 900_000)]))
    assert (
        "GreaterThanOrEqual(day,2024-01-31), LessThanOrEqual(day,2024-01-31)"
        in plans[0]
    )


def test_live_report_updates_on_other_persons_requests_and_late_patches(
    spark, tmp_path
):
    case = StreamingJobCase(
        LiveReport, ["requests", "patches"], whole_report, STATIC_SOURCES
    )
    harness = StreamingJobHarness(case, sources(spark), tmp_path)
    panel_fields = {"product_id": 2, "facility_id": 7}
    harness.land(
        "patches",
        [patch(1, 1, make_patch_document("A")), patch(2, 2, make_patch_document("A"))],
    )
    assert harness.run().count() == 0
    harness.land("requests", [request(1, **panel_fields), request(2, **panel_fields)])
    assert (
        collect_tuples(harness.run(), "test_offering_names", "clinic_barcode_volume")
        == [("A", 1)] * 2
    )
    harness.land(
        "requests",
        [request(3, "2024-01-05 10:00", last_name="Ray", barcode="b", **panel_fields)],
    )
    assert (
        collect_tuples(harness.run(), "test_offering_names", "clinic_barcode_volume")
        == [("A", 2)] * 2
    )
    harness.land("patches", [patch(3, 1, make_patch_document("B"))])
    assert harness.run().count() == 0


def test_live_report_keeps_one_row_per_id_with_duplicates_or_null_facility(
    spark, tmp_path
):
    case = StreamingJobCase(
        LiveReport, ["requests", "patches"], whole_report, STATIC_SOURCES
    )
    harness = StreamingJobHarness(case, sources(spark), tmp_path)
    duplicate_row = request(1, facility_id=7)
    harness.land(
        "requests", [duplicate_row, duplicate_row, request(2), request(3, None)]
    )
    assert sorted(collect_tuples(harness.run(), "id", "clinic_barcode_volume")) == [
        (1, 1),
        (2, None),
    ]
    other_person_row = request(
        4, "2024-01-05 10:00", last_name="Ray", barcode="b", facility_id=7
    )
    harness.land(
        "requests", [other_person_row, request(5, "2024-02-02 10:00", product_id=2)]
    )
    assert sorted(collect_tuples(harness.run(), "id", "clinic_barcode_volume")) == [
        (1, 2),
        (2, None),
    ]
