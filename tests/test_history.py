"""Tests for deriving request attributes from patch history."""

from repeatscan.functions.documents import SPECIMEN
from repeatscan.operators.history import PatchHistory
from repeatscan.settings import TRANSFER_ENDPOINT
from tests.support import (
    parse_utc,
    make_patch_document,
    patch,
    table,
    collect_tuples,
    with_status,
)

EARLY = "2024-01-10 08:00"
NOON = "2024-01-10 12:00"
LATE = "2024-01-10 18:00"


def make_patch_history(spark, *patches):
    return PatchHistory(table(spark, "patches", patches))


def specimen(barcode):
    return {"specimen": {"barcode": barcode}}


def test_aggregates_test_names_and_statuses_per_request(spark):
    test_lists_df = make_patch_history(
        spark,
        patch(1, 1, make_patch_document("b", "a", status="old"), LATE),
        patch(2, 1, make_patch_document("b", status="new"), EARLY),
        patch(3, 2, make_patch_document("a", "a", "B", "")),
        patch(4, 3, make_patch_document(None, status="nameless")),
        patch(5, 3, make_patch_document("a", status=None)),
        patch(6, 4, make_patch_document(None, status=None)),
        patch(7, 5, make_patch_document()),
    ).test_lists()
    assert sorted(collect_tuples(test_lists_df)) == [
        (1, "a;b", "old;new"),
        (2, ";B;a;a", ";".join(["ordered"] * 4)),
        (3, "a", "nameless"),
        (4, None, None),
    ]


def test_latest_null_value_is_not_forward_filled(spark):
    latest_df = make_patch_history(
        spark,
        patch(2, 1, specimen("old"), EARLY),
        patch(1, 1, specimen("new"), NOON),
        patch(3, 1, with_status("no specimen"), LATE),
        patch(4, 2, specimen("old"), EARLY),
        patch(5, 2, {"specimen": None}, LATE),
        patch(6, 3, specimen("undated"), None),
    ).latest(SPECIMEN)
    assert sorted(collect_tuples(latest_df, "request_id", "specimen_barcode")) == [
        (1, "new"),
        (2, None),
    ]


def test_latest_keeps_all_ties_unless_one_is_requested(spark):
    history = make_patch_history(
        spark, patch(1, 1, specimen("z")), patch(2, 1, specimen("a"))
    )
    assert sorted(collect_tuples(history.latest(SPECIMEN), "specimen_barcode")) == [
        ("a",),
        ("z",),
    ]
    assert collect_tuples(history.latest(SPECIMEN, ties="one"), "specimen_barcode") == [
        ("a",)
    ]


def test_creator_comes_from_patch_with_lowest_id(spark):
    history = make_patch_history(
        spark,
        patch(
            5,
            1,
            created_at=LATE,
            created_by_id=50,
            created_by_endpoint=TRANSFER_ENDPOINT,
        ),
        patch(9, 1, created_at=EARLY, created_by_id=90, created_by_endpoint="/move/"),
        patch(10, 2, created_by_endpoint=TRANSFER_ENDPOINT.upper()),
        patch(11, 2, created_by_id=90, created_by_endpoint="/move/"),
    )
    assert sorted(collect_tuples(history.summary())) == [
        (1, 2, 1, 5, 50),
        (2, 2, 0, 10, None),
    ]
    assert collect_tuples(history.summary("/move/"), "transfer_count") == [(1,), (1,)]


def test_status_periods_are_contiguous(spark):
    statuses = [
        ("New", EARLY),
        ("New", EARLY),
        (None, NOON),
        (None, NOON),
        ("New", NOON),
    ]
    patches = [
        patch(i, 1, with_status(name), time) for i, (name, time) in enumerate(statuses)
    ]
    assert collect_tuples(
        make_patch_history(spark, *patches).status_periods().orderBy("period_no")
    ) == [
        (1, 1, "New", parse_utc(EARLY), parse_utc(NOON), 2),
        (1, 2, None, parse_utc(NOON), parse_utc(NOON), 2),
        (1, 3, "New", parse_utc(NOON), None, 1),
    ]
