"""Tests that incrementally updated tables match a full rebuild."""

import pytest
from pyspark.sql.functions import col

from repeatscan.operators.detection import find_repeats
from repeatscan.plans.stored_repeats import StoredRepeats, describe_changes
from repeatscan.plans.stored_statuses import StoredTestStatuses
from repeatscan.queries.history_sql import MERGED_TEST_STATUSES
from repeatscan.settings import RepeatRule
from repeatscan.sources.tables import read_table, read_tables
from tests.support import (
    PRODUCTS,
    assert_matches_sql,
    assert_same_rows,
    make_patch_document,
    patch,
    request,
    table,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("rule", "one_in"),
    [(RepeatRule(), 23), (RepeatRule(3, 1), 101), (RepeatRule(1, 0), 47)],
)
def test_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path, rule, one_in
):
    requests_df, patches_df, products_df = read_tables(
        spark, awkward_dir, "requests", "patches", "products"
    )
    is_new = col("id") % one_in == 0
    store = StoredRepeats(spark, tmp_path, rule)
    store.build(
        "old", requests_df.filter(~is_new), patches_df.filter(~is_new), products_df
    )

    def refresh(batch_id):
        new_rows = {
            "new_requests": requests_df.filter(is_new),
            "new_patches": patches_df.filter(is_new),
        }
        return store.refresh(batch_id, requests_df, patches_df, products_df, **new_rows)

    assert refresh("first").count() > 0
    assert refresh("first").count() == refresh("second").count() == 0
    assert_same_rows(
        store.read(), find_repeats(requests_df, patches_df, products_df, rule=rule)
    )
    with pytest.raises(ValueError, match="built already"):
        store.build("again", requests_df, patches_df, products_df)


def test_patch_only_refresh_updates_past_report_date(spark, tmp_path):
    requests_df = table(
        spark, "requests", [request(i, product_id=2) for i in (1, 2, 3, 4)]
    )
    products_df = table(spark, "products", PRODUCTS)
    tests = {1: "a", 2: "a", 3: "ab", 4: "c"}
    old_df = table(
        spark, "patches", [patch(i, i, make_patch_document(*tests[i])) for i in tests]
    )
    new_df = table(
        spark, "patches", [patch(9, 2, make_patch_document("b"), "2024-06-01")]
    )
    store = StoredRepeats(spark, tmp_path)
    store.build("old", requests_df, old_df, products_df)

    changes_df = store.refresh(
        "new",
        requests_df,
        old_df.union(new_df),
        products_df,
        new_requests=requests_df.limit(0),
        new_patches=new_df,
    )
    assert sorted(collect_tuples(describe_changes(changes_df).drop("report_date"))) == [
        (1, "delete", "Panela", None, 2, None),
        (2, "update", "Panela", "Panela;b", 2, 2),
        (3, "insert", None, "Panela;b", None, 2),
    ]


def test_status_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    patches_df = read_table(spark, awkward_dir, "patches")
    store = StoredTestStatuses(spark, tmp_path)
    store.merge("newer", patches_df.filter("id >= 2000"))
    store.merge("older", patches_df.filter("id < 2000"))
    store.merge("older-again", patches_df.filter("id < 1000"))
    assert_matches_sql(store.read(), awkward_dir, MERGED_TEST_STATUSES)


def test_merge_by_month_resumes_after_partial_load(spark, awkward_dir, tmp_path):
    patches_df = read_table(spark, awkward_dir, "patches")
    store = StoredTestStatuses(spark, tmp_path)
    store.merge_by_month(
        patches_df.filter("created_at < TIMESTAMP '2024-01-01 00:00:00Z'")
    )
    store.merge_by_month(patches_df)
    months = [batch_id.partition("_")[0] for batch_id in store.merged_batches()]
    assert months == ["2023-12", "2024-01", "2024-02", "undated"]
    assert_matches_sql(store.read(), awkward_dir, MERGED_TEST_STATUSES)


def test_merge_by_month_applies_late_arriving_and_undated_patches(spark, tmp_path):
    initial = [
        patch(1, 1, make_patch_document("A")),
        patch(2, 1, make_patch_document("B"), None),
    ]
    late = [
        patch(3, 1, make_patch_document("A", status="done")),
        patch(4, 2, make_patch_document("C"), None),
    ]
    incremental, rebuilt = (
        StoredTestStatuses(spark, tmp_path / name) for name in ("reused", "fresh")
    )
    incremental.merge_by_month(table(spark, "patches", initial))
    for store in (incremental, rebuilt):
        store.merge_by_month(table(spark, "patches", initial + late))
    assert (1, "A", 3, "done") in collect_tuples(incremental.read())
    assert_same_rows(incremental.read(), rebuilt.read())
