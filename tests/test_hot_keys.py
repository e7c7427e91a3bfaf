"""Tests that core operators produce exact results and balanced partitions under data skew."""

import random

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id

from repeatscan.operators import lookups, windows
from repeatscan.operators.copies import expand_copies
from repeatscan.operators.detection import find_candidate_requests
from repeatscan.operators.lookups import exclude_by_ids, join_lookup, filter_by_ids
from repeatscan.operators.windows import MIN_SLICE_ROWS_SETTING, GroupWindows
from tests.support import (
    parse_utc,
    plan_of,
    records,
    session_settings,
    find_shuffles,
    collect_tuples,
)

# Make a table with tens of thousands of rows behave like one that is too large to broadcast.
LARGE_CLUSTER_CONF = {
    MIN_SLICE_ROWS_SETTING: "500",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def half_hot(spark):
    """Yield a skewed DataFrame in which half of the rows have key 0."""
    with session_settings(spark, LARGE_CLUSTER_CONF):
        yield spark.range(0, 60_000, 1, 16).withColumn("key", col("id") % 2 * col("id"))


def get_largest_task_share(df):
    sizes = (
        df.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )
    return sizes.max() / sizes.sum()


def compute_expected_row(rows, row):
    def sort_key(other):
        return other["time"] is not None, other["time"] or 0, other["id"]

    group = sorted(
        (other for other in rows if other["key"] == row["key"]), key=sort_key
    )
    row_index = group.index(row)
    preceding, following, group_values = (
        [other["value"] for other in window_rows if other["value"] is not None]
        for window_rows in (group[:row_index], group[row_index + 1 :], group)
    )
    return {
        **row,
        "nearest_earlier": preceding[-1] if preceding else None,
        "nearest_later": following[0] if following else None,
        "earlier_sum": sum(preceding) if preceding else None,
        "later_sum": sum(following) if following else None,
        "earlier_max": max(preceding, default=None),
        "group_sum": sum(group_values) if group_values else None,
        "group_min": min(group_values, default=None),
        "group_max": max(group_values, default=None),
    }


@pytest.mark.parametrize(
    ("slice_rows", "is_sliced"), [(1, True), (60, True), (10_000, False)]
)
def test_window_aggregates_match_reference_implementation(spark, slice_rows, is_sliced):
    rng = random.Random(slice_rows)
    rows = [
        {
            "id": i,
            "key": rng.choice(["hot", "hot", None, f"cold{i // 9}"]),
            "time": rng.choice([None, 5, 5, rng.randrange(10)]),
            "value": rng.randrange(-50, 50) if rng.random() < 0.15 else None,
        }
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "id long, key string, time int, value long")
    expected = [compute_expected_row(rows, row) for row in rows]
    aggs = {
        name: getattr(windows, name)(col("value"))
        for name in expected[0].keys() - rows[0]
    }

    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: str(slice_rows)}):
        group_windows = GroupWindows(df, ["key"], ["time", "id"])
    assert group_windows.is_sliced == is_sliced
    assert records(group_windows.add(df, **aggs).orderBy("id")) == expected


def test_window_splits_hot_key_with_tied_times_across_tasks(half_hot):
    tied_df = half_hot.withColumn("time", lit(0))
    windowed_df = GroupWindows(tied_df, ["key"], ["time", "id"]).add(
        tied_df, previous=windows.nearest_earlier(col("id"))
    )
    assert get_largest_task_share(windowed_df) < 0.15
    assert windowed_df.where("key = 0 AND previous = id - 2").count() == 29_999


def test_table_without_large_groups_is_not_sliced(half_hot):
    assert not GroupWindows(half_hot, ["id"], ["key"]).is_sliced


def test_lookup_join_with_aggregate_splits_hot_key(half_hot):
    assert (
        get_largest_task_share(
            join_lookup(half_hot, half_hot.groupBy("key").count(), "key")
        )
        < 0.15
    )


def test_candidate_detection_distributes_duplicate_submissions_across_tasks(half_hot):
    requests_df = half_hot.select(
        "id",
        lit("Test").alias("first_name"),
        col("key").cast("string").alias("last_name"),
        lit(None).cast("date").alias("dob"),
        lit(1).alias("product_id"),
        lit(parse_utc("2024-01-31 10:00")).alias("created_at"),
        md5(col("id").cast("string")).alias("uuid"),
    )
    candidates_df = find_candidate_requests(requests_df)
    assert candidates_df.count() == 30_000
    assert get_largest_task_share(candidates_df) < 0.15


@pytest.mark.usefixtures("half_hot")
def test_expand_copies_distributes_large_counts_across_tasks(spark):
    counts = {1: 1, 2: 10_000, 3: 10_001, 4: 1_000_007}
    expanded_df = expand_copies(
        spark.createDataFrame(list(counts.items()), "id int, copies long")
    )
    assert dict(collect_tuples(expanded_df.groupBy("id").count())) == counts
    assert get_largest_task_share(expanded_df) < 0.15


def test_null_safe_lookup_join_is_opt_in(spark):
    df = spark.createDataFrame([(1, None), (2, 0)], "id int, key int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (0, "zero")], "key int, name string"
    )
    assert sorted(collect_tuples(join_lookup(df, lookup_df, "key"))) == [
        (1, None, None),
        (2, 0, "zero"),
    ]
    assert sorted(collect_tuples(join_lookup(df, lookup_df, "key", nulls_match=True)))[
        0
    ] == (1, None, "none")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(4, True), (3, False)])
def test_ids_are_broadcast_only_up_to_limit(
    spark, half_hot, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", limit)
    filtered_df = filter_by_ids(
        half_hot, spark.createDataFrame([(0,), (0,), (7,), (8,), (None,)], "key long")
    )
    assert filtered_df.count() == 30_001
    assert ("BroadcastHashJoin [key" in plan_of(filtered_df)) == is_broadcast
    assert ("SortMergeJoin [key" in plan_of(filtered_df)) != is_broadcast
    assert get_largest_task_share(filtered_df) < 0.15


def test_bucketed_table_is_filtered_without_shuffle(
    spark, half_hot, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
    half_hot.coalesce(1).write.bucketBy(32, "key").saveAsTable(
        "bucketed", path=str(tmp_path)
    )
    filtered_df = filter_by_ids(spark.table("bucketed"), spark.range(4).toDF("key"))
    assert not [plan for _, plan in find_shuffles(filtered_df) if "bucketed" in plan]
    assert filtered_df.count() == 30_002


@pytest.mark.parametrize("max_blocks, most_passed", [(1 << 20, 4000), (2, 100_000)])
def test_id_prefilter_is_bounded_and_final_result_is_exact(
    spark, monkeypatch, max_blocks, most_passed
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(lookups, "_MAX_FILTER_BLOCKS", max_blocks)
    df = spark.range(100_000).selectExpr("md5(string(id)) AS uuid", "id")
    prefiltered_counts = []

    def record_count(prefiltered_df):
        prefiltered_counts.append(prefiltered_df.count())
        return prefiltered_df

    filtered_df = filter_by_ids(
        df, df.where("id % 50 = 0").select("uuid"), record_count
    )
    assert sorted(collect_tuples(filtered_df, "id")) == [
        (i,) for i in range(0, 100_000, 50)
    ]
    assert most_passed / 2 <= prefiltered_counts[0] <= most_passed


@pytest.mark.parametrize("limit", [0, 10_000])
def test_exclude_by_ids_keeps_exactly_the_unmatched_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", limit)
    df = spark.range(20_000).selectExpr("int(nullif(id, 1)) AS key", "id")
    unmatched_df = exclude_by_ids(df, spark.range(0, 20_000, 4).toDF("key"))
    assert sorted(collect_tuples(unmatched_df, "id")) == [
        (i,) for i in range(20_000) if i % 4
    ]
