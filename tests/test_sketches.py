"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from repeatscan.plans.stored_summaries import StoredBarcodeSummaries
from repeatscan.queries import estimates
from repeatscan.queries.shared_sql import NAMED_REQUESTS, TIMELINE, in_lookback
from tests.support import request, run_sql, table, collect_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    folders = {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return folders[request.param]


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_close(estimated, expected):
    """Assert that rows match, allowing the trailing distinct count to be off by 2 or by 5%."""
    exact_counts = {row[:-1]: row[-1] for row in expected}
    assert len(estimated) == len(exact_counts) == len({row[:-1] for row in estimated})
    for row in estimated:
        assert row[-1] >= 1 and row[-1] == pytest.approx(
            exact_counts[row[:-1]], abs=2, rel=0.05
        )


def test_barcode_volumes(spark, data_dir, tmp_path):
    sql = f"""
    SELECT d.facility_id, report_date, count(*) AS n, count(DISTINCT [barcode]) AS barcodes
    FROM (SELECT DISTINCT facility_id, created_date AS report_date FROM ({NAMED_REQUESTS})) d
    JOIN ({NAMED_REQUESTS}) r ON r.facility_id = d.facility_id AND {in_lookback("micros", "report_date")}
    GROUP BY ALL
    """
    estimated = collect_tuples(
        estimates.approx_barcode_volume(spark, data_dir, folder=tmp_path)
    )
    assert_close(estimated, query_exact_rows(data_dir, sql))
    assert spark.read.parquet(f"{tmp_path}/barcode_summaries").count() == len(estimated)


def test_distinct_persons(spark, data_dir):
    sql = f"""
    SELECT ['product_month', 'product', 'month', 'all'][grouping(product_id, month_start) + 1] AS l,
           product_id, month_start, count(*) AS n, count(DISTINCT (first_key, last_key, dob)) AS p
    FROM ({TIMELINE}) WHERE product_id IS NOT NULL
    GROUP BY CUBE (product_id, month_start) HAVING count(*) > 0
    """
    assert_close(
        collect_tuples(estimates.approx_distinct_persons(spark, data_dir)),
        query_exact_rows(data_dir, sql),
    )


def test_gap_quantiles(spark, data_dir):
    sql = f"""
    SELECT product_id, list(gap // 1000000 ORDER BY gap) AS gaps
    FROM ({TIMELINE}) WHERE product_id IS NOT NULL AND gap IS NOT NULL GROUP BY ALL
    """
    gaps_by_product = dict(query_exact_rows(data_dir, sql))
    quantiles = collect_tuples(estimates.approx_gap_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in quantiles) == [
        (product_id, pct)
        for product_id in sorted(gaps_by_product)
        for pct in (50, 90, 99)
    ]
    for product_id, pct, count, seconds in quantiles:
        gaps = gaps_by_product[product_id]
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(gaps, seconds) + 1
        max_rank = bisect_right(gaps, seconds)
        assert count == len(gaps) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_hot_keys(spark, data_dir):
    sql = f"""
    SELECT kind, value, count(*) AS n, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total
    FROM (
        SELECT 'name' AS kind, first_key || '|' || last_key AS value FROM ({NAMED_REQUESTS})
        UNION ALL SELECT 'facility', facility_id::VARCHAR FROM requests
        UNION ALL SELECT 'patched_request', request_id::VARCHAR FROM patches
    )
    WHERE value IS NOT NULL GROUP BY kind, value
    """
    reported = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_hot_keys(spark, data_dir))
    }
    for kind, value, count, total in query_exact_rows(data_dir, sql):
        if (kind, value) in reported:
            assert count >= 0.0025 * total
            assert reported.pop((kind, value)) == (
                pytest.approx(count, abs=0.0025 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not reported


def test_summary_updates_handle_reruns_new_days_and_late_requests(spark, tmp_path):
    def update(*days):
        """Update the summaries and return the days of the month that were written."""
        files_before = set(tmp_path.rglob("*.parquet"))
        rows = [
            request(i, f"2024-01-{day} 10:00", facility_id=1)
            for i, day in enumerate(days)
        ]
        summaries.update(table(spark, "requests", rows))
        files_after = set(tmp_path.rglob("*.parquet"))
        assert files_before <= files_after
        return {
            day.as_py().day
            for file in files_after - files_before
            for day in pq.read_table(file)["day"]
        }

    summaries = StoredBarcodeSummaries(spark, tmp_path)
    assert update(10, 11) == {10, 11}
    assert update(10, 11) == set()
    assert update(12) == {12}
    assert update(10, 11, 12, 10) == {10}
    assert collect_tuples(summaries.read().orderBy("day"), "requests") == [
        (2,),
        (1,),
        (1,),
    ]
