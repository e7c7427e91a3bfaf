"""Tests that every entry point with an exact result matches its SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from repeatscan.operators.windows import MIN_SLICE_ROWS_SETTING
from repeatscan.queries import estimates
from repeatscan.queries.catalog import ENTRY_POINTS
from tests.support import assert_matches_sql, run_sql

SALTED_QUERIES = {"name_tokens", "daily_sheet_colors"}
# Defined by separate per-date reports and checked against them in test_staleness.py.
DATE_BASED_QUERIES = {"stale_report_dates"}
QUERIES = {
    name: (query, getattr(import_module(f"{query.__module__}_sql"), name.upper()))
    for name, query in ENTRY_POINTS.items()
    if query.__module__ != estimates.__name__
    and name not in SALTED_QUERIES | DATE_BASED_QUERIES
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each leaves most cores idle.

    The edge-case dataset uses a low slicing threshold so small groups exercise skew handling.
    """
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    skew_session.conf.set("spark.sql.shuffle.partitions", "256")
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (skew_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name, tables):
        (query, sql), (session, data_dir) = QUERIES[name], setups[tables]
        assert_matches_sql(query(session, data_dir), data_dir, sql)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.name].result()


def test_docs_list_every_entry_point_with_its_columns(empty_dir):
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    sections = re.findall(r"### `(\w+)`.*?Columns: (.*?)(?:\n\n|\Z)", guide, re.DOTALL)
    documented_columns = {
        name: re.findall(r"`(\w+)`", columns) for name, columns in sections
    }
    assert documented_columns.keys() == ENTRY_POINTS.keys()
    for name, (_, sql) in QUERIES.items():
        assert documented_columns[name] == run_sql(empty_dir, sql).column_names


def test_every_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name for name, (_, sql) in QUERIES.items() if not run_sql(awkward_dir, sql)
    ] == []
