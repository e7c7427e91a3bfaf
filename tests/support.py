"""Helpers for building small source tables and comparing results. All test data is synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from repeatscan.sources.schemas import ALL_SCHEMAS, SCHEMAS
from repeatscan.sources.tables import Sources
from repeatscan.storage import csv_files

REPORT_DATE = date(2024, 1, 31)


def parse_utc(text):
    """Parse an ISO string as a UTC datetime, passing None through."""
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def request(request_id, created_at="2024-01-31 10:00", **overrides):
    """Build a request row for a default patient and product 1, then apply ``overrides``."""
    return {
        "id": request_id,
        "uuid": f"u{request_id}",
        "first_name": "Ann",
        "last_name": "Lee",
        "dob": date(1980, 5, 17),
        "product_id": 1,
        "created_at": parse_utc(created_at),
        **overrides,
    }


def patch(patch_id, request_id, data=None, created_at="2024-01-31 11:00", **overrides):
    """Build a patch row. ``data`` is serialized to JSON unless it is a string or None."""
    return {
        "id": patch_id,
        "request_id": request_id,
        "created_at": parse_utc(created_at),
        "data": data if data is None or isinstance(data, str) else json.dumps(data),
        **overrides,
    }


def make_patch_document(*test_names, status="ordered"):
    """Build a patch document that lists the given tests."""
    entries = [
        {"test_offering_name": name, "test_status": status} for name in test_names
    ]
    return {"order_product": {"sub_products": entries}}


def with_status(name):
    """Build a patch document that sets the workflow status."""
    return {"status": {"display_name": name}}


PRODUCTS = [
    {"id": 1, "slug": "screen", "name": "Screen"},
    {"id": 2, "slug": "panel", "name": "Panel"},
    {"id": 3, "slug": "screen-v2", "name": "Screen"},
    {"id": 4, "slug": "panel", "name": "Junior Panel"},
    {"id": 5, "slug": None, "name": None},
    {"id": 6, "slug": "Panel", "name": "Panela"},
]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(ALL_SCHEMAS[name]))


def table(spark, name, rows=()):
    """Create a source DataFrame from dicts; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), ALL_SCHEMAS[name])


def sources(spark, **tables):
    """Create all twelve sources; omitted tables are empty, except for products."""
    tables.setdefault("products", PRODUCTS)
    return Sources(
        **{name: table(spark, name, tables.get(name, ())) for name in SCHEMAS}
    )


def write_tables(folder, **tables):
    """Write the source and auxiliary tables as Parquet files; omitted tables are empty."""
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_extracts(folder, **tables):
    """Append each DataFrame as CSV to its table's subdirectory of an extract folder."""
    for name, df in tables.items():
        df.write.mode("append").options(**csv_files.WRITE_OPTIONS).csv(
            f"{folder}/{name}"
        )
    return str(folder)


def records(frame):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def collect_tuples(frame, *columns):
    """Collect the given columns (all by default) as a list of tuples."""
    return [tuple(row.values()) for row in records(frame.select(*columns or "*"))]


def to_multiset(arrow_table):
    """Convert an Arrow table to a multiset of rows, with floats rounded."""

    def round_float(value):
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        tuple(map(round_float, row.values())) for row in arrow_table.to_pylist()
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ALL_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(frame, data_dir, sql):
    actual = frame.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


def assert_same_rows(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert to_multiset(actual.toArrow()) == to_multiset(expected.toArrow())


def plan_of(frame):
    """Return the physical plan of a DataFrame as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def find_shuffles(frame):
    """Yield the output columns and subplan string of each shuffle in the physical plan."""
    return _find_plan_nodes(frame, "Exchange")


def find_broadcasts(frame):
    """Yield the output columns and subplan string of each broadcast in the physical plan."""
    return _find_plan_nodes(frame, "BroadcastExchange")


def find_sorts(frame):
    """Yield the output columns and subplan string of each sort in the physical plan."""
    return _find_plan_nodes(frame, "Sort")


def _find_plan_nodes(frame, node_name):
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == node_name:
            yield list(node.schema().fieldNames()), node.toString()
        stack += [node.children().apply(i) for i in range(node.children().size())]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = spark.conf.getAll
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)
