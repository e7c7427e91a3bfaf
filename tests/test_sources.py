"""Tests for source schema validation and CSV extract ingestion."""

import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, left, lit

from repeatscan.operators import lookups
from repeatscan.operators.detection import find_candidates, compute_lookback_gaps
from repeatscan.sources.database import read_database
from repeatscan.sources.extract import SourceStore, _choose
from repeatscan.sources.schemas import SCHEMAS
from repeatscan.sources.tables import (
    SchemaError,
    conform_to_schema,
    load_sources,
    read_sources,
    read_table,
)
from repeatscan.storage import csv_files
from tests.support import (
    assert_same_rows,
    patch,
    plan_of,
    request,
    session_settings,
    find_shuffles,
    table,
    collect_tuples,
    write_extracts,
)

HEADER = ",".join(SCHEMAS["requests"].names)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a\\",
    '\\"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
]
EDGE_CASE_STRINGS += [
    "007",
    "\\N",
    "null",
    "n/a",
    "\x00",
    "\ufeffx",
    "é𠮷",
    "x" * 100_000,
]


def test_schema_error_reports_missing_column_and_type_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("'1' AS id").write.parquet(f"{tmp_path}/users.parquet")
    with pytest.raises(
        SchemaError, match="users.id is string, not bigint; users.email is missing"
    ):
        read_table(spark, tmp_path, "users")


def test_extra_columns_are_ignored(spark):
    users = spark.range(1).selectExpr("1 AS extra", "'' AS email", "id")
    assert conform_to_schema("users", users).columns == ["id", "email"]


@pytest.fixture
def views(spark):
    """Create a temp view with one all-null row per source and return view names by source name."""
    for name in SCHEMAS:
        table(spark, name, [{}]).createOrReplaceTempView(f"lab_{name}")
    return {name: f"lab_{name}" for name in SCHEMAS}


def test_loads_sources_from_catalog(spark, views):
    loaded = load_sources(spark, lambda name: spark.table(views[name]))
    assert collect_tuples(loaded.kits) == [(None, None)]


def test_jdbc_read_is_partitioned_by_id_range(spark, views, monkeypatch):
    """JDBC reads are stubbed with Spark temp views."""
    partition_options = {}

    def fake_jdbc(reader, url, table, properties, **partitioning):
        partition_options[table] = partitioning
        return spark.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    subquery = "(SELECT id AS kit_id FROM range(5, 9)) samples"
    loaded = read_database(
        spark, "jdbc:made-up", {**views, "samples": subquery}, connections=2
    )
    assert loaded.samples.count() == 4
    assert partition_options[subquery] == dict(
        column="kit_id", lowerBound=5, upperBound=8, numPartitions=2
    )


def test_extract_load_is_lossless_and_idempotent(spark, tmp_path):
    rows = [
        request(
            i,
            f"2024-01-0{i % 3 + 1} 00:00:00.00000{i % 2}",
            barcode=text,
            order_flow=text,
        )
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    requests = table(spark, "requests", rows)
    requests.write.options(**csv_files.WRITE_OPTIONS).csv(f"{tmp_path}/extract")
    store = SourceStore(spark, tmp_path)
    for _ in range(2):
        store.load(f"{tmp_path}/extract")
        assert_same_rows(store.requests().drop("created_date"), requests)
    assert store.quarantine().count() == 0
    partitions = sorted(
        path.name for path in tmp_path.glob("requests.parquet/created_date=*")
    )
    assert partitions == [f"created_date=2024-01-0{day}" for day in (1, 2, 3)]


def test_lookback_query_prunes_partitions_of_loaded_table(spark, awkward_dir, tmp_path):
    requests = read_table(spark, awkward_dir, "requests")
    requests.write.options(**csv_files.WRITE_OPTIONS).csv(f"{tmp_path}/extract")
    store = SourceStore(spark, tmp_path)
    store.load(f"{tmp_path}/extract")
    gaps = compute_lookback_gaps(read_table(spark, tmp_path, "requests"), "2024-01-31")
    assert "PartitionFilters: [isnotnull(created_date" in plan_of(gaps)
    assert_same_rows(gaps, compute_lookback_gaps(requests, "2024-01-31"))


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path):
    valid_record = "1,u1,Ann,Lee,1980-05-17,1,,2024-01-31T10:00:00Z,,,,"
    # Synthetic records, deliberately malformed.
    reasons = {
        '2,u2,"A\nn",Lee,,n/a,,2024-01-31T10:00:00Z,,,,': "product_id is not a bigint",
        "3,u3,Ann,Lee,1980-02-30,1,,noon,,,,": "dob is not a date; created_at is not a timestamp",
        "4,u4,Ann": "wrong number of fields",
        valid_record + ",surplus": "wrong number of fields",
        ",u6,Ann,Lee,,1,,2024-01-31T10:00:00.000000Z,,,,": "id is missing",
    }
    lines = [HEADER, valid_record, *reasons, "4,u4,Ann"]
    (tmp_path / "extract.csv").write_text("\n".join(lines) + "\n")
    store = SourceStore(spark, tmp_path / "store")
    for _ in range(2):
        store.load(f"{tmp_path}/extract.csv")
        assert collect_tuples(store.requests(), "id") == [(1,)]
        assert store.quarantine().count() == len(lines) - 2
    assert dict(collect_tuples(store.quarantine(), "raw_record", "reason")) == reasons
    assert (
        store.quarantine().filter(~col("source_file").endswith("extract.csv")).count()
        == 0
    )


def test_overlapping_files_are_deduplicated_by_id_without_false_repeats(
    spark, tmp_path
):
    first = request(1)
    second = request(2, last_name="Ray")
    for rows in ([first, second], [first, second, {**second, "barcode": "other"}]):
        write_extracts(tmp_path / "one", requests=table(spark, "requests", rows))
    write_extracts(
        tmp_path / "two", requests=table(spark, "requests", [{**first, "uuid": "new"}])
    )
    store = SourceStore(spark, tmp_path / "store")
    for extract_name in ("one", "two", "one"):
        store.load(f"{tmp_path}/{extract_name}")
    assert sorted(collect_tuples(store.requests(), "id", "uuid")) == [
        (1, "u1"),
        (2, "u2"),
    ]
    assert find_candidates(store.requests()).count() == 0
    assert set(
        collect_tuples(store.quarantine(), left("raw_record", lit(1)), "reason")
    ) == {(request_id, "another record has this id") for request_id in "12"}


def test_load_shuffles_patch_documents_once(spark, tmp_path, monkeypatch):
    patches = table(spark, "patches", [patch(i, i % 7, {"no": i}) for i in range(200)])
    extract_dir = write_extracts(tmp_path / "delivery", patches=patches.union(patches))
    shuffled_columns = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        shuffled_columns.extend(columns for columns, _ in find_shuffles(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        SourceStore(spark, tmp_path / "store").load(extract_dir)
    assert sum("data" in columns for columns in shuffled_columns) == 1
    assert_same_rows(read_table(spark, tmp_path / "store", "patches"), patches)


def test_small_extract_is_deduplicated_against_large_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
    stored_rows = [patch(i, 1) for i in range(200)]
    new_row = patch(200, 1)
    store = SourceStore(spark, tmp_path / "store")
    for i, rows in enumerate(
        [stored_rows, [stored_rows[5], patch(70, 2), new_row, new_row]]
    ):
        store.load(
            write_extracts(tmp_path / str(i), patches=table(spark, "patches", rows))
        )
    loaded = read_table(spark, tmp_path / "store", "patches")
    assert_same_rows(loaded, table(spark, "patches", [*stored_rows, new_row]))
    assert collect_tuples(store.quarantine(), left("raw_record", lit(5))) == [
        ("70,2,",)
    ]


def test_load_avoids_record_counts_and_pushes_down_reject_filter(
    spark, tmp_path, monkeypatch
):
    patches = table(spark, "patches", [patch(i, i % 7) for i in range(200)])
    extract_dir = write_extracts(tmp_path / "delivery", patches=patches)
    counted_columns = []
    original_count = type(patches).count
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_count(df):
        counted_columns.extend(df.columns)
        return original_count(df)

    def record_and_write(writer, path):
        plans[path] = plan_of(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(type(patches), "count", record_and_count)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    SourceStore(spark, tmp_path / "store").load(extract_dir)
    assert "id" not in counted_columns
    scans = re.findall("FileScan.*", plans[f"{tmp_path}/store/quarantine"])
    assert scans and all("PushedFilters: [IsNotNull(reason)]" in scan for scan in scans)


def test_load_compares_only_incoming_ids_when_store_is_much_larger(
    spark, tmp_path, monkeypatch
):
    store = SourceStore(spark, tmp_path / "store")
    compared_counts = []

    def count_and_choose(candidates):
        compared_counts.append(candidates.count())
        return _choose(candidates)

    monkeypatch.setattr("repeatscan.sources.extract._choose", count_and_choose)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
    stored_rows = [patch(i, i, {"no": i**5}) for i in range(10_000)]
    new_row = patch(10_000, 1, "", created_at=None)
    incoming_rows = [
        stored_rows[5],
        patch(70, 2),
        new_row,
        new_row,
        patch(None, 1),
        patch(10_001, None),
    ]
    for i, rows in enumerate([stored_rows, incoming_rows, []]):
        patches = table(spark, "patches", rows).coalesce(1)
        store.load(write_extracts(tmp_path / str(i), patches=patches))
    assert compared_counts == [len(stored_rows), 6, 0]
    loaded = read_table(spark, tmp_path / "store", "patches")
    assert_same_rows(loaded, table(spark, "patches", [*stored_rows, new_row]))
    reasons = sorted(
        reason for (reason,) in collect_tuples(store.quarantine(), "reason")
    )
    assert reasons == [
        "another record has this id",
        "id is missing",
        "request_id is missing",
    ]


def test_all_source_tables_round_trip_through_overlapping_extracts(
    spark, awkward_dir, tmp_path
):
    lab = read_sources(spark, awkward_dir)
    store = SourceStore(spark, tmp_path / "store")
    full_tables = {name: lab[name] for name in SCHEMAS}
    first_overrides = {
        "patches": lab.patches.filter("id < 2000"),
        "samples": lab.samples.union(lab.samples),
    }
    second_overrides = {"patches": lab.patches.filter("id > 1000")}
    for i, overrides in enumerate([first_overrides, second_overrides]):
        store.load(write_extracts(tmp_path / str(i), **full_tables | overrides))
    loaded = read_sources(spark, tmp_path / "store")
    for name in SCHEMAS:
        assert_same_rows(loaded[name].drop("created_date"), lab[name])
    assert store.quarantine().count() == 0


def test_missing_column_fails_load_before_any_write(spark, tmp_path):
    requests = table(spark, "requests", [request(1)])
    kits = spark.range(1)
    extract_dir = write_extracts(tmp_path / "delivery", requests=requests, kits=kits)
    with pytest.raises(Py4JJavaError, match="CSV header"):
        SourceStore(spark, tmp_path / "store").load(extract_dir)
    assert not (tmp_path / "store").exists()
