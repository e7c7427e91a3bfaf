"""Tests for scratch tables and tables written in incremental batches."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from repeatscan.session import run_concurrently
from repeatscan.sources.schemas import INTEGER, columns
from repeatscan.storage import batches
from repeatscan.storage.batches import BatchTable, KeyedTable, CommitLog
from repeatscan.storage.scratch import materialize, scratch_scope, get_shared_folder
from tests.support import session_settings, collect_tuples

SCHEMA = columns(key=INTEGER, value=INTEGER)


def rows(spark, keys, value):
    return spark.range(keys.start, keys.stop, 1, 1).selectExpr(
        "id AS key", f"{value}L AS value"
    )


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = BatchTable(spark, tmp_path, SCHEMA, ["key"])
    assert table.read().count() == 0
    table.append("a", rows(spark, range(2), 1))
    table.append("a", rows(spark, range(5), 2))
    table.append("7", rows(spark, range(1), 3))
    assert table.batches() == ["a", "7"]
    assert sorted(collect_tuples(table.read())) == [(0, 1), (0, 3), (1, 1)]
    assert collect_tuples(table.read_batch("7")) == [(0, 3)]


def test_uncommitted_batch_is_ignored_and_rewritten(spark, tmp_path):
    rows(spark, range(9), 0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/step=1/batch=a")
    table = BatchTable(spark, tmp_path, SCHEMA, ["key"])
    assert not table.has("a") and table.read().count() == 0
    table.append("a", rows(spark, range(1), 1))
    assert collect_tuples(table.read()) == [(0, 1)]


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError):
        BatchTable(spark, tmp_path, SCHEMA, ["key"]).append(
            "../a", rows(spark, range(1), 1)
        )


def test_reader_sees_appended_and_compacted_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "_STEPS_PER_MERGE", 2)
    writer, reader = (BatchTable(spark, tmp_path, SCHEMA, ["key"]) for _ in range(2))
    for batch_id in range(5):
        writer.append(str(batch_id), rows(spark, range(1), batch_id))
        assert sorted(collect_tuples(reader.read())) == [
            (0, value) for value in range(batch_id + 1)
        ]
    assert len(reader.read().inputFiles()) == 2


def test_upserts_and_deletes_persist_after_compaction_and_file_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_STEPS_PER_MERGE", 2)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    expected = {}
    for batch_id in range(7):
        keys = range(batch_id, batch_id + 3)
        deleted_key = batch_id + batch_id % 2
        table.upsert(
            str(batch_id),
            rows(spark, keys, batch_id),
            delete_where=col("key") == deleted_key,
        )
        expected.update(dict.fromkeys(keys, batch_id))
        del expected[deleted_key]
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())

    for folder in CommitLog(spark, tmp_path).superseded_folders():
        for data_file in Path(folder).glob("part-*"):
            data_file.unlink()
    reopened = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    reopened.upsert("0", rows(spark, range(3), 0))
    assert reopened.batches() == list("0123456")
    assert sorted(collect_tuples(reopened.read())) == sorted(expected.items())


def test_materialize_limits_file_count_for_small_tables(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        materialized = materialize(
            spark.range(5000).repartition(300, "id"), expected_rows=5000
        )
    assert materialized.count() == 5000
    assert len(materialized.inputFiles()) <= spark.sparkContext.defaultParallelism
