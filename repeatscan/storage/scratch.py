"""Materialization of intermediate results in shared cluster storage.

A result used by several steps is written once as Parquet under ``spark.checkpoint.dir``. Unlike
cached blocks, it survives executor loss, supports column pruning, and gives Spark accurate size
statistics for broadcast decisions.

This module only deletes folders that it has named and created itself.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from repeatscan.session import default_settings, get_shuffle_partitions
from repeatscan.storage.files import resolve_hadoop_path

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_TINY_FILE_ROWS = 1000
# Without this, a cached result retains the full shuffle partition count, however small it is.
_COALESCE_CACHED_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="repeatscan-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the enclosing scope or the application ends."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/repeatscan-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scoped_folders = _scope.get()
    if scoped_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


def materialize(
    rows: DataFrame, expected_rows: int | None = None, **write_options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Args:
        expected_rows: Estimated row count, if known. A small table is repartitioned to one file
            per core to avoid writing a tiny file per shuffle partition.
        write_options: Parquet writer options, such as ``compression``.
    """
    spark = rows.sparkSession
    if expected_rows is not None:
        cores = spark.sparkContext.defaultParallelism
        partitions = get_shuffle_partitions(spark)
        if partitions > 2 * cores and expected_rows < partitions * _TINY_FILE_ROWS:
            rows = rows.repartition(cores)
    table_path = f"{create_scratch_folder(spark)}/rows"
    rows.write.options(**write_options).parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def kept_in_order(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist sorted rows within the context so all consumers share one sort and partitioning.

    A scratch table would lose the sort order, so the rows are persisted on executor disks instead.
    Spark recomputes a partition if its executor is lost.
    """
    with default_settings(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_CONF):
        persisted = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield persisted
    finally:
        persisted.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created within the context.

    Long-running jobs wrap each step in a scope. DataFrames built inside it must not be used later.
    """
    folders: list[str] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
