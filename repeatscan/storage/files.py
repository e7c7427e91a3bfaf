"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder))
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(hadoop_path) or []


def has_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path in a folder matches a glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    depth = pattern.count("/") + 1
    paths = (match.getPath().toString() for match in _glob(spark, folder, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, for tables not yet written."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a stored table's size in bytes from plan statistics, without scanning it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
