"""Read the source tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from repeatscan.session import configure_session, run_concurrently
from repeatscan.sources.schemas import ALL_SCHEMAS, DATE, SCHEMAS
from repeatscan.storage.batches import CommitLog
from repeatscan.storage.files import exists


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


@dataclass(frozen=True)
class Sources:
    """The twelve source tables."""

    requests: DataFrame
    patches: DataFrame
    users: DataFrame
    products: DataFrame
    facilities: DataFrame
    external_ids: DataFrame
    object_types: DataFrame
    facility_vendors: DataFrame
    emr_vendors: DataFrame
    lab_orders: DataFrame
    kits: DataFrame
    samples: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.requests.sparkSession


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate a source table's schema and select only its declared columns.

    Requests also keep ``created_date``, if present, for partition pruning. It must be the UTC date
    of ``created_at``, as in ``SourceStore`` partitions.

    Raises:
        SchemaError: If declared columns are missing or have the wrong type. Lists all of them.
    """
    configure_session(df.sparkSession)
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in ALL_SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"{name}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    keep_created_date = name == "requests" and actual_types.get("created_date") == DATE
    return df.select(
        *ALL_SCHEMAS[name].names, *(["created_date"] if keep_created_date else [])
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, and validate its schema.

    Validation uses the file schema, because with an explicit schema Spark reads missing columns as
    null. For tables versioned by a ``SourceStore``, the latest committed version is read.
    """
    path = f"{data_dir}/{name}.parquet"
    commit_log = CommitLog(spark, path)
    if exists(spark, f"{path}/step=1") and (commits := commit_log.finished()):
        path = commit_log.path(commits[-1])
    return conform_to_schema(name, spark.read.parquet(path))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    """Read several tables with ``read_table``, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def load_sources(
    spark: SparkSession, table_reader: Callable[[str], DataFrame]
) -> Sources:
    """Read and validate all twelve tables using any reader, such as ``spark.table`` or JDBC."""
    dfs = run_concurrently(spark, *(partial(table_reader, name) for name in SCHEMAS))
    return Sources(
        **{name: conform_to_schema(name, df) for name, df in zip(SCHEMAS, dfs)}
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read and validate all twelve tables from a directory of Parquet files."""
    return Sources(**dict(zip(SCHEMAS, read_tables(spark, data_dir, *SCHEMAS))))
