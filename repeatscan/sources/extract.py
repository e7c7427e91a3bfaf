"""Load source CSV extracts into typed tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    from_csv,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftright,
    struct,
    to_csv,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from repeatscan.functions.utc import utc_date
from repeatscan.operators.lookups import broadcast_if_small, join_lookup, filter_by_ids
from repeatscan.session import (
    configure_session,
    run_concurrently,
    get_shuffle_partitions,
)
from repeatscan.sources.schemas import DATE, REQUIRED_COLUMNS, SCHEMAS, TEXT, columns
from repeatscan.storage import csv_files
from repeatscan.storage.batches import CommitLog
from repeatscan.storage.files import (
    exists,
    has_files,
    create_empty_df,
    read_parquet_or_empty,
    estimate_size_bytes,
)
from repeatscan.storage.scratch import materialize, scratch_scope

# Tables with incremental extracts. Extracts of all other tables are full snapshots.
_INCREMENTAL_TABLES = ("requests", "patches")
_QUARANTINE_SCHEMA = columns(
    table_name=TEXT, source_file=TEXT, raw_record=TEXT, reason=TEXT
)

# The sources are mostly text, which zstd compresses much better than the default codec.
_COMPRESSION_OPTIONS = {"compression": "zstd"}
# Pre-filtering stored rows by id is worthwhile above this ratio of stored to incoming data size.
_STORED_TO_DELIVERED_RATIO = 4
# Sentinel ``record_no`` for stored rows, which sorts before all incoming records.
_STORED_ROW_MARKER = -1


class SourceStore:
    """A directory of source tables readable by ``read_sources``, plus their ``quarantine/``.

    Requests and patches are appended and deduplicated by id, and requests are partitioned by UTC
    ``created_date``. Other tables are replaced by writing a new version alongside the old ones, so
    neither a concurrent report nor a failed load sees a partial table. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = configure_session(spark)
        self._folder = folder
        self._quarantine = f"{folder}/quarantine"

    def requests(self) -> DataFrame:
        """Return the loaded requests with their UTC ``created_date``."""
        schema = StructType([*SCHEMAS["requests"], *columns(created_date=DATE)])
        return read_parquet_or_empty(self._spark, self._path("requests"), schema)

    def quarantine(self) -> DataFrame:
        """Return rejected records: ``table_name``, ``source_file``, ``raw_record``, ``reason``."""
        return read_parquet_or_empty(self._spark, self._quarantine, _QUARANTINE_SCHEMA)

    def load(self, input_dir: str) -> None:
        """Load a directory containing either one CSV subdirectory per table or request CSV files.

        Files use the ``csv_files`` dialect and may be gzipped. They may overlap with each other
        and with earlier loads. If records with the same id conflict, the stored one is kept, or
        else the one with the lowest hash, and the rest are quarantined. Loads are therefore
        idempotent and safe to retry. A header with a missing column fails the load before anything
        is stored.
        """
        extract_paths = {name: f"{input_dir}/{name}" for name in SCHEMAS}
        existing_paths = {
            name: path
            for name, path in extract_paths.items()
            if exists(self._spark, path)
        }
        with scratch_scope(self._spark):
            self._load(existing_paths or {"requests": input_dir})

    def _load(self, extract_paths: Mapping[str, str]) -> None:
        spark = self._spark
        extract_dfs = run_concurrently(
            spark, *(partial(self._read, *args) for args in extract_paths.items())
        )
        rejected_dfs = run_concurrently(
            spark,
            *(partial(self._add, *args) for args in zip(extract_paths, extract_dfs)),
        )
        join_keys = ["source_file", "raw_record"]
        quarantined_df = self.quarantine().select(*join_keys).distinct()
        new_rejects_df = join_lookup(
            reduce(DataFrame.union, rejected_dfs),
            quarantined_df,
            join_keys,
            "left_anti",
        )
        new_rejects_df.write.mode("append").parquet(self._quarantine)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _read(self, name: str, extract_path: str) -> DataFrame:
        return materialize(
            self._spark.read.schema(
                StructType([*SCHEMAS[name], *columns(raw_record=TEXT)])
            )
            .options(columnNameOfCorruptRecord="raw_record", **csv_files.read_options())
            .csv(extract_path)
            .withColumns(
                {
                    "source_file": col("_metadata.file_path"),
                    "reason": _rejection_reason(name),
                }
            )
            .withColumn("record_no", monotonically_increasing_id()),
            **_COMPRESSION_OPTIONS,
        )

    def _add(self, name: str, extract_df: DataFrame) -> DataFrame:
        """Write a table's valid records and return the rejected ones."""
        column_names = SCHEMAS[name].names
        valid_df = extract_df.filter(isnull("reason"))
        # Unlike ``dropna``, this filter is pushed down, so the scan skips files with no rejects.
        rejected_df = extract_df.filter(isnotnull("reason"))
        if name in _INCREMENTAL_TABLES:
            rejected_df = rejected_df.union(self._accumulate(name, valid_df))
        else:
            CommitLog(self._spark, self._path(name)).write(
                "whole", valid_df.select(*column_names)
            )
        # Spark only retains the raw text of corrupt records.
        raw_record = coalesce(
            "raw_record", to_csv(struct(*column_names), csv_files.WRITE_OPTIONS)
        )
        quarantine_df = rejected_df.select(
            lit(name), "source_file", raw_record, "reason"
        )
        return quarantine_df.toDF(*_QUARANTINE_SCHEMA.names)

    def _accumulate(self, name: str, incoming_df: DataFrame) -> DataFrame:
        """Append one row per new id and return the records that conflict with a stored row."""
        schema, path = SCHEMAS[name], self._path(name)
        digest = xxhash64(*schema.names, *map(isnull, schema.names)).alias("digest")
        stored_df = read_parquet_or_empty(self._spark, path, schema)
        record_no = col("record_no")
        is_small_batch = estimate_size_bytes(
            incoming_df
        ) * _STORED_TO_DELIVERED_RATIO < estimate_size_bytes(stored_df)
        stored_df = stored_df.select(
            "id", digest, lit(_STORED_ROW_MARKER).alias("record_no")
        )
        incoming_df = incoming_df.select("*", digest)
        if is_small_batch:
            stored_df = filter_by_ids(stored_df, incoming_df.select("id"))
        bitmap_df, conflict_ids_df = _choose(
            stored_df.union(incoming_df.select(*stored_df.columns))
        )
        with_bitmap_df = incoming_df.select("*", _bitmap_word_index(record_no)).join(
            broadcast_if_small(bitmap_df), "word"
        )
        deduplicated_df = with_bitmap_df.filter(
            col("bits").bitwiseAND(_bitmap_bit_mask(record_no)) != 0
        )

        conflicts_df = filter_by_ids(incoming_df, conflict_ids_df)
        candidates_df = filter_by_ids(stored_df, conflict_ids_df).union(
            conflicts_df.select(*stored_df.columns)
        )
        best_candidate = F.min(
            struct(record_no != _STORED_ROW_MARKER, "digest", record_no)
        ).alias("best")
        conflicts_df = join_lookup(
            conflicts_df,
            materialize(candidates_df.groupBy("id").agg(best_candidate)),
            "id",
        )
        resolved_df = conflicts_df.filter(record_no == col("best.record_no"))

        new_rows_df = deduplicated_df.select(*schema.names).union(
            resolved_df.select(*schema.names)
        )
        if name == "requests":
            self._append_by_date(new_rows_df)
        else:
            # Cluster by request id so that reports can skip files of unrelated patches.
            sort_columns = ["request_id", "id"]
            clustered_df = new_rows_df.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
            clustered_df.write.mode("append").options(**_COMPRESSION_OPTIONS).parquet(
                path
            )
        rejected_df = conflicts_df.filter(col("digest") != col("best.digest")).drop(
            "digest", "best"
        )
        return rejected_df.withColumn("reason", lit("another record has this id"))

    def _append_by_date(self, requests_df: DataFrame) -> None:
        path = self._path("requests")
        # Range partitioning by time limits the dates per task and splits large dates across tasks.
        (
            requests_df.withColumn("created_date", utc_date("created_at"))
            .repartitionByRange(get_shuffle_partitions(self._spark), "created_at", "id")
            .write.mode("append")
            .options(**_COMPRESSION_OPTIONS)
            .partitionBy("created_date")
            .parquet(path)
        )
        if not has_files(self._spark, path, "created_date=*"):
            # Readers infer the schema from a file, so even an empty table needs one.
            empty_df = create_empty_df(self._spark, SCHEMAS["requests"])
            empty_df.write.parquet(f"{path}/created_date=1970-01-01")


def _choose(digests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by id and detect conflicts, comparing digests to avoid shuffling full records.

    Returns:
        A bitmap marking the first record of each new, conflict-free id (``bits`` covers 64 record
        numbers per ``word``), and the ids with conflicting records.
    """
    record_no = col("record_no")
    has_conflict = F.min("digest") < F.max("digest")
    result_df = materialize(
        digests_df.groupBy("id")
        .agg(F.min(record_no).alias("record_no"), has_conflict.alias("is_disputed"))
        .filter(col("is_disputed") | (record_no != _STORED_ROW_MARKER))
        .groupBy(
            _bitmap_word_index(record_no),
            when(col("is_disputed"), col("id")).alias("id"),
        )
        .agg(bit_or(_bitmap_bit_mask(record_no)).alias("bits"))
    )
    return result_df.filter(isnull("id")).drop("id"), result_df.select("id").dropna()


def _bitmap_word_index(record_no: Column) -> Column:
    return shiftright(record_no, 6).alias("word")


def _bitmap_bit_mask(record_no: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), record_no.bitwiseAND(63).cast("int")
    )


def _rejection_reason(name: str) -> Column:
    """Return the reason a record fails validation, or null if it is valid."""
    string_schema = ", ".join(f"{column} string" for column in SCHEMAS[name].names)
    raw_values = from_csv("raw_record", string_schema, csv_files.read_options())
    type_errors = [
        when(
            raw_values[field.name].isNotNull() & isnull(field.name),
            f"{field.name} is not a {field.dataType.simpleString()}",
        )
        for field in SCHEMAS[name]
        if field.dataType != TEXT
    ]
    null_errors = [
        when(isnull(column), f"{column} is missing")
        for column in REQUIRED_COLUMNS[name]
    ]

    def concat_errors(errors: list[Column]) -> Column:
        return nullif(concat_ws("; ", *errors), lit(""))

    return when(isnull("raw_record"), concat_errors(null_errors)).otherwise(
        coalesce(concat_errors(type_errors), lit("wrong number of fields"))
    )
