"""Base class and shared utilities for streaming jobs.

Requests and patches can arrive weeks late and must not be dropped, so no job uses a watermark.
History is stored in Parquet tables, where a batch reads only the affected days and Spark can
split skewed keys. These tables commit each micro-batch exactly once, so replaying a batch after a
restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from repeatscan.functions.utc import is_near_dates, utc_date
from repeatscan.session import default_settings, configure_session
from repeatscan.sources.schemas import SCHEMAS
from repeatscan.sources.tables import conform_to_schema
from repeatscan.storage.files import exists, find, has_files
from repeatscan.storage.scratch import scratch_scope

# Streaming state grows with the history, so it needs a disk-backed state store. Explicit session
# settings take precedence over these defaults.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    source_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the source's declared schema.

    Raises:
        SchemaError: If existing files do not conform to the schema.
    """
    if has_files(spark, folder, "*.parquet"):
        conform_to_schema(source_name, spark.read.parquet(folder))
    reader = configure_session(spark).readStream.schema(SCHEMAS[source_name])
    if max_files_per_batch is not None:
        reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = configure_session(spark)
        self._checkpoint = f"{folder}/checkpoint"
        # Without the checkpoint, batch ids would restart at 0 and be skipped as already committed.
        if not exists(spark, self._checkpoint) and find(
            spark, folder, "*/step=*/batch=0"
        ):
            raise RuntimeError(
                f"{folder} has lost its checkpoint; start again in a new folder"
            )

    @abstractmethod
    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def _start(
        self, stream: DataFrame, interval: str | None, output_mode: str = "append"
    ) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"5 minutes"``), or use ``availableNow`` if None."""

        def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                self.process(str(batch_id), batch_df)

        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_in_scope)
        )
        # A query copies the session's settings when it starts.
        with default_settings(self._spark, _STATE_STORE_DEFAULTS):
            return writer.start()


def batch_time_range_filter(batch_df: DataFrame, days: int) -> Column:
    """Build a ``created_at`` predicate for each UTC date in a batch, plus or minus ``days``.

    The bounds are literals, so history scans skip all files outside them. An isolated late row
    only adds the range around its own date to the scan.
    """
    (batch_dates,) = batch_df.agg(collect_set(utc_date("created_at"))).first()
    return is_near_dates(col("created_at"), batch_dates, days)
