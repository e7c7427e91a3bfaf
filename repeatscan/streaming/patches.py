"""Streaming jobs that consume patches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from repeatscan.functions.documents import STATE_FIELDS, may_contain_fields
from repeatscan.functions.utc import (
    DAY,
    is_in_dates,
    micros_between,
    seconds_between,
    utc_date,
)
from repeatscan.operators.history import (
    is_transfer,
    latest_state_aggregates,
    parse_patches,
    state_columns,
)
from repeatscan.operators.lookups import join_lookup, filter_by_ids
from repeatscan.settings import TRANSFER_ENDPOINT
from repeatscan.sources.schemas import DATE, INSTANT, INTEGER, SCHEMAS, TEXT, columns
from repeatscan.storage.batches import BatchTable, KeyedTable
from repeatscan.storage.scratch import materialize
from repeatscan.streaming.base import StreamJob, batch_time_range_filter


class RequestStates(StreamJob):
    """Maintains the counts and latest specimen, panel code and status for each patched request.

    This is a streaming aggregation. Each task pre-aggregates its patches by request before the
    shuffle, and the state store holds one row per request.
    """

    _SCHEMA = columns(
        request_id=INTEGER,
        patch_count=INTEGER,
        transfer_count=INTEGER,
        specimen_barcode=TEXT,
        specimen_collection_date=TEXT,
        raw_panel_code=TEXT,
        status=TEXT,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transfer_endpoint: str = TRANSFER_ENDPOINT,
    ) -> None:
        super().__init__(spark, folder)
        self._transfer_endpoint = transfer_endpoint
        self._states = KeyedTable(
            spark, f"{folder}/states", self._SCHEMA, ["request_id"]
        )

    def start(self, patches: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        # Count every patch, but only parse those that can change the state.
        relevant_data = when(may_contain_fields(*STATE_FIELDS), col("data"))
        states = (
            parse_patches(patches.withColumn("data", relevant_data))
            .groupBy("request_id")
            .agg(
                count("*").alias("patch_count"),
                count_if(is_transfer(self._transfer_endpoint)).alias("transfer_count"),
                *latest_state_aggregates(),
            )
            .select("request_id", "patch_count", "transfer_count", *state_columns())
        )
        return self._start(states, interval, output_mode="update")

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        if self._states.has(batch_id):
            # Spark commits a batch's state only after all of its output has been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._states.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._states.read()


class PatchResends(StreamJob):
    """Deduplicates patches, keeping the lowest id and a ``copy_count`` for each duplicate group.

    Duplicates are equal in every column except the id. They are matched by SHA-256 digest, so
    lookups never read or shuffle the stored documents. Duplicates share a timestamp, so the table
    is clustered by UTC date and each batch reads only its own dates.
    """

    _SCHEMA = StructType(
        [
            *SCHEMAS["patches"],
            *columns(copy_count=INTEGER, day=DATE, digest=BinaryType()),
        ]
    )
    _KEY = ["day", "request_id", "digest"]
    # Sentinel date for patches with a null timestamp.
    _UNDATED = date(9999, 12, 31)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._survivors = KeyedTable(
            spark, f"{folder}/patches", self._SCHEMA, self._KEY
        )

    def start(self, patches: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        return self._start(patches, interval)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        content_columns = ["created_at", "created_by_id", "created_by_endpoint", "data"]
        content = to_json(struct(unix_micros("created_at"), *content_columns[1:]))
        day = coalesce(utc_date("created_at"), lit(self._UNDATED))
        digest = unhex(sha2(content, 256))
        incoming = materialize(batch_df.withColumns({"day": day, "digest": digest}))
        (batch_dates,) = incoming.agg(collect_set("day")).first()
        deduplicated = incoming.groupBy(*self._KEY).agg(
            F.min("id").alias("id"),
            count("*").alias("copy_count"),
            *(any_value(name).alias(name) for name in content_columns),
        )
        candidates = self._survivors.read().filter(is_in_dates(col("day"), batch_dates))
        stored = filter_by_ids(candidates, incoming.select("request_id")).select(
            *self._KEY,
            col("id").alias("stored_id"),
            col("copy_count").alias("stored_count"),
        )
        merged = deduplicated.join(stored, self._KEY, "left").withColumns(
            {
                "id": least("id", "stored_id"),
                "copy_count": col("copy_count") + zeroifnull("stored_count"),
            }
        )
        self._survivors.upsert(batch_id, merged)

    def read(self) -> DataFrame:
        return self._survivors.read().drop("day", "digest")


class KitTransfers(StreamJob):
    """Appends each kit transfer made between 0 and ``within_days`` days after its request.

    Either side may arrive first, with unbounded delay. Both are stored in one history table, and a
    match is written by the batch in which its second side arrives. A stream-stream join would keep
    both sides in the state store indefinitely and could not split a skewed request key.
    """

    _EVENT = columns(
        patch_id=INTEGER,
        request_id=INTEGER,
        created_at=INSTANT,
        facility_id=INTEGER,
        barcode=TEXT,
    )
    _MATCH = columns(
        patch_id=INTEGER,
        request_id=INTEGER,
        facility_id=INTEGER,
        barcode=TEXT,
        delay_seconds=INTEGER,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_days: int = 30,
        transfer_endpoint: str = TRANSFER_ENDPOINT,
    ) -> None:
        super().__init__(spark, folder)
        self._within_days = within_days
        self._transfer_endpoint = transfer_endpoint
        event_schema = StructType([*self._EVENT, *columns(arrived_in=TEXT)])
        cluster_columns = ["created_at", "request_id", "patch_id"]
        self._events = BatchTable(
            spark, f"{folder}/events", event_schema, cluster_columns
        )
        self._matches = BatchTable(
            spark, f"{folder}/matches", self._MATCH, ["patch_id"]
        )

    def start(
        self, requests: DataFrame, patches: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        transfers = patches.filter(
            is_transfer(self._transfer_endpoint) & isnotnull("created_at")
        )
        events = transfers.withColumnRenamed("id", "patch_id").unionByName(
            requests.withColumnRenamed("id", "request_id"), allowMissingColumns=True
        )
        return self._start(events.select(*self._EVENT.names), interval)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self._events.append(batch_id, batch_df.withColumn("arrived_in", lit(batch_id)))
        incoming = self._events.read_batch(batch_id)
        in_range = self._events.read().filter(
            batch_time_range_filter(incoming, self._within_days)
        )
        prior_events = in_range.filter(col("arrived_in") != batch_id)
        matches = self._match(incoming, in_range).union(
            self._match(prior_events, incoming)
        )
        self._matches.append(batch_id, matches)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _match(
        self, transfer_events: DataFrame, request_events: DataFrame
    ) -> DataFrame:
        transfers = transfer_events.dropna(subset="patch_id").select(
            "patch_id", "request_id", col("created_at").alias("moved_at")
        )
        requests = request_events.filter(isnull("patch_id")).drop("patch_id")
        return (
            join_lookup(transfers, requests, "request_id", "inner")
            .filter(
                micros_between("created_at", "moved_at").between(
                    0, self._within_days * DAY
                )
            )
            .withColumn("delay_seconds", seconds_between("created_at", "moved_at"))
        )
