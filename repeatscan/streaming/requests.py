"""Streaming jobs that consume requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from repeatscan.functions.aggregates import count_distinct_with_null
from repeatscan.functions.utc import utc_date
from repeatscan.operators.follow_ups import Timeline
from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.persons import has_full_name, filter_named_requests
from repeatscan.plans.stored_repeats import StoredRepeats
from repeatscan.settings import RepeatRule
from repeatscan.sources.schemas import DATE, INSTANT, INTEGER, SCHEMAS, TEXT, columns
from repeatscan.storage.batches import BatchTable, KeyedTable
from repeatscan.storage.scratch import materialize
from repeatscan.streaming.base import StreamJob, batch_time_range_filter


def _open_request_history(
    spark: SparkSession, folder: str, rule: RepeatRule
) -> BatchTable:
    """Open the request history table, which stores only the columns that the rule needs."""
    required_columns = {"id", "first_name", "last_name", "created_at", *rule.group}
    schema = StructType(
        [field for field in SCHEMAS["requests"] if field.name in required_columns]
    )
    return BatchTable(
        spark, f"{folder}/requests", schema, cluster_by=["created_at", "id"]
    )


class RequestStreamJob(StreamJob):
    """Base class for streaming jobs that consume requests with a full name."""

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        return self._start(requests.filter(has_full_name()), interval)


class DailyRepeats(RequestStreamJob):
    """Maintains the repeats for every report date. Late requests update earlier dates.

    Args:
        patches: The static patch history used to look up the tests of panel requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patches: DataFrame,
        products: DataFrame,
        rule: RepeatRule = RepeatRule(),
    ) -> None:
        super().__init__(spark, folder)
        self._patches = patches
        self._products = products
        self._history = _open_request_history(spark, folder, rule)
        self._repeats = StoredRepeats(spark, f"{folder}/repeats", rule)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self._history.append(batch_id, batch_df)
        incoming = self._history.read_batch(batch_id)
        self._repeats.refresh(
            batch_id,
            self._history.read(),
            self._patches,
            self._products,
            new_requests=incoming,
        )

    def read(self) -> DataFrame:
        return self._repeats.read()


class FollowUpAlerts(RequestStreamJob):
    """Maintains one alert per follow-up: ``request_id``, ``previous_id`` and ``gap_days``.

    A late request can become the predecessor of one that arrived before it. This can only shorten
    a gap, so alerts are inserted or updated but never deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: RepeatRule = RepeatRule()
    ) -> None:
        super().__init__(spark, folder)
        self._rule = rule
        self._history = _open_request_history(spark, folder, rule)
        schema = columns(
            request_id=INTEGER, previous_id=INTEGER, gap_days=IntegerType()
        )
        self._alerts = KeyedTable(spark, f"{folder}/alerts", schema, ["request_id"])

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self._history.append(batch_id, batch_df)
        incoming = filter_named_requests(self._history.read_batch(batch_id))
        group_keys = self._rule.group
        # Only requests within the maximum gap of an incoming request can precede or follow it.
        in_range = self._history.read().filter(
            batch_time_range_filter(incoming, self._rule.max_gap_days + 1)
        )
        groups = incoming.select(*group_keys).distinct()
        related = join_lookup(
            filter_named_requests(in_range),
            groups,
            group_keys,
            "left_semi",
            nulls_match=True,
        )
        new_flags = incoming.select("request_id", lit(True).alias("is_new"))
        related = materialize(related.join(new_flags, "request_id", "left"))
        # An alert can only change if its request or that request's predecessor is in this batch.
        follow_ups = Timeline(related, self._rule).follow_ups("is_new")
        self._alerts.upsert(
            batch_id, follow_ups.filter(col("is_new") | col("previous.is_new"))
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class FacilityDayCounts(RequestStreamJob):
    """Counts requests and distinct barcodes (including null) per facility and UTC date."""

    _DAY = columns(facility_id=INTEGER, created_date=DATE)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        barcode_fields = columns(barcode=TEXT, requests=INTEGER, created_at=INSTANT)
        count_fields = columns(request_count=INTEGER, barcode_count=INTEGER)
        cluster_columns = ["created_at", "facility_id", "barcode"]
        self._sightings = BatchTable(
            spark,
            f"{folder}/sightings",
            StructType([*self._DAY, *barcode_fields]),
            cluster_columns,
        )
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            StructType([*self._DAY, *count_fields]),
            self._DAY.names,
        )

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        group_keys = self._DAY.names
        partial_counts = (
            batch_df.dropna(subset="facility_id")
            .withColumn("created_date", utc_date("created_at"))
            .groupBy(*group_keys, "barcode")
            .agg(count("*").alias("requests"), F.min("created_at").alias("created_at"))
        )
        self._sightings.append(batch_id, partial_counts)
        incoming = self._sightings.read_batch(batch_id)
        in_range = self._sightings.read().filter(
            batch_time_range_filter(incoming, days=0)
        )
        counts = (
            join_lookup(
                in_range,
                incoming.select(*group_keys).distinct(),
                group_keys,
                "left_semi",
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("requests").alias("request_count"),
                count_distinct_with_null("barcode").alias("barcode_count"),
            )
        )
        self._counts.upsert(batch_id, counts)

    def read(self) -> DataFrame:
        return self._counts.read()
