"""Incremental maintenance of the full report for all dates from the request and patch streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    exists,
    forall,
    greatest,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from repeatscan.functions.utc import is_in_dates, is_near_dates, utc_date
from repeatscan.operators.copies import expand_copies
from repeatscan.operators.facilities import compute_barcode_volumes
from repeatscan.operators.lookups import (
    broadcast_if_small,
    join_lookup,
    disable_broadcast,
    filter_by_ids,
)
from repeatscan.operators.persons import has_full_name, filter_named_requests
from repeatscan.plans.report import REPORT_SCHEMA, count_report_rows
from repeatscan.plans.stored_repeats import is_redone, find_affected_scope
from repeatscan.session import get_shuffle_partitions
from repeatscan.settings import ReportSettings
from repeatscan.sources.schemas import INTEGER, SCHEMAS, columns
from repeatscan.sources.tables import Sources
from repeatscan.storage.batches import BatchTable, KeyedTable
from repeatscan.storage.scratch import materialize
from repeatscan.streaming.base import StreamJob

STATIC_SOURCES = tuple(name for name in SCHEMAS if name not in ("requests", "patches"))

# Rows for the same request and date differ only in values that come from tied patches.
_TIED_VALUE_COLUMNS = [
    "speciman_barcode",
    "specimen_collection_date",
    "raw_panel_code",
    "status",
]
_KEY = ["report_date", "clinic_id", "id", *_TIED_VALUE_COLUMNS]
_SCHEMA = StructType([*REPORT_SCHEMA, *columns(copies=INTEGER)])


class LiveReport(StreamJob):
    """Maintains a report that, after each batch, equals ``build_report`` over all ingested rows.

    Each batch recomputes only the affected persons and dates. Other rows from the same facilities
    are only checked for barcode volume changes, and only changed rows are written. A patch may
    arrive before its request, and late rows are never dropped.

    Args:
        static_sources: The tables listed in ``STATIC_SOURCES``, in that order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *static_sources: DataFrame,
        settings: ReportSettings = ReportSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self._static = static_sources
        self._settings = settings
        self._requests = BatchTable(
            spark, f"{folder}/requests", SCHEMAS["requests"], ["created_at", "id"]
        )
        self._patches = BatchTable(
            spark, f"{folder}/patches", SCHEMAS["patches"], ["request_id", "id"]
        )
        self._rows = KeyedTable(spark, f"{folder}/report", _SCHEMA, _KEY)

    def start(
        self, requests: DataFrame, patches: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        named_requests = requests.filter(has_full_name()).select(
            struct("*").alias("request")
        )
        events = named_requests.unionByName(
            patches.select(struct("*").alias("patch")), True
        )
        return self._start(events, interval)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self._requests.append(
            batch_id, batch_df.dropna(subset="request").select("request.*")
        )
        self._patches.append(
            batch_id, batch_df.dropna(subset="patch").select("patch.*")
        )
        if not self._rows.has(batch_id):
            self._rows.upsert(
                batch_id, self._changes(batch_id), delete_where=col("copies").isNull()
            )

    def read(self) -> DataFrame:
        """Return the report in ``REPORT_SCHEMA``. Filters on ``report_date`` are pushed down."""
        return expand_copies(self._rows.read()).drop("block")

    def _changes(self, batch_id: str) -> DataFrame:
        rule = self._settings.rule
        requests = self._requests.read()
        patched_ids = self._patches.read_batch(batch_id).select("request_id")
        changed = filter_by_ids(
            requests,
            self._requests.read_batch(batch_id).select("id").union(patched_ids),
        )
        dates, related = find_affected_scope(
            filter_named_requests(changed), requests, rule
        )
        dates = _drop_dates_after_latest_request(dates, requests)

        facilities = materialize(related.select("facility_id").distinct())
        volumes = compute_barcode_volumes(
            filter_by_ids(requests, facilities), dates, rule.lookback_days
        )
        volumes = materialize(volumes)
        sources = Sources(related, self._patches.read(), *self._static)
        recomputed, _ = count_report_rows(sources, dates, self._settings, volumes)

        stored = self._rows.read().filter(is_in_dates(col("report_date"), dates))
        clinics = broadcast_if_small(facilities.toDF("clinic_id"))
        stored = join_lookup(
            stored, clinics, "clinic_id", "left_semi", nulls_match=True
        )
        return _diff_report_rows(
            stored, recomputed, _find_changed_volumes(stored, volumes), related
        )


def _drop_dates_after_latest_request(
    dates: list[date], requests: DataFrame
) -> list[date]:
    """Drop dates after the latest request. They have no report, so they need no volumes."""
    requests_on_dates = requests.filter(is_near_dates(col("created_at"), dates, 0))
    (latest_date,) = requests_on_dates.agg(utc_date(F.max("created_at"))).first()
    return [day for day in dates if day <= latest_date]


def _find_changed_volumes(stored: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return the key and new ``volume`` of each stored row whose barcode volume has changed."""
    clinic_volumes = disable_broadcast(
        volumes.toDF("clinic_id", "report_date", "volume")
    )
    return (
        join_lookup(stored, clinic_volumes, ["clinic_id", "report_date"], "inner")
        .filter(~col("volume").eqNullSafe(col("clinic_barcode_volume")))
        .select(*_KEY, "volume")
    )


def _diff_report_rows(
    stored: DataFrame,
    recomputed: DataFrame,
    volume_updates: DataFrame,
    related: DataFrame,
) -> DataFrame:
    """Return the inserted and updated rows, plus the keys of deleted rows.

    Within a request's date range in ``related``, the recomputed rows are used. On all other dates
    the stored rows are retained, with ``volume_updates`` applied.
    """
    values = struct(*(name for name in _SCHEMA.names if name not in _KEY))
    # The aggregation sorts these wide rows. Repartitioning first avoids sorting each scan task's
    # entire input, and with id as the leading key, the join needs no further shuffle or sort.
    row_versions = (
        stored.select(*_KEY, values.alias("old"))
        .unionByName(
            recomputed.select(*_KEY, values.alias("redone")), allowMissingColumns=True
        )
        .unionByName(volume_updates, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(stored.sparkSession), "id")
        .groupBy(*dict.fromkeys(["id", *_KEY]))
        .agg(*(F.max(name).alias(name) for name in ("old", "redone", "volume")))
    )
    # An id delivered twice may have two ranges. Each key still yields one row: the greater value.
    ranges = related.groupBy(col("request_id").alias("id")).agg(
        collect_set(struct("redo_from", "redo_to")).alias("ranges")
    )
    volume = coalesce("volume", "old.clinic_barcode_volume")
    retained_values = col("old").withField("clinic_barcode_volume", volume)
    new_values = greatest(
        when(exists("ranges", is_redone), col("redone")),
        when(~forall("ranges", is_redone).eqNullSafe(True), retained_values),
    )
    return (
        row_versions.join(disable_broadcast(ranges), "id", "left")
        .withColumn("new", new_values)
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*_KEY, "new.*")
    )
