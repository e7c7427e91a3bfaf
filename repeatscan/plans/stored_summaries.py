"""A table of daily barcode summaries, updated for new days and late-arriving requests."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import BinaryType

from repeatscan.functions.utc import is_near_dates, utc_date
from repeatscan.operators.persons import has_full_name
from repeatscan.operators.sketches import build_daily_barcode_summaries
from repeatscan.sources.schemas import DATE, INTEGER, columns
from repeatscan.storage.batches import KeyedTable

_SCHEMA = columns(
    facility_id=INTEGER,
    day=DATE,
    requests=INTEGER,
    barcodes=BinaryType(),
    requests_after_midnight=INTEGER,
    barcodes_after_midnight=BinaryType(),
)


class StoredBarcodeSummaries:
    """The stored output of ``build_daily_barcode_summaries``, one row per facility and UTC day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, ["day", "facility_id"])

    def read(self) -> DataFrame:
        """Return the current summaries."""
        return self._table.read()

    def update(self, requests: DataFrame) -> None:
        """Upsert summaries for days with new requests. Files for other days are not rewritten.

        ``requests`` may be the full history or a subset of days, but each day must be complete.
        """
        valid_requests = requests.filter(has_full_name()).dropna(subset="facility_id")
        source_counts = valid_requests.groupBy(
            utc_date("created_at").alias("day")
        ).count()
        stored_counts = (
            self.read().groupBy("day").agg(F.sum("requests").alias("stored"))
        )
        stale_days = source_counts.join(stored_counts, "day", "left").filter(
            col("count") > zeroifnull("stored")
        )
        days = [row["day"] for row in stale_days.collect()]
        if days or not self._table.batches():
            affected_requests = requests.filter(
                is_near_dates(col("created_at"), days, 0)
            )
            self._table.upsert(
                uuid4().hex, build_daily_barcode_summaries(affected_requests)
            )
