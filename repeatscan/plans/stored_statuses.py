"""A table of the current status per request and test, maintained by upserting patch batches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct

from repeatscan.functions.utc import utc_month_start, utc_day_start
from repeatscan.operators.history import PatchHistory
from repeatscan.sources.schemas import INTEGER, TEXT, columns
from repeatscan.storage.batches import KeyedTable

_SCHEMA = columns(request_id=INTEGER, test=TEXT, patch_id=INTEGER, test_status=TEXT)
_KEY = ("request_id", "test")


class StoredTestStatuses:
    """One row per request and test, taken from the highest-id patch that contains the test.

    Rows are versioned by patch id, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, _KEY, version="patch_id")

    def read(self) -> DataFrame:
        """Return the current statuses."""
        return self._table.read()

    def merged_batches(self) -> list[str]:
        """Return the ids of the batches merged so far."""
        return self._table.batches()

    def merge(self, batch_id: str, patches: DataFrame) -> None:
        """Upsert the test statuses from a batch of patches, unless its id was already merged."""
        latest_entry = F.max(struct("patch_id", "entry_no", "test_status"))
        statuses = (
            PatchHistory(patches)
            .entries()
            .dropna(subset="test")
            .groupBy(*_KEY)
            .agg(latest_entry.alias("entry"))
            .select(*_KEY, "entry.*")
        )
        self._table.upsert(batch_id, statuses)

    def merge_by_month(self, patches: DataFrame) -> None:
        """Merge a patch history in one batch per UTC month, oldest first and undated patches last.

        The batch id combines the month, patch count and maximum patch id, so rerunning the call
        resumes after an interruption, skips unchanged months and re-merges months with new patches.
        """
        month = utc_month_start("created_at").alias("month")
        batches = patches.groupBy(month).agg(F.count("*"), F.max("id"))
        for month, count, max_id in batches.orderBy(asc_nulls_last("month")).collect():
            month_label = f"{month:%Y-%m}" if month else "undated"
            self.merge(
                f"{month_label}_{count}_{max_id}",
                patches.filter(_created_in_month(month)),
            )


def _created_in_month(month_start: date | None) -> Column:
    created_at = col("created_at")
    if month_start is None:
        return created_at.isNull()
    next_month = (month_start + timedelta(days=31)).replace(day=1)
    return (created_at >= utc_day_start(month_start)) & (
        created_at < utc_day_start(next_month)
    )
