"""A table of repeats for all report dates, refreshed incrementally from requests and patches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from repeatscan.dates import normalize_dates
from repeatscan.functions.documents import TESTS, may_contain_fields
from repeatscan.functions.utc import floor_divide, is_in_dates, utc_date
from repeatscan.operators.detection import find_repeats, filter_lookback_requests
from repeatscan.operators.lookups import broadcast_if_small, join_lookup, filter_by_ids
from repeatscan.operators.persons import filter_named_requests
from repeatscan.settings import RepeatRule
from repeatscan.sources.schemas import DATE, INSTANT, INTEGER, TEXT, columns
from repeatscan.storage.batches import KeyedTable
from repeatscan.storage.scratch import materialize

# Person rows contain names, so their broadcast threshold is much lower than the one for ids.
_MAX_BROADCAST_PERSONS = 100_000

_KEY = columns(report_date=DATE, request_id=INTEGER)
_VALUE_SCHEMA = columns(
    product_id=INTEGER,
    created_at=INSTANT,
    product_key=TEXT,
    group_size=INTEGER,
    last_created_at=INSTANT,
)


class StoredRepeats:
    """The materialized result of ``find_repeats`` over all dates, maintained incrementally.

    A request affects only its own person, and only the report dates whose lookback window contains
    it. A refresh recomputes just that scope and writes the changed rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: RepeatRule = RepeatRule()
    ) -> None:
        self._rule = rule
        self._table = KeyedTable(
            spark, folder, StructType([*_KEY, *_VALUE_SCHEMA]), _KEY.names
        )

    def read(self) -> DataFrame:
        """Return the current repeats."""
        return self._table.read()

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been applied."""
        return self._table.has(batch_id)

    def build(
        self,
        batch_id: str,
        requests: DataFrame,
        patches: DataFrame,
        products: DataFrame,
    ) -> None:
        """Run the initial load of a new table from the full history."""
        if self._table.batches() not in ([], [batch_id]):
            raise ValueError("the table has been built already; refresh it instead")
        self._table.upsert(
            batch_id, find_repeats(requests, patches, products, rule=self._rule)
        )

    def refresh(
        self,
        batch_id: str,
        requests: DataFrame,
        patches: DataFrame,
        products: DataFrame,
        *,
        new_requests: DataFrame,
        new_patches: DataFrame | None = None,
    ) -> DataFrame:
        """Refresh the table for new rows. ``requests`` and ``patches`` must already include them.

        Returns:
            The key of every inserted, updated or deleted row, with its before and after values in
            the structs ``old`` and ``new``. Empty if the batch was already applied.
        """
        changed_requests = filter_named_requests(new_requests)
        if new_patches is not None:
            patched_requests = new_patches.filter(may_contain_fields(TESTS)).select(
                "request_id"
            )
            patched_requests = filter_by_ids(
                filter_named_requests(requests), patched_requests
            )
            changed_requests = changed_requests.unionByName(
                patched_requests, allowMissingColumns=True
            )
        if self.has(batch_id):
            changed_requests = changed_requests.filter(lit(False))
        changes = materialize(
            self._changes(changed_requests, requests, patches, products)
        )
        self._table.upsert(
            batch_id,
            changes.select(*_KEY.names, "new", "new.*"),
            delete_where=isnull("new"),
        )
        return changes

    def _changes(
        self,
        changed_requests: DataFrame,
        requests: DataFrame,
        patches: DataFrame,
        products: DataFrame,
    ) -> DataFrame:
        rule = self._rule
        required_cols = [
            "request_id",
            "first_name",
            "last_name",
            "created_at",
            *rule.group,
        ]
        named_requests = filter_named_requests(requests).select(
            *dict.fromkeys(required_cols)
        )
        dates, affected = find_affected_scope(changed_requests, named_requests, rule)

        def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(
                *_KEY.names, struct(*_VALUE_SCHEMA.names).alias(struct_name)
            )

        stored = self.read().filter(is_in_dates(col("report_date"), dates))
        same_request = stored["request_id"] == affected["request_id"]
        old = stored.join(affected, same_request & is_redone(), "left_semi")
        new = find_repeats(
            affected, patches, products, dates, rule, keep=["redo_from", "redo_to"]
        )
        joined = pack_values(old, "old").join(
            pack_values(new.filter(is_redone()), "new"), _KEY.names, "full"
        )
        return joined.filter(~col("old").eqNullSafe(col("new")))


def find_affected_scope(
    changed_requests: DataFrame, requests: DataFrame, rule: RepeatRule
) -> tuple[list[date], DataFrame]:
    """Find the report dates and requests that the changed named requests may affect.

    Time is bucketed into blocks of one lookback window. Two requests can share a report only if
    their blocks are equal or adjacent, so the rest of a person's history is skipped.

    Returns:
        The dates, and a materialized table of requests with ``redo_from`` and ``redo_to``. Within
        that range a request's rows may have changed, and the table holds all their dependencies.
    """
    day = utc_date("created_at")
    lookback_days = rule.lookback_days
    (changed_days,) = changed_requests.agg(collect_set(day)).first()
    dates = normalize_dates(
        start + timedelta(offset)
        for start in changed_days
        for offset in range(lookback_days + 1)
    )
    block = floor_divide(unix_date(day), lookback_days)
    recompute_ranges = (
        changed_requests.withColumn("block", explode(sequence(block - 1, block + 1)))
        .groupBy(*rule.person, "block")
        .agg(
            F.min(day).alias("redo_from"),
            date_add(F.max(day), lookback_days).alias("redo_to"),
        )
    )
    recompute_ranges = broadcast_if_small(
        materialize(recompute_ranges), _MAX_BROADCAST_PERSONS
    )
    bucketed = filter_lookback_requests(requests, dates, lookback_days).withColumn(
        "block", block
    )
    affected = join_lookup(
        bucketed, recompute_ranges, [*rule.person, "block"], "inner", nulls_match=True
    )
    return dates, materialize(affected.drop("block"))


def is_redone(reach: Column | None = None) -> Column:
    """Check whether a row's report date is in its recompute range from ``find_affected_scope``.

    Args:
        reach: A struct of ``redo_from`` and ``redo_to``, if they are not columns of the row.
    """
    reach = struct("redo_from", "redo_to") if reach is None else reach
    return col("report_date").between(reach["redo_from"], reach["redo_to"])


def describe_changes(changes: DataFrame) -> DataFrame:
    """Return the refresh changes relevant to lab staff: inserts, deletes and group updates."""
    compared_cols = ("product_key", "group_size")
    old, new = (
        struct(*(f"{side}.{name}" for name in compared_cols)) for side in ("old", "new")
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(old != new, "update")
    )
    value_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in compared_cols
        for side in ("old", "new")
    ]
    changelog = changes.select(
        *_KEY.names, change_type.alias("change_type"), *value_cols
    )
    return changelog.dropna(subset="change_type")
