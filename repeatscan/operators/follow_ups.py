"""Sequence analysis of requests per person and product, independent of report dates.

A request's *predecessor* is the previous request in its sequence, ordered by timestamp and then id.
A request is a *follow-up* if the gap to its predecessor is within the rule's maximum gap. An
*episode* is a request that is not a follow-up, plus the consecutive follow-ups after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from repeatscan.functions.documents import STATUS
from repeatscan.functions.utc import days_between, seconds_between, utc_date
from repeatscan.operators.history import PatchHistory
from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.orders import Orders
from repeatscan.operators.persons import filter_named_requests, exclude_names
from repeatscan.operators.windows import (
    WindowAggregate,
    GroupWindows,
    earlier_sum,
    nearest_earlier,
    nearest_later,
)
from repeatscan.settings import RepeatRule
from repeatscan.storage.scratch import materialize

COMPARED_FIELDS = (
    "first_name",
    "last_name",
    "facility_id",
    "requisition_number",
    "barcode",
    "order_flow",
)


class Timeline:
    """Named requests, partitioned by person and product and ordered chronologically."""

    def __init__(self, requests: DataFrame, rule: RepeatRule = RepeatRule()) -> None:
        self.rule = rule
        self.requests = filter_named_requests(
            exclude_names(requests, rule.placeholder_names)
        )
        self._windows = GroupWindows(
            self.requests, rule.group, ["created_at", "request_id"]
        )

    def with_predecessor(self, *columns: str) -> DataFrame:
        """Return every named request with details of its predecessor.

        Adds the struct ``previous`` (``request_id``, ``created_at`` and the given columns),
        ``gap_days`` and ``gap_seconds``, which are null for the first request in a sequence.
        Also adds ``earlier_count`` and ``is_follow_up``.
        """
        return self._link(columns)

    def with_outcome(self) -> DataFrame:
        """Extend ``with_predecessor`` with ``repeated``: true if the next request is a follow-up."""
        linked = self._link(next_at=nearest_later(col("created_at")))
        is_repeated = self._is_short(days_between("created_at", "next_at"))
        return linked.withColumn("repeated", is_repeated).drop("next_at")

    def with_episode(self) -> DataFrame:
        """Sessionize named requests, adding the episode's first request id as ``episode_id``."""
        start_id = when(~col("is_follow_up"), col("request_id"))
        linked = self._windows.add(
            self._link(keep_slices=True), episode_id=nearest_earlier(start_id)
        )
        return linked.withColumn("episode_id", coalesce(start_id, "episode_id"))

    def follow_ups(self, *columns: str) -> DataFrame:
        """Filter ``with_predecessor`` to follow-ups and add ``previous_id``."""
        return (
            self.with_predecessor(*columns)
            .filter("is_follow_up")
            .withColumn("previous_id", col("previous.request_id"))
        )

    def _link(
        self,
        columns: Sequence[str] = (),
        keep_slices: bool = False,
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        linked = self._windows.add(
            self.requests,
            keep_slices=keep_slices,
            previous=nearest_earlier(struct("request_id", "created_at", *columns)),
            earlier_count=earlier_sum(lit(1)),
            **aggregates,
        )
        gap_days = days_between("previous.created_at", "created_at")
        return linked.withColumns(
            {
                "earlier_count": zeroifnull("earlier_count"),
                "gap_days": gap_days,
                "gap_seconds": seconds_between("previous.created_at", "created_at"),
                "is_follow_up": self._is_short(gap_days),
            }
        )

    def _is_short(self, gap_days: Column) -> Column:
        return coalesce(gap_days <= self.rule.max_gap_days, lit(False))


def find_episodes(timeline: Timeline) -> DataFrame:
    """Return one row per episode with two or more requests."""
    return (
        timeline.with_episode()
        .groupBy("episode_id", "product_id")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("request_count"),
            count_distinct("facility_id").alias("facility_count"),
        )
        .filter(col("request_count") > 1)
    )


def find_double_conversions(timeline: Timeline, orders: Orders) -> DataFrame:
    """Find episodes where multiple requests converted to orders.

    The extra order, kit and sample counts cover all converted requests except the first.
    """
    sort_key = struct("created_at", "request_id")

    def sum_excluding_first(count_col: str) -> Column:
        return F.sum(count_col) - min_by(count_col, sort_key)

    return (
        orders.add_counts(timeline.with_episode())
        .filter("converted")
        .groupBy("episode_id")
        .agg(
            min_by("request_id", sort_key).alias("kept_request_id"),
            count("*").alias("converted_count"),
            sum_excluding_first("order_count").alias("extra_orders"),
            sum_excluding_first("kit_count").alias("extra_kits"),
            sum_excluding_first("actual_sample_count").alias("extra_samples"),
        )
        .filter(col("converted_count") > 1)
    )


def find_changed_fields(timeline: Timeline) -> DataFrame:
    """List the fields that differ between each follow-up and its predecessor (exact comparison)."""
    changed_fields = [
        when(~col(field).eqNullSafe(col("previous")[field]), field)
        for field in COMPARED_FIELDS
    ]
    return timeline.follow_ups(*COMPARED_FIELDS).select(
        "request_id",
        "previous_id",
        "gap_seconds",
        concat_ws(",", *changed_fields).alias("changed_fields"),
    )


def get_status_at_follow_up(timeline: Timeline, history: PatchHistory) -> DataFrame:
    """Return the predecessor's status and status timestamp as of each follow-up's creation.

    A request is the predecessor of at most one other, so each patch joins to at most one follow-up.
    """
    follow_ups = timeline.follow_ups().select("request_id", "previous_id", "created_at")
    statuses = history.dated_values(STATUS).withColumnsRenamed(
        {
            "request_id": "previous_id",
            "created_at": "status_at",
            "status": "previous_status",
        }
    )
    latest_statuses = (
        join_lookup(statuses, follow_ups, "previous_id", "inner")
        .filter(col("status_at") <= col("created_at"))
        .groupBy("request_id")
        .agg(F.max(struct("status_at", "patch_id", "previous_status")).alias("patch"))
    )
    return follow_ups.join(latest_statuses, "request_id", "left").select(
        "request_id", "previous_id", "patch.previous_status", "patch.status_at"
    )


def find_repeated_tests(
    requests: DataFrame,
    history: PatchHistory,
    repeats: DataFrame,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Find tests requested again for the same person within the maximum gap, across products.

    Returns one row per request and test. ``reported`` is true if ``repeats``, the output of
    ``find_repeats``, contains both requests on the later request's date.
    """
    tests = (
        history.entries().dropna(subset="test").select("request_id", "test").distinct()
    )
    named_requests = filter_named_requests(
        exclude_names(requests, rule.placeholder_names)
    )
    request_cols = list(dict.fromkeys(["request_id", "created_at", *rule.group]))
    request_tests = materialize(
        named_requests.select(*request_cols).join(tests, "request_id")
    )
    windows = GroupWindows(
        request_tests, [*rule.person, "test"], ["created_at", "request_id"]
    )
    previous = nearest_earlier(struct("request_id", "created_at", "product_id"))
    repeated_tests = windows.add(request_tests, previous=previous).select(
        "request_id",
        "test",
        col("previous.request_id").alias("previous_id"),
        days_between("previous.created_at", "created_at").alias("gap_days"),
        col("product_id").eqNullSafe(col("previous.product_id")).alias("same_product"),
        utc_date("created_at").alias("report_date"),
    )
    repeated_tests = repeated_tests.filter(col("gap_days") <= rule.max_gap_days)

    reported_df = materialize(
        repeats.select("request_id", "report_date", lit(True).alias("listed"))
    )
    flagged_df = repeated_tests
    for key in ("request_id", "previous_id"):
        flags = reported_df.toDF(key, "report_date", f"{key}_listed")
        flagged_df = flagged_df.join(flags, [key, "report_date"], "left")
    is_reported = isnotnull("request_id_listed") & isnotnull("previous_id_listed")
    return flagged_df.select(
        *repeated_tests.drop("report_date").columns, is_reported.alias("reported")
    )
