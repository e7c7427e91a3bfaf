"""Follow-up counts and rates by facility, vendor, creator and week.

Every window in this module runs over pre-aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_diff,
    desc,
    grouping,
    lit,
    lower,
    row_number,
    struct,
    unix_date,
    when,
)

from repeatscan.functions.utc import utc_date, utc_month_start, utc_week_start
from repeatscan.operators.follow_ups import Timeline
from repeatscan.operators.history import PatchHistory, with_email


def _counts() -> list[Column]:
    return [
        F.count("*").alias("request_count"),
        count_if("is_follow_up").alias("follow_up_count"),
    ]


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("request_count", "follow_up_count")]


def _with_follow_up_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "follow_up_rate", col("follow_up_count") / col("request_count")
    )


def compute_facility_rates(timeline: Timeline, facilities: DataFrame) -> DataFrame:
    """Compute the follow-up rate and cross-facility follow-up count per facility and month."""
    is_cross_facility = col("is_follow_up") & (
        col("previous.facility_id") != col("facility_id")
    )
    facility_names = facilities.withColumnsRenamed(
        {"id": "facility_id", "name": "facility_name"}
    )
    return (
        timeline.with_predecessor("facility_id")
        .dropna(subset="facility_id")
        .groupBy("facility_id", utc_month_start("created_at").alias("month_start"))
        .agg(*_counts(), count_if(is_cross_facility).alias("cross_facility_count"))
        .join(facility_names, "facility_id", "left")
        .select(
            "facility_id",
            "month_start",
            "facility_name",
            "request_count",
            "follow_up_count",
            "cross_facility_count",
        )
        .transform(_with_follow_up_rate)
    )


def compute_vendor_rates(timeline: Timeline, vendor_names: DataFrame) -> DataFrame:
    """Compute the follow-up rate per vendor name over its facilities' EMR requests."""
    counts_by_facility = (
        timeline.with_predecessor()
        .filter(lower("order_flow") == "emr")
        .groupBy("facility_id")
        .agg(*_counts())
    )
    return (
        counts_by_facility.join(vendor_names.dropna().distinct(), "facility_id")
        .groupBy("vendor_name")
        .agg(F.count("*").alias("facility_count"), *_summed_counts())
        .transform(_with_follow_up_rate)
    )


def compute_weekly_totals(timeline: Timeline) -> DataFrame:
    """Count requests, follow-ups and repeat persons by week, product and flow, with subtotals."""
    keys = ["week_start", "product_id", "order_flow"]
    repeat_person_key = when(col("is_follow_up"), struct(*timeline.rule.person))
    level = (
        when(grouping("week_start") == 1, "all")
        .when(grouping("product_id") == 1, "week")
        .when(grouping("order_flow") == 1, "product")
        .otherwise("flow")
    )
    # The rollup duplicates its input once per level, so pre-aggregate to collapse non-follow-ups.
    return (
        timeline.with_predecessor()
        .withColumns(
            {"week_start": utc_week_start("created_at"), "person": repeat_person_key}
        )
        .groupBy(*keys, "person")
        .agg(*_counts())
        .rollup(*keys)
        .agg(
            level.alias("level"),
            *_summed_counts(),
            count_distinct("person").alias("repeat_person_count"),
        )
        .select(
            "level", *keys, "request_count", "follow_up_count", "repeat_person_count"
        )
    )


def find_top_creators(
    timeline: Timeline, history: PatchHistory, users: DataFrame, top_n: int
) -> DataFrame:
    """Return each month's ``top_n`` users by follow-ups created, breaking ties by lowest id."""
    creators = history.summary().select("request_id", "user_id").dropna()
    # Spark pushes the row number filter into each task before shuffling by month.
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("follow_up_count"), "user_id"
    )
    ranked = (
        timeline.with_predecessor()
        .join(creators, "request_id")
        .groupBy(utc_month_start("created_at").alias("month_start"), "user_id")
        .agg(*_counts())
        .filter(col("follow_up_count") > 0)
        .withColumn("creator_rank", row_number().over(rank_window))
        .filter(col("creator_rank") <= top_n)
    )
    return with_email(ranked, users).select(
        "month_start",
        "creator_rank",
        "user_id",
        "email",
        "request_count",
        "follow_up_count",
    )


def compute_gap_histogram(timeline: Timeline) -> DataFrame:
    """Count requests by product and gap in days, with the cumulative share within each product."""
    product_window = Window.partitionBy("product_id")
    cumulative_count = F.sum("pair_count").over(product_window.orderBy("gap_days"))
    return (
        timeline.with_predecessor()
        .dropna(subset=["product_id", "gap_days"])
        .groupBy("product_id", "gap_days")
        .agg(F.count("*").alias("pair_count"))
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("pair_count").over(product_window),
        )
    )


def detect_facility_spikes(
    timeline: Timeline, prior_days: int = 28, factor: int = 4, min_follow_ups: int = 5
) -> DataFrame:
    """Find days when a facility's follow-ups exceed ``factor`` times its trailing daily mean.

    Days with fewer than ``min_follow_ups`` are excluded, as are the first ``prior_days`` of the
    history, which lack a full baseline period.
    """
    history_start = timeline.requests.agg(utc_date(F.min("created_at"))).scalar()
    baseline_window = (
        Window.partitionBy("facility_id")
        .orderBy(unix_date("spike_date"))
        .rangeBetween(-prior_days, -1)
    )
    count = col("follow_up_count")
    return (
        timeline.follow_ups()
        .dropna(subset="facility_id")
        .groupBy("facility_id", utc_date("created_at").alias("spike_date"))
        .agg(F.count("*").alias("follow_up_count"))
        .withColumn("prior_count", coalesce(F.sum(count).over(baseline_window), lit(0)))
        .filter(
            (count >= min_follow_ups)
            & (count * prior_days > col("prior_count") * factor)
        )
        .filter(date_diff("spike_date", history_start) >= prior_days)
    )
