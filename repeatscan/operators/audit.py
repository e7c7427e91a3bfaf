"""Detection diagnostics: what each stage filters out and what other settings would report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    zeroifnull,
)

from repeatscan.functions.aggregates import count_distinct_with_null
from repeatscan.functions.utc import (
    HOUR,
    last_report_date,
    micros_between,
    seconds_between,
    utc_date,
)
from repeatscan.operators.detection import is_repeat
from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.persons import has_full_name, filter_named_requests
from repeatscan.operators.windows import GroupWindows, earlier_max, earlier_sum
from repeatscan.settings import NAME_KEY_COLUMNS, RepeatRule
from repeatscan.storage.scratch import materialize

_OUTCOME_COUNTS = ["candidate_count", "repeat_count", "group_count"]


def _count_outcomes(regrouped: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count candidates, repeats and final groups. n rows with group size s form n / s groups."""
    group_count = call_function("div", col("repeats"), col("group_size"))
    return (
        regrouped.groupBy(*group_keys, "group_size")
        .agg(count("*").alias("candidates"), count_if(is_repeat()).alias("repeats"))
        .groupBy(*group_keys)
        .agg(
            F.sum("candidates").alias("candidate_count"),
            F.sum("repeats").alias("repeat_count"),
            F.sum(group_count).alias("group_count"),
        )
    )


def compute_detection_funnel(
    requests: DataFrame, regrouped: DataFrame, lookback_days: int
) -> DataFrame:
    """Count the requests remaining after each detection stage, for each date with a request."""
    daily_counts = requests.groupBy(
        utc_date("created_at").alias("day"),
        last_report_date("created_at", lookback_days).alias("last_day"),
    ).agg(count("*").alias("requests"), count_if(has_full_name()).alias("named"))
    lookback_counts = (
        daily_counts.withColumn("report_date", explode(sequence("day", "last_day")))
        .groupBy("report_date")
        .agg(
            F.sum("requests").alias("lookback_count"),
            F.sum("named").alias("named_count"),
            F.max("day").alias("newest_day"),
        )
        .filter(col("newest_day") == col("report_date"))
        .drop("newest_day")
    )
    outcome_counts = _count_outcomes(regrouped, ["report_date"])
    return lookback_counts.join(outcome_counts, "report_date", "left").fillna(
        0, _OUTCOME_COUNTS
    )


def count_outcomes_by_range(
    regrouped: DataFrame, ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count candidates, repeats and groups per (lookback, maximum gap) pair, defaulting to 0."""
    keys = ["lookback_days", "max_gap_days"]
    range_structs = array(
        *(struct(lit(lookback), lit(gap)) for lookback, gap in ranges)
    )
    settings = regrouped.sparkSession.range(1).select(
        inline(range_structs).alias(*keys)
    )
    return settings.join(_count_outcomes(regrouped, keys), keys, "left").fillna(
        0, _OUTCOME_COUNTS
    )


def with_in_standard(repeats: DataFrame, standard_repeats: DataFrame) -> DataFrame:
    """Add ``in_standard``: whether each repeat of another rule is also in ``standard_repeats``."""
    join_keys = ["request_id", "report_date"]
    flagged = repeats.join(
        standard_repeats.select(*join_keys, lit(True).alias("in_standard")),
        join_keys,
        "left",
    )
    return flagged.withColumn("in_standard", isnotnull("in_standard"))


def with_dob_count(repeats: DataFrame) -> DataFrame:
    """Add ``dob_count``, the number of distinct birth dates per group, including null.

    ``repeats`` holds the repeats matched by name only, and must contain the name keys and ``dob``.
    """
    repeats = materialize(repeats)
    group_keys = ["report_date", *NAME_KEY_COLUMNS, "product_key"]
    dob_counts = repeats.groupBy(*group_keys).agg(
        count_distinct_with_null("dob").alias("dob_count")
    )
    return join_lookup(repeats, dob_counts, group_keys, "inner", nulls_match=True)


def rank_in_report_order(repeats: DataFrame) -> DataFrame:
    """Rank the repeats of each date in report order; tied requests share a rank.

    ``repeats`` must contain the name keys. Ties are aggregated first and ranked as one row, so
    neither a high-volume date nor many duplicate submissions have to be sorted in a single task.
    """
    sort_keys = ["product_id", "last_key", "first_key", "age"]
    with_age = repeats.withColumn("age", -unix_micros("created_at"))
    rows = materialize(with_age.select("report_date", "request_id", *sort_keys))
    tie_counts = rows.groupBy("report_date", *sort_keys).agg(count("*").alias("tied"))
    windows = GroupWindows(rows, ["report_date"], sort_keys)
    tie_counts = windows.add(tie_counts, ahead=earlier_sum(col("tied")))
    return join_lookup(rows, tie_counts, ["report_date", *sort_keys], "inner").select(
        "report_date", "request_id", (zeroifnull("ahead") + 1).alias("sort_rank")
    )


def summarize_report_appearances(repeats: DataFrame) -> DataFrame:
    """Summarize when and how often each request was reported, one row per reported request."""
    first_report_date = F.min("report_date")
    return repeats.groupBy("request_id").agg(
        first_report_date.alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
        count("*").alias("report_count"),
        F.max("group_size").alias("largest_group_size"),
        date_diff(first_report_date, utc_date(F.min("created_at"))).alias(
            "days_to_first_report"
        ),
    )


def find_largest_groups(
    requests: DataFrame, top_n: int, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Return the ``top_n`` largest (person, product) groups, breaking ties by minimum request id.

    Distinct facilities and days are counted only for those groups, which are few enough to
    broadcast.
    """
    named_requests = filter_named_requests(requests).withColumn(
        "group", struct(*rule.group)
    )
    size_order = [desc("request_count"), asc("least_id")]
    largest_groups = (
        named_requests.groupBy(*rule.group)
        .agg(count("*").alias("request_count"), F.min("request_id").alias("least_id"))
        .orderBy(*size_order)
        .limit(top_n)
        .select(
            struct(*rule.group).alias("group"),
            row_number().over(Window.orderBy(*size_order)).alias("size_rank"),
            "request_count",
        )
    )
    return (
        named_requests.join(broadcast(largest_groups), "group")
        .groupBy("size_rank", *rule.group, "request_count")
        .agg(
            count_distinct("facility_id").alias("facility_count"),
            count_distinct(utc_date("created_at")).alias("day_count"),
        )
    )


def profile_late_arrivals(requests: DataFrame) -> DataFrame:
    """Count late-arriving requests and measure their maximum lateness per creation date.

    Ids are in arrival order. ``clock`` is the high-water mark of creation times at a request's
    arrival; if it falls on a later date, the request has missed its own date's report.
    """
    # All requests with an id form one group, so even a small table is split across several tasks.
    arrivals = requests.select("id", "created_at", isnotnull("id").alias("is_numbered"))
    with_high_water_mark = (
        GroupWindows(arrivals, ["is_numbered"], ["id"], min_slice_rows=100)
        .add(arrivals, seen_before=earlier_max(col("created_at")))
        .withColumn("clock", greatest("created_at", "seen_before"))
    )
    return with_high_water_mark.groupBy(
        utc_date("created_at").alias("created_date")
    ).agg(
        count("*").alias("request_count"),
        count_if(micros_between("created_at", "clock") > HOUR).alias("late_count"),
        count_if(utc_date("clock") > utc_date("created_at")).alias("missed_day_count"),
        F.max(seconds_between("created_at", "clock")).alias("max_late_seconds"),
    )
