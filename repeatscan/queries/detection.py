"""Entry points for repeat detection and its diagnostics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from repeatscan.dates import DateLike
from repeatscan.operators import audit
from repeatscan.operators.detection import (
    find_candidates,
    find_repeats,
    is_repeat,
    compute_lookback_gaps,
    find_and_regroup_candidates,
)
from repeatscan.queries.defaults import REPORT_DATE
from repeatscan.session import run_concurrently
from repeatscan.settings import NAME_KEY_COLUMNS, PERSON_KEY_COLUMNS, RepeatRule
from repeatscan.sources.tables import read_table, read_tables

# (lookback_days, max_gap_days) pairs.
COMPARED_RANGES = ((7, 2), (7, 7), (30, 7), (30, 30), (60, 60), (90, 90))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    return read_tables(spark, data_dir, "requests", "patches", "products")


def lookback_request_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Return each named request in the lookback with its gap, group size and latest group time."""
    return compute_lookback_gaps(
        read_table(spark, data_dir, "requests"), report_date, rule
    )


def repeat_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Return first-pass candidates: person-product groups whose latest request is on the date."""
    candidates = find_candidates(
        read_table(spark, data_dir, "requests"), [report_date], rule
    )
    return candidates.select(
        "request_id", "product_id", "created_at", "group_size", "last_created_at"
    )


def repeat_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Return the repeats for one report date, after both detection passes."""
    return find_repeats(*_read_inputs(spark, data_dir), [report_date], rule).drop(
        "report_date"
    )


def repeats_all_dates(
    spark: SparkSession, data_dir: str, *, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Return the repeats for every report date in the history."""
    return find_repeats(*_read_inputs(spark, data_dir), rule=rule)


def rejected_candidates(
    spark: SparkSession, data_dir: str, *, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Return the candidates excluded from each date's report, with the rejection reason."""
    rejected = find_and_regroup_candidates(
        *_read_inputs(spark, data_dir), rule=rule
    ).filter(~is_repeat())
    return rejected.select(
        "report_date", "request_id", col("rejection").alias("reason")
    )


def repeats_by_name_only(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Match repeats on name only, to reveal those missed due to a wrong or missing birth date."""
    inputs = _read_inputs(spark, data_dir)
    by_name, standard = run_concurrently(
        spark,
        lambda: find_repeats(
            *inputs,
            [report_date],
            replace(rule, person=NAME_KEY_COLUMNS),
            keep=PERSON_KEY_COLUMNS,
        ),
        lambda: find_repeats(*inputs, [report_date], rule),
    )
    return audit.with_in_standard(audit.with_dob_count(by_name), standard).select(
        "request_id", "product_key", "group_size", "dob_count", "in_standard"
    )


def report_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each date's repeats by the report's sort order."""
    return audit.rank_in_report_order(
        find_repeats(*_read_inputs(spark, data_dir), keep=NAME_KEY_COLUMNS)
    )


def report_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all daily reports into a worklist with one row per reported request."""
    return audit.summarize_report_appearances(
        find_repeats(*_read_inputs(spark, data_dir))
    )


def detection_funnel(
    spark: SparkSession, data_dir: str, *, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Count the requests remaining after each detection stage, per report date."""
    requests, patches, products = _read_inputs(spark, data_dir)
    regrouped = find_and_regroup_candidates(requests, patches, products, rule=rule)
    return audit.compute_detection_funnel(requests, regrouped, rule.lookback_days)


def lookback_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    ranges: Sequence[tuple[int, int]] = COMPARED_RANGES,
) -> DataFrame:
    """Compare one date's results across lookback and maximum gap settings in a single job."""
    regrouped = find_and_regroup_candidates(
        *_read_inputs(spark, data_dir), [report_date], ranges=ranges
    )
    return audit.count_outcomes_by_range(regrouped, ranges)


def largest_request_groups(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return the largest person-product groups, to help identify placeholder patients."""
    return audit.find_largest_groups(read_table(spark, data_dir, "requests"), top)
