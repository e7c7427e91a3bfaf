"""Entry points for approximate aggregations and model predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from repeatscan.dates import DateLike, as_date
from repeatscan.models.forecast import forecast_follow_ups
from repeatscan.models.person_match import (
    build_person_records,
    score_record_pairs,
    with_patient_id,
)
from repeatscan.models.request_scores import score_conversion, score_repeat_risk
from repeatscan.operators import sketches
from repeatscan.operators.follow_ups import Timeline
from repeatscan.plans.stored_summaries import StoredBarcodeSummaries
from repeatscan.settings import RepeatRule
from repeatscan.sources.tables import read_table, read_tables
from repeatscan.storage.scratch import create_scratch_folder


def approx_barcode_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = RepeatRule.lookback_days,
    folder: str | None = None,
) -> DataFrame:
    """Store a sketch per facility and day, then estimate barcode volume per lookback window."""
    summaries = StoredBarcodeSummaries(
        spark, f"{folder or create_scratch_folder(spark)}/barcode_summaries"
    )
    summaries.update(read_table(spark, data_dir, "requests"))
    return sketches.estimate_barcode_volumes(summaries.read(), lookback_days)


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct persons per product and month, and overall."""
    return sketches.estimate_persons(read_table(spark, data_dir, "requests"))


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the time between a person's consecutive requests, per product."""
    timeline = Timeline(read_table(spark, data_dir, "requests"))
    return sketches.estimate_gap_quantiles(timeline, percentiles)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find hot keys: placeholder names, high-volume facilities and heavily patched requests."""
    return sketches.find_hot_keys(
        *read_tables(spark, data_dir, "requests", "patches"), share
    )


def conversion_model(
    spark: SparkSession, data_dir: str, *, first_scored: DateLike = "2024-02-01"
) -> DataFrame:
    """Predict order conversion for requests from ``first_scored`` on, training on earlier ones."""
    requests, lab_orders = read_tables(spark, data_dir, "requests", "lab_orders")
    return score_conversion(requests, lab_orders, as_date(first_scored))


def repeat_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_scored: DateLike = "2024-01-01",
    last_scored: DateLike = "2024-01-29",
) -> DataFrame:
    """Predict the repeat probability of requests in a date range, training on earlier ones."""
    requests = read_table(spark, data_dir, "requests")
    return score_repeat_risk(requests, as_date(first_scored), as_date(last_scored))


def follow_up_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateLike = "2024-02-01",
    days: int = 14,
    training_weeks: int = 6,
) -> DataFrame:
    """Return forecast and actual daily follow-up counts per product, starting at ``first_day``."""
    requests = read_table(spark, data_dir, "requests")
    return forecast_follow_ups(requests, as_date(first_day), days, training_weeks)


def person_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs of differing patient records, with match evidence and probability.

    Each record is identified by the minimum request id with that spelling and birth date.
    """
    scored_pairs = score_record_pairs(
        build_person_records(read_table(spark, data_dir, "requests"))
    )
    return scored_pairs.withColumnsRenamed(
        {"person_a": "request_a", "person_b": "request_b"}
    )


def likely_patients(
    spark: SparkSession, data_dir: str, *, min_probability: float = 0.9
) -> DataFrame:
    """Assign a patient id to each named request, merging spellings that meet the match threshold."""
    requests = with_patient_id(read_table(spark, data_dir, "requests"), min_probability)
    return requests.select("request_id", "patient_id", "spelling_count")
