"""Entry points for follow-up analysis over the full history: episodes, causes and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repeatscan.operators import follow_ups, trends
from repeatscan.operators.detection import find_repeats
from repeatscan.operators.facilities import get_vendor_names
from repeatscan.operators.follow_ups import Timeline
from repeatscan.operators.history import PatchHistory
from repeatscan.operators.orders import Orders
from repeatscan.settings import RepeatRule
from repeatscan.sources.tables import read_table, read_tables


def _read_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return Timeline(read_table(spark, data_dir, "requests"))


def repeat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into episodes per person and product."""
    return follow_ups.find_episodes(_read_timeline(spark, data_dir))


def double_converted_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes that converted more than once and count the extra orders, kits and samples."""
    requests, *order_tables = read_tables(
        spark, data_dir, "requests", "lab_orders", "kits", "samples"
    )
    return follow_ups.find_double_conversions(Timeline(requests), Orders(*order_tables))


def follow_up_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each follow-up against the previous request. Duplicate submissions show no changes."""
    return follow_ups.find_changed_fields(_read_timeline(spark, data_dir))


def status_at_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous request's status as of each follow-up's creation time."""
    requests, patches = read_tables(spark, data_dir, "requests", "patches")
    return follow_ups.get_status_at_follow_up(Timeline(requests), PatchHistory(patches))


def facility_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follow-up rate per facility and month."""
    requests, facilities = read_tables(spark, data_dir, "requests", "facilities")
    return trends.compute_facility_rates(Timeline(requests), facilities)


def vendor_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follow-up rate of requests sent through each vendor's EMR interfaces."""
    requests, *vendor_tables = read_tables(
        spark, data_dir, "requests", "facility_vendors", "emr_vendors"
    )
    return trends.compute_vendor_rates(
        Timeline(requests), get_vendor_names(*vendor_tables)
    )


def repeat_trend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts of requests, follow-ups and affected persons by week, product and flow."""
    return trends.compute_weekly_totals(_read_timeline(spark, data_dir))


def top_repeat_creators(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the users who created the most follow-ups in each month."""
    requests, patches, users = read_tables(
        spark, data_dir, "requests", "patches", "users"
    )
    return trends.find_top_creators(
        Timeline(requests), PatchHistory(patches), users, top
    )


def repeat_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of days between a person's consecutive requests, per product."""
    return trends.compute_gap_histogram(_read_timeline(spark, data_dir))


def facility_repeat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a facility's daily follow-ups, which can indicate a faulty interface."""
    return trends.detect_facility_spikes(_read_timeline(spark, data_dir))


def repeated_tests(
    spark: SparkSession, data_dir: str, *, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Find individual tests reordered for a person and flag whether both requests were reported."""
    requests, patches, products = read_tables(
        spark, data_dir, "requests", "patches", "products"
    )
    repeats = find_repeats(requests, patches, products, rule=rule)
    return follow_ups.find_repeated_tests(
        requests, PatchHistory(patches), repeats, rule
    )
