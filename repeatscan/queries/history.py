"""Entry points that read the patch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from repeatscan.dates import DateLike, as_date
from repeatscan.functions.documents import PANEL_CODE, SPECIMEN, STATUS
from repeatscan.functions.utc import utc_day_start
from repeatscan.operators.history import PatchHistory, with_email
from repeatscan.plans.stored_statuses import StoredTestStatuses
from repeatscan.queries.defaults import REPORT_DATE
from repeatscan.settings import TRANSFER_ENDPOINT, TiePolicy
from repeatscan.sources.tables import read_table, read_tables
from repeatscan.storage.scratch import create_scratch_folder


def _history(spark: SparkSession, data_dir: str) -> PatchHistory:
    return PatchHistory(read_table(spark, data_dir, "patches"))


def patch_test_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all test entries, flagging those from the latest patch per request and test."""
    entries = _history(spark, data_dir).marked_entries()
    return entries.select(
        "patch_id", "entry_no", "request_id", "test", "test_status", "is_current"
    )


def request_test_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's current tests and their statuses."""
    return _history(spark, data_dir).test_lists()


def original_test_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's original tests and those added later."""
    return _history(spark, data_dir).original_test_lists()


def request_patch_summary(
    spark: SparkSession, data_dir: str, *, transfer_endpoint: str = TRANSFER_ENDPOINT
) -> DataFrame:
    """Return each request's patch and kit transfer counts and its first patch author's email."""
    requests, patches, users = read_tables(
        spark, data_dir, "requests", "patches", "users"
    )
    summaries = requests.select(col("id").alias("request_id")).join(
        PatchHistory(patches).summary(transfer_endpoint), "request_id", "left"
    )
    return with_email(summaries, users).select(
        "request_id",
        zeroifnull("patch_count").alias("patch_count"),
        zeroifnull("transfer_count").alias("transfer_count"),
        "first_patch_id",
        col("email").alias("creator_email"),
    )


def latest_specimen(
    spark: SparkSession, data_dir: str, *, ties: TiePolicy = "all"
) -> DataFrame:
    """Return each request's latest specimen barcode and collection date."""
    return _history(spark, data_dir).latest(SPECIMEN, ties)


def latest_panel_code(
    spark: SparkSession, data_dir: str, *, ties: TiePolicy = "all"
) -> DataFrame:
    """Return each request's latest panel code from a source system."""
    return _history(spark, data_dir).latest(PANEL_CODE, ties)


def latest_status(
    spark: SparkSession, data_dir: str, *, ties: TiePolicy = "all"
) -> DataFrame:
    """Return each request's latest workflow status."""
    return _history(spark, data_dir).latest(STATUS, ties)


def request_state_as_of(
    spark: SparkSession, data_dir: str, *, report_date: DateLike = REPORT_DATE
) -> DataFrame:
    """Return each request's specimen, panel code and status as of the end of ``report_date``."""
    requests, patches = read_tables(spark, data_dir, "requests", "patches")
    is_before_cutoff = col("created_at") < utc_day_start(as_date(report_date), 1)
    return (
        requests.filter(is_before_cutoff)
        .select(col("id").alias("request_id"))
        .join(
            PatchHistory(patches.filter(is_before_cutoff)).state(), "request_id", "left"
        )
    )


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's workflow status history as validity intervals (SCD Type 2)."""
    return _history(spark, data_dir).status_periods()


def merged_test_statuses(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert patches into the test status table in monthly batches and return the table."""
    status_table = StoredTestStatuses(spark, folder or create_scratch_folder(spark))
    status_table.merge_by_month(read_table(spark, data_dir, "patches"))
    return status_table.read()
