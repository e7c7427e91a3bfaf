"""Entry points for the facts, links, labels and colors that the report adds to a request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repeatscan.dates import DateLike
from repeatscan.operators import display
from repeatscan.operators.facilities import (
    compute_barcode_volumes,
    build_facility_details,
    build_vendor_lists,
)
from repeatscan.operators.orders import Orders
from repeatscan.queries.defaults import REPORT_DATE, name_salt
from repeatscan.settings import LinkAddresses, RepeatRule
from repeatscan.sources.tables import read_table, read_tables

_FACILITY_TABLES = ("facilities", "external_ids", "object_types")
_ORDER_TABLES = ("lab_orders", "kits", "samples")


def facility_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's list of external CRM ids."""
    details = build_facility_details(*read_tables(spark, data_dir, *_FACILITY_TABLES))
    return details.select("facility_id", "external_id_list").dropna(
        subset="external_id_list"
    )


def facility_vendor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's list of electronic medical record (EMR) vendors."""
    return build_vendor_lists(
        *read_tables(spark, data_dir, "facility_vendors", "emr_vendors")
    )


def facility_barcode_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: DateLike = REPORT_DATE,
    lookback_days: int = RepeatRule.lookback_days,
) -> DataFrame:
    """Count distinct barcodes per facility in one report date's lookback window."""
    requests = read_table(spark, data_dir, "requests")
    return compute_barcode_volumes(requests, [report_date], lookback_days).drop(
        "report_date"
    )


def rolling_barcode_volume(
    spark: SparkSession, data_dir: str, *, lookback_days: int = RepeatRule.lookback_days
) -> DataFrame:
    """Compute each facility's exact rolling barcode volume for every date it has a request."""
    return compute_barcode_volumes(
        read_table(spark, data_dir, "requests"), None, lookback_days
    )


def request_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each request converted to an order, with its order and sample counts."""
    requests, *order_tables = read_tables(spark, data_dir, "requests", *_ORDER_TABLES)
    with_counts = Orders(*order_tables).add_counts(
        requests.withColumnRenamed("id", "request_id")
    )
    return with_counts.select(
        "request_id",
        "converted",
        "order_count",
        "order_sample_count",
        "actual_sample_count",
    )


def request_link_cells(
    spark: SparkSession, data_dir: str, *, addresses: LinkAddresses = LinkAddresses()
) -> DataFrame:
    """Build hyperlink formulas for each request's record, facility, account and barcode."""
    requests, *facility_tables = read_tables(
        spark, data_dir, "requests", *_FACILITY_TABLES
    )
    return display.build_link_cells(
        requests, build_facility_details(*facility_tables), addresses
    )


def request_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's initials, timestamp and labels for display to lab staff."""
    return display.build_display_labels(
        *read_tables(spark, data_dir, "requests", "lab_orders")
    )


def name_tokens(
    spark: SparkSession, data_dir: str, *, salt: str | None = None
) -> DataFrame:
    """Map patient names to opaque tokens and light colors, to match rows without exposing names."""
    return display.tokenize_names(
        read_table(spark, data_dir, "requests"), salt or name_salt(spark)
    )


def request_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell colors that flag EMR requests, transfers, conversion and sample counts."""
    requests, patches, *order_tables = read_tables(
        spark, data_dir, "requests", "patches", *_ORDER_TABLES
    )
    return display.build_highlight_colors(requests, patches, Orders(*order_tables))
