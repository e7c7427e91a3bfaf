"""Per-request links, labels and colors for spreadsheet output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lower

from repeatscan.functions.colors import highlight_colors, hash_name, token_to_color
from repeatscan.functions.labels import (
    account_link,
    converted_label,
    facility_code,
    flow_label,
    hyperlink,
    initial,
)
from repeatscan.functions.utc import to_utc_timestamp_ntz
from repeatscan.operators.history import PatchHistory, is_transfer
from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.orders import Orders, with_converted
from repeatscan.operators.persons import filter_named_requests
from repeatscan.operators.windows import GroupWindows, group_count
from repeatscan.settings import LinkAddresses


def build_link_formulas(
    urls: LinkAddresses,
    *,
    facility_id: str = "facility_id",
    code: str = "facility_code",
    name: str = "facility_name",
    external_ids: str = "external_id_list",
) -> dict[str, Column]:
    """Build a request's four hyperlink formulas. Keyword arguments name its facility columns."""
    display_code = facility_code(col(facility_id), col(code))
    return {
        "request_link": hyperlink(urls.request, col("id"), col("id")),
        "facility_link": hyperlink(urls.facility, col(facility_id), display_code),
        "crm_link": account_link(urls.account, col(external_ids), col(name)),
        "barcode_link": hyperlink(urls.barcode, col("barcode"), col("barcode")),
    }


def build_link_cells(
    requests: DataFrame,
    facility_details: DataFrame,
    urls: LinkAddresses = LinkAddresses(),
) -> DataFrame:
    """Return hyperlink formulas for each request's record, facility, account and barcode."""
    links = build_link_formulas(urls)
    return join_lookup(requests, facility_details, "facility_id").select(
        col("id").alias("request_id"),
        *(link.alias(name) for name, link in links.items()),
    )


def build_display_labels(requests: DataFrame, lab_orders: DataFrame) -> DataFrame:
    """Return each request's initials, UTC wall-clock time, channel label and conversion label."""
    return with_converted(requests, lab_orders).select(
        col("id").alias("request_id"),
        initial("first_name").alias("first_initial"),
        initial("last_name").alias("last_initial"),
        to_utc_timestamp_ntz("created_at").alias("created_at_utc"),
        flow_label(col("order_flow")).alias("flow_label"),
        converted_label(col("converted")).alias("converted_label"),
    )


def tokenize_names(requests: DataFrame, salt: str) -> DataFrame:
    """Return each named request's salted name hash, its color and the request count per name."""
    named_requests = filter_named_requests(requests).withColumn(
        "name", lower(concat("first_name", "last_name"))
    )
    with_name_count = GroupWindows(named_requests, ["name"], ["request_id"]).add(
        named_requests, name_count=group_count()
    )
    return with_name_count.withColumn("token", hash_name("name", salt)).select(
        "request_id", "token", token_to_color("token").alias("color"), "name_count"
    )


def build_highlight_colors(
    requests: DataFrame, patches: DataFrame, orders: Orders
) -> DataFrame:
    """Return the four cell highlight colors for each request."""
    transfers = PatchHistory(patches.filter(is_transfer())).summary()
    colors = highlight_colors(
        "order_flow", "transfer_count", "converted", "order_sample_count"
    )
    return (
        orders.add_counts(requests.withColumnRenamed("id", "request_id"))
        .join(transfers, "request_id", "left")
        .select("request_id", *colors)
    )
