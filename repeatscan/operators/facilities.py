"""Facility details, EMR vendors and barcode volumes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from repeatscan.dates import DateLike, normalize_dates
from repeatscan.functions.aggregates import join_distinct_values
from repeatscan.functions.utc import is_in_dates, last_report_date, utc_date
from repeatscan.operators.detection import filter_lookback_requests
from repeatscan.operators.lookups import join_lookup

# The object type that marks an external id from the customer system as a facility id.
FACILITY_APP_LABEL = "healthcare"
FACILITY_MODEL = "clinic"


def build_facility_details(
    facilities: DataFrame, external_ids: DataFrame, object_types: DataFrame
) -> DataFrame:
    """Return one row per facility with ``external_id_list`` added (null if it has no ids).

    The link table is shared by all object types and their ids overlap, so it is filtered by type.
    """
    facility_types = object_types.filter(
        (col("app_label") == FACILITY_APP_LABEL) & (col("model") == FACILITY_MODEL)
    ).select(col("id").alias("type_id"))
    id_lists = (
        join_lookup(external_ids, facility_types, "type_id", "left_semi")
        .groupBy(col("object_id").alias("facility_id"))
        .agg(join_distinct_values("external_id").alias("external_id_list"))
    )
    renames = {
        "id": "facility_id",
        "external_id": "facility_code",
        "name": "facility_name",
    }
    return facilities.withColumnsRenamed(renames).join(id_lists, "facility_id", "left")


def get_vendor_names(facility_vendors: DataFrame, emr_vendors: DataFrame) -> DataFrame:
    """Return ``facility_id`` and ``vendor_name`` for each interface setting with a known vendor."""
    vendors = emr_vendors.withColumnsRenamed({"id": "vendor_id", "name": "vendor_name"})
    return join_lookup(facility_vendors, vendors, "vendor_id", "inner").drop(
        "vendor_id"
    )


def build_vendor_lists(
    facility_vendors: DataFrame, emr_vendors: DataFrame
) -> DataFrame:
    """Build ``vendor_list`` for each facility with a known vendor (null if all are unnamed)."""
    return (
        get_vendor_names(facility_vendors, emr_vendors)
        .groupBy("facility_id")
        .agg(join_distinct_values("vendor_name").alias("vendor_list"))
    )


def compute_barcode_volumes(
    requests: DataFrame,
    dates: Iterable[DateLike] | None,
    lookback_days: int,
    visible_from_col: str | None = None,
) -> DataFrame:
    """Count distinct barcodes on named requests per facility in each date's lookback window.

    A null barcode counts as one distinct value.

    Args:
        dates: The report dates, or ``None`` for every date on which the facility has a request.
        visible_from_col: Column holding the first report date on which each request is visible.
            A null value makes the request visible on all dates.

    Returns:
        ``facility_id``, ``report_date`` and ``barcode_volume``. Zero volumes are omitted.
    """
    dates = None if dates is None else normalize_dates(dates)
    lookback_df = filter_lookback_requests(requests, dates, lookback_days).dropna(
        subset="facility_id"
    )
    if dates is not None and len(dates) == 1 and visible_from_col is None:
        return (
            lookback_df.select("facility_id", "barcode")
            .distinct()
            .groupBy("facility_id", lit(dates[0]).alias("report_date"))
            .agg(count("*").alias("barcode_volume"))
        )

    facility_window = Window.partitionBy("facility_id").orderBy("report_date")
    volumes = (
        _compute_volume_deltas(lookback_df, lookback_days, visible_from_col)
        .withColumn("barcode_volume", F.sum("change").over(facility_window))
        .withColumn(
            "unchanged_until", date_sub(lead("report_date").over(facility_window), 1)
        )
        .filter(col("barcode_volume") > 0)
    )
    if dates is None:
        volumes = volumes.filter("has_request")
    else:
        exploded_dates = explode(sequence("report_date", "unchanged_until"))
        volumes = volumes.withColumn("report_date", exploded_dates)
        volumes = volumes.filter(is_in_dates(col("report_date"), dates))
    return volumes.select("facility_id", "report_date", "barcode_volume")


def _compute_volume_deltas(
    requests: DataFrame, lookback_days: int, visible_from_col: str | None
) -> DataFrame:
    """Compute the net change in barcode volume per facility and date.

    Each occurrence of a barcode covers a range of report dates, excluding those covered by an
    earlier occurrence. It emits +1 at the start of the range and -1 after the end, so the cost is
    independent of the lookback length.
    """

    def make_delta(
        report_date: Column, amount: int, has_request: bool = False
    ) -> Column:
        return struct(
            report_date.alias("report_date"),
            lit(amount).alias("change"),
            lit(has_request).alias("has_request"),
        )

    effective_date = utc_date("created_at")
    if visible_from_col is not None:
        effective_date = greatest(effective_date, visible_from_col)
    barcode_window = Window.partitionBy("facility_id", "barcode").orderBy("day")
    covered_until = F.max("expires").over(
        barcode_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expiry_date = date_add(last_report_date(F.max("created_at"), lookback_days), 1)
    deltas = array(
        make_delta(col("starts"), 1),
        make_delta(greatest("starts", "expires"), -1),
        make_delta(col("day"), 0, has_request=True),
    )
    return (
        requests.groupBy("facility_id", "barcode", effective_date.alias("day"))
        .agg(expiry_date.alias("expires"))
        .withColumn("starts", greatest("day", covered_until))
        .select("facility_id", inline(deltas))
        .groupBy("facility_id", "report_date")
        .agg(F.sum("change").alias("change"), F.max("has_request").alias("has_request"))
    )
