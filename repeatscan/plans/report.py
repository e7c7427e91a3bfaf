"""The daily report: repeat requests enriched with facility, history, order and specimen facts.

A single job computes any number of report dates. Request-level facts are computed once per request
rather than once per date, and each candidate's patches are parsed only once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    greatest,
    inline_outer,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from repeatscan.dates import DateLike, normalize_dates
from repeatscan.functions.documents import (
    STATE_FIELDS,
    InvalidDocumentError,
    JsonField,
    is_unreadable,
)
from repeatscan.operators.copies import expand_copies
from repeatscan.operators.detection import (
    find_candidate_requests,
    is_repeat,
    regroup_candidates,
)
from repeatscan.operators.facilities import (
    compute_barcode_volumes,
    build_facility_details,
    build_vendor_lists,
)
from repeatscan.operators.history import (
    PatchHistory,
    parse_patches_for_requests,
    with_email,
)
from repeatscan.operators.lookups import join_lookup, disable_broadcast, filter_by_ids
from repeatscan.operators.orders import Orders
from repeatscan.session import run_concurrently
from repeatscan.settings import RepeatRule, ReportSettings
from repeatscan.sources.schemas import DATE, FLAG, INSTANT, INTEGER, TEXT, columns
from repeatscan.sources.tables import Sources
from repeatscan.storage.scratch import materialize

logger = logging.getLogger(__name__)

# The report date and the 28 report columns. Consumers depend on their names, spelling and order.
# ``created_by_id`` holds an email address and ``tkpc`` is the number of kit transfers.
REPORT_SCHEMA = columns(
    report_date=DATE,
    patient_first_name=TEXT,
    patient_last_name=TEXT,
    patient_dob=DATE,
    id=INTEGER,
    accession_id=TEXT,
    requisition_number=TEXT,
    barcode=TEXT,
    created_at=INSTANT,
    clinic_id=INTEGER,
    clinic_external_id=TEXT,
    salesforces=TEXT,
    clinic_name=TEXT,
    clinic_barcode_volume=INTEGER,
    clinic_emr_enabled_on=DATE,
    created_by_id=TEXT,
    vendors=TEXT,
    product_id=INTEGER,
    product_name=TEXT,
    test_offering_names=TEXT,
    test_statuses=TEXT,
    order_flow=TEXT,
    tkpc=INTEGER,
    order_sample_count=INTEGER,
    converted=FLAG,
    speciman_barcode=TEXT,
    specimen_collection_date=TEXT,
    raw_panel_code=TEXT,
    status=TEXT,
)

# Maps operator column names to report column names.
_REPORT_COLUMN_RENAMES = {
    "first_name": "patient_first_name",
    "last_name": "patient_last_name",
    "dob": "patient_dob",
    "request_id": "id",
    "facility_id": "clinic_id",
    "facility_code": "clinic_external_id",
    "external_id_list": "salesforces",
    "facility_name": "clinic_name",
    "barcode_volume": "clinic_barcode_volume",
    "emr_enabled_on": "clinic_emr_enabled_on",
    "email": "created_by_id",
    "vendor_list": "vendors",
    "tests": "test_offering_names",
    "statuses": "test_statuses",
    "transfer_count": "tkpc",
    "specimen_barcode": "speciman_barcode",
}


@dataclass(frozen=True)
class Report:
    """The computed report for a set of dates.

    Attributes:
        dates: The report dates, newest first.
        rows: ``REPORT_SCHEMA`` rows sorted by date, product and patient name, so requests with the
            same name are adjacent, newest first. They are cheap to read more than once.
        invalid_documents: The number of candidate patches skipped as invalid JSON.
    """

    dates: list[date]
    rows: DataFrame
    invalid_documents: int


def build_report(
    sources: Sources,
    dates: Iterable[DateLike],
    settings: ReportSettings = ReportSettings(),
) -> Report:
    """Compute the report for the given dates.

    A request produces one row per combination of its orders and the patches tied for its latest
    specimen, panel code and status. Unmatched lookups produce nulls and never drop rows.

    Raises:
        ValueError: If a date is invalid.
        InvalidDocumentError: If ``strict_json`` is set and a candidate's patch is invalid JSON.
    """
    dates = normalize_dates(dates)
    counted_rows, invalid_count = count_report_rows(sources, dates, settings)
    return Report(dates, _sort_report_rows(expand_copies(counted_rows)), invalid_count)


def count_report_rows(
    sources: Sources,
    dates: list[date],
    settings: ReportSettings,
    volumes: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return materialized distinct report rows with ``copies``, and the invalid document count.

    Args:
        volumes: Precomputed output of ``compute_barcode_volumes``, for when ``sources`` contains
            only a subset of persons.
    """
    rule = settings.rule
    candidates = materialize(
        find_candidate_requests(sources.requests, dates, rule, prefilter=True)
    )

    def compute_volumes() -> DataFrame:
        requests = filter_by_ids(
            sources.requests, candidates.select("facility_id").distinct()
        )
        return materialize(compute_barcode_volumes(requests, dates, rule.lookback_days))

    (repeats, patch_facts, invalid_count), order_facts, volumes, facilities = (
        run_concurrently(
            sources.spark,
            lambda: _evaluate_candidate_patches(sources, candidates, settings),
            lambda: _build_order_facts(sources, candidates),
            lambda: compute_volumes() if volumes is None else volumes,
            lambda: materialize(_build_facility_facts(sources, candidates)),
        )
    )

    # Join facility data first, while the rows are narrow. All other joins are on the request id and
    # share one shuffle. Orders and duplicate patches are pre-aggregated to avoid join fan-out.
    df = join_lookup(
        repeats, disable_broadcast(volumes), ["facility_id", "report_date"]
    )
    df = join_lookup(df, facilities, "facility_id")
    df = join_facts(df, [candidates.drop("facility_id"), order_facts, *patch_facts])
    df = df.withColumn("copies", col("copies") * greatest("order_count", lit(1)))
    return materialize(as_report_rows(df, "copies")), invalid_count


def confirm_repeats(
    candidates: DataFrame,
    products: DataFrame,
    history: PatchHistory,
    rule: RepeatRule,
    *extra_columns: str,
) -> DataFrame:
    """Filter candidates to repeats and select the base report columns plus ``extra_columns``."""
    base_columns = [
        "request_id",
        "report_date",
        "facility_id",
        "product_name",
        "tests",
        "statuses",
    ]
    regrouped = regroup_candidates(candidates, products, history.test_lists(), rule)
    return regrouped.filter(is_repeat()).select(*base_columns, *extra_columns)


def build_patch_facts(
    history: PatchHistory, users: DataFrame, settings: ReportSettings
) -> list[DataFrame]:
    """Build two tables keyed by request: creator and transfers, and latest value combinations.

    The latest values share one table, each with its count of tied patches. With one table per
    field, the join task would have to hold all of their windows, counts and sorts at once.
    """
    creators = with_email(history.summary(settings.transfer_endpoint), users)
    latest_values = history.latest(STATE_FIELDS, settings.ties).drop(
        "patch_id", "patched_at"
    )

    def collect_tied_values(index: int, field: JsonField) -> Column:
        value = struct(*field.fields, col("count").alias(f"{field.column}_count"))
        return collect_list(when(col("member") == index, value)).alias(field.column)

    value_counts = latest_values.groupBy(*latest_values.columns).count()
    values = value_counts.groupBy("request_id").agg(
        *starmap(collect_tied_values, enumerate(STATE_FIELDS))
    )
    for field in STATE_FIELDS:
        values = values.select("*", inline_outer(field.column)).drop(field.column)
    return [creators, values]


def join_facts(df: DataFrame, facts: Iterable[DataFrame]) -> DataFrame:
    """Left join fact tables on ``request_id``, counting tied duplicate patches in ``copies``.

    ``facts`` must include the output of ``build_patch_facts``.
    """
    for table in facts:
        df = df.join(disable_broadcast(table), "request_id", "left")
    copies = math.prod(
        greatest(f"{field.column}_count", lit(1)) for field in STATE_FIELDS
    )
    return df.withColumns(
        {"transfer_count": zeroifnull("transfer_count"), "copies": copies}
    )


def as_report_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename and order columns to match ``REPORT_SCHEMA``, filling missing columns with nulls."""
    df = df.withColumnsRenamed(_REPORT_COLUMN_RENAMES)
    missing_fields = [field for field in REPORT_SCHEMA if field.name not in df.columns]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(*REPORT_SCHEMA.names, *extra_columns)


def _sort_report_rows(df: DataFrame) -> DataFrame:
    return df.orderBy(
        "report_date",
        "product_id",
        lower("patient_last_name"),
        lower("patient_first_name"),
        desc("created_at"),
        desc("id"),
        "block",
    ).drop("block")


def _evaluate_candidate_patches(
    sources: Sources, candidates: DataFrame, settings: ReportSettings
) -> tuple[DataFrame, list[DataFrame], int]:
    """Return the confirmed repeats, the patch fact tables and the invalid document count."""
    parsed_patches = materialize(
        parse_patches_for_requests(sources.patches, candidates)
    )
    history = PatchHistory(parsed_patches)

    def count_invalid_documents() -> int:
        count = parsed_patches.filter(is_unreadable()).count()
        if count and settings.strict_json:
            raise InvalidDocumentError(count)
        if count:
            logger.warning(
                "skipped %d patch document(s) that are not valid JSON", count
            )
        return count

    return run_concurrently(
        sources.spark,
        lambda: confirm_repeats(candidates, sources.products, history, settings.rule),
        lambda: build_patch_facts(history, sources.users, settings),
        count_invalid_documents,
    )


def _build_order_facts(sources: Sources, candidates: DataFrame) -> DataFrame:
    requests = candidates.select("request_id", "uuid")
    orders = Orders(sources.lab_orders, sources.kits, sources.samples)
    return orders.of_requests(requests).add_counts(requests)


def _build_facility_facts(sources: Sources, candidates: DataFrame) -> DataFrame:
    """Interface settings outlive a deleted facility, so either side may be missing."""
    facility_ids = candidates.select("facility_id").distinct()

    def filter_by_facility(df: DataFrame, join_key: str) -> DataFrame:
        return join_lookup(df, facility_ids.toDF(join_key), join_key, "left_semi")

    external_ids = filter_by_facility(sources.external_ids, "object_id")
    details = build_facility_details(
        filter_by_facility(sources.facilities, "id"), external_ids, sources.object_types
    )
    interfaces = filter_by_facility(sources.facility_vendors, "facility_id")
    return details.join(
        build_vendor_lists(interfaces, sources.emr_vendors), "facility_id", "full"
    )
