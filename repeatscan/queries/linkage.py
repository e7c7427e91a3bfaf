"""Entry points for record linkage between requests that exact person matching misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repeatscan.dates import DateLike, as_date
from repeatscan.operators import audit, linkage, near_names
from repeatscan.operators.detection import find_repeats, filter_lookback_requests
from repeatscan.operators.history import PatchHistory
from repeatscan.operators.rule_accuracy import evaluate_person_rules
from repeatscan.queries.defaults import REPORT_DATE
from repeatscan.settings import RepeatRule
from repeatscan.sources.tables import read_table, read_tables
from repeatscan.storage.scratch import materialize


def shared_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kit barcodes linked to multiple persons and flag those involved in a transfer."""
    requests, patches = read_tables(spark, data_dir, "requests", "patches")
    return linkage.find_shared_barcodes(requests, PatchHistory(patches))


def near_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of persons with the same birth date whose names are one edit apart or swapped."""
    return near_names.find_near_name_pairs(
        near_names.build_person_table(read_table(spark, data_dir, "requests"))
    )


def near_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request with a birth date to a patient cluster by transitive fuzzy name match."""
    requests = read_table(spark, data_dir, "requests")
    clustered = near_names.with_name_clusters(requests.dropna(subset="dob"))
    return clustered.select(
        "request_id", "cluster_id", "spelling_count", "request_count"
    )


def repeats_by_near_name(
    spark: SparkSession, data_dir: str, *, report_date: DateLike = REPORT_DATE
) -> DataFrame:
    """Find one date's repeats using fuzzy name matching, including those missed due to typos.

    Only names within the date's lookback window are clustered, so later requests never change a
    past date's result. ``in_standard`` flags requests that also appear in the standard report.
    """
    requests, *other_tables = read_tables(
        spark, data_dir, "requests", "patches", "products"
    )
    lookback_requests = filter_lookback_requests(
        requests, [as_date(report_date)], RepeatRule.lookback_days
    )
    required_columns = [
        "request_id",
        "first_name",
        "last_name",
        "product_id",
        "created_at",
        "cluster_id",
    ]
    cluster_repeats = find_repeats(
        materialize(
            near_names.with_name_clusters(lookback_requests).select(*required_columns)
        ),
        *other_tables,
        [report_date],
        RepeatRule(person=("cluster_id",)),
        keep=["cluster_id"],
    )
    standard_repeats = find_repeats(requests, *other_tables, [report_date])
    return audit.with_in_standard(cluster_repeats, standard_repeats).select(
        "request_id", "cluster_id", "product_key", "group_size", "in_standard"
    )


def linked_request_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests into connected components by shared person, barcode or requisition number."""
    return linkage.cluster_linked_requests(read_table(spark, data_dir, "requests"))


def kit_transfer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each chain of kit transfers back to its root request."""
    return linkage.build_transfer_lineage(
        *read_tables(spark, data_dir, "requests", "patches")
    )


def repeat_rule_accuracy(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = RepeatRule.max_gap_days
) -> DataFrame:
    """Compute precision and recall of three person matching rules against a manual chart audit."""
    return evaluate_person_rules(
        *read_tables(spark, data_dir, "requests", "chart_audit"), max_gap_days
    )
