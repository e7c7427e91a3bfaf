"""Entry points for data quality checks on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repeatscan.operators.audit import profile_late_arrivals
from repeatscan.sources.checks import count_orphans, profile_columns
from repeatscan.sources.patch_documents import load_documents, profile_members
from repeatscan.sources.tables import read_sources, read_table
from repeatscan.storage.scratch import create_scratch_folder


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the twelve source tables against their schemas and profile every column."""
    return profile_columns(read_sources(spark, data_dir))


def source_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, which cause dropped requests or empty report columns."""
    return count_orphans(read_sources(spark, data_dir))


def patch_document_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    strict_json: bool = False,
) -> DataFrame:
    """Load patches into typed and quarantine tables and return each patch's validation status."""
    patches = read_table(spark, data_dir, "patches")
    return load_documents(patches, folder or create_scratch_folder(spark), strict_json)


def patch_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types in patch documents to detect schema drift."""
    return profile_members(read_table(spark, data_dir, "patches"))


def late_request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving requests by date to identify reports that need a rerun."""
    return profile_late_arrivals(read_table(spark, data_dir, "requests"))
