"""Validate and profile the JSON documents in the patch history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    nvl2,
    struct,
    try_variant_get,
    when,
)

from repeatscan.functions.documents import (
    PANEL_CODE,
    SPECIMEN,
    STATUS,
    TESTS,
    InvalidDocumentError,
    is_unreadable,
    json_type,
    get_json_value,
    with_parsed_document,
)
from repeatscan.operators.history import parse_patches
from repeatscan.operators.lookups import filter_by_ids
from repeatscan.session import run_concurrently
from repeatscan.storage.files import exists
from repeatscan.storage.scratch import materialize

_MEMBER_FLAGS = {
    "has_tests": TESTS,
    "has_specimen": SPECIMEN,
    "has_panel_code": PANEL_CODE,
    "has_status": STATUS,
}


def load_documents(
    patches_df: DataFrame, output_dir: str, strict_json: bool = False
) -> DataFrame:
    """Parse each patch once and write the results, skipping patches that are already stored.

    Patches whose document is a JSON object go to ``typed/``, with tests, specimen, panel code and
    status as columns; ``PatchHistory`` accepts that table in place of raw patches. Invalid patches
    go to ``quarantine/`` with their raw text and ``doc_state`` as the rejection reason.

    Returns:
        One row per patch with its ``doc_state`` and a presence flag for each extracted field.

    Raises:
        InvalidDocumentError: If ``strict_json`` is set and a document is invalid. Raised before
            any output is written.
    """
    invalid_text = when(is_unreadable(), col("data"))
    parsed_df = materialize(parse_patches(patches_df).withColumn("data", invalid_text))
    invalid_df = parsed_df.filter(is_unreadable()).drop(
        *(field.column for field in _MEMBER_FLAGS.values())
    )
    if strict_json and (invalid_count := invalid_df.count()):
        raise InvalidDocumentError(invalid_count)

    typed_df = parsed_df.filter(col("doc_state") == "ok").drop("data")
    run_concurrently(
        patches_df.sparkSession,
        lambda: _append_new_patches(typed_df, f"{output_dir}/typed"),
        lambda: _append_new_patches(invalid_df, f"{output_dir}/quarantine"),
    )
    flags = [
        isnotnull(field.column).alias(flag) for flag, field in _MEMBER_FLAGS.items()
    ]
    return parsed_df.select("patch_id", "request_id", "doc_state", *flags)


def _append_new_patches(parsed_df: DataFrame, table_path: str) -> None:
    spark = parsed_df.sparkSession
    if exists(spark, table_path):
        stored_ids_df = (
            spark.read.schema(parsed_df.schema).parquet(table_path).select("patch_id")
        )
        parsed_df = parsed_df.join(
            filter_by_ids(stored_ids_df, parsed_df.select("patch_id")),
            "patch_id",
            "left_anti",
        )
    parsed_df.write.mode("append").parquet(table_path)


def profile_members(patches_df: DataFrame) -> DataFrame:
    """Profile JSON fields up to two levels deep: type, frequency and first and last seen times."""
    map_type = "map<string, variant>"
    top_level_entry = struct(
        lit(None).cast("string").alias("key"), col("content").alias("value")
    )
    nested_entries = map_entries(try_variant_get("content", "$", map_type))
    group_keys = ["depth", "path", "json_type"]
    # Keys containing dots can produce duplicate paths, but a patch must count only once per path.
    has_dotted_key = col("name").contains(".") | col("key").contains(".")
    return (
        with_parsed_document(patches_df)
        .select("*", explode(get_json_value(None, map_type)).alias("name", "content"))
        .select(
            "*",
            inline(concat(array(top_level_entry), coalesce(nested_entries, array()))),
        )
        .groupBy(
            when(isnull("key"), 1).otherwise(2).alias("depth"),
            concat_ws(".", "name", "key").alias("path"),
            json_type("value").alias("json_type"),
            "request_id",
            when(has_dotted_key, col("id")).alias("single_patch"),
        )
        .agg(
            count("*").alias("occurrences"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(nvl2("single_patch", lit(1), "occurrences")).alias("patch_count"),
            count_distinct("request_id").alias("request_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
