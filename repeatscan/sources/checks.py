"""Data quality checks to run on the source tables before generating a report."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from repeatscan.sources.schemas import INSTANT, SCHEMAS, TEXT
from repeatscan.sources.tables import Sources

_DIGEST_LENGTH = 64


class ForeignKey(NamedTuple):
    """A reference from a child table column to a parent table column."""

    child: str
    column: str
    parent: str
    parent_column: str = "id"

    @property
    def name(self) -> str:
        """The referencing column as ``table.column``."""
        return f"{self.child}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("requests", "product_id", "products"),
    ForeignKey("requests", "facility_id", "facilities"),
    ForeignKey("patches", "request_id", "requests"),
    ForeignKey("patches", "created_by_id", "users"),
    ForeignKey("external_ids", "type_id", "object_types"),
    ForeignKey("facility_vendors", "facility_id", "facilities"),
    ForeignKey("facility_vendors", "vendor_id", "emr_vendors"),
    ForeignKey("lab_orders", "request_uuid", "requests", "uuid"),
    ForeignKey("kits", "order_id", "lab_orders"),
    ForeignKey("samples", "kit_id", "kits"),
)


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")))


def _comparable_text(field: StructField) -> Column:
    """Convert a column to a compact string that preserves equality.

    Long strings, such as JSON documents, are hashed with SHA-256 to reduce shuffle size.
    """
    value = col(field.name)
    if field.dataType == TEXT:
        return when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(
            sha2(value, 256)
        )
    return (unix_micros(value) if field.dataType == INSTANT else value).cast("string")


def profile_columns(sources: Sources) -> DataFrame:
    """Count rows, nulls, empty strings and distinct non-null values for each source column."""
    column_names, unpivoted_dfs = [], []
    for table, schema in SCHEMAS.items():
        values_df = sources[table].select(
            posexplode(array(*map(_comparable_text, schema)))
        )
        unpivoted_dfs.append(
            values_df.select(col("pos") + len(column_names), "col").toDF(
                "column_no", "value"
            )
        )
        column_names += [[table, column] for column in schema.names]

    value = col("value")
    counts_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(value == "").alias("empty_count"),
            count(value).alias("distinct_count"),
        )
    )
    columns_df = sources.spark.tvf.posexplode(lit(column_names)).select(
        col("pos").alias("column_no"),
        get("col", 0).alias("table_name"),
        get("col", 1).alias("column_name"),
    )
    return columns_df.join(counts_df, "column_no", "left").drop("column_no").fillna(0)


def count_orphans(sources: Sources) -> DataFrame:
    """Count child rows, null keys, orphan rows and distinct orphan values for each foreign key.

    Child and parent keys are unioned and aggregated by value to avoid a row-level join.
    """

    def select_keys(
        fk_index: int, table: str, column: str, is_parent: bool
    ) -> DataFrame:
        return sources[table].select(
            lit(fk_index).alias("link_no"),
            col(column).cast("string").alias("value"),
            lit(is_parent).alias("is_parent"),
        )

    key_dfs = []
    for fk_index, fk in enumerate(FOREIGN_KEYS):
        key_dfs.append(select_keys(fk_index, fk.child, fk.column, is_parent=False))
        key_dfs.append(
            select_keys(fk_index, fk.parent, fk.parent_column, is_parent=True)
        )

    is_orphan = isnotnull("value") & ~col("has_parent")
    counts_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("link_no", "value")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            F.max("is_parent").alias("has_parent"),
        )
        .groupBy("link_no")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(isnull("value")).alias("null_count"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )
    fk_names = lit([fk.name for fk in FOREIGN_KEYS])
    foreign_keys_df = sources.spark.tvf.posexplode(fk_names).toDF("link_no", "link")
    return foreign_keys_df.join(counts_df, "link_no", "left").drop("link_no").fillna(0)
