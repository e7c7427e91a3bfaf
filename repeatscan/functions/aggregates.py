"""Aggregate functions that handle ordering and nulls differently from Spark's built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    collect_set,
    count_distinct,
    sort_array,
    struct,
    when,
)


def join_non_null(values: Column, separator: str) -> Column:
    """Concatenate the non-null elements of an array; null if there are none."""
    return when(array_max(values).isNotNull(), array_join(values, separator))


def join_distinct_values(column: Column | str, separator: str = ",") -> Column:
    """Concatenate a group's distinct non-null strings in code point order; null if it has none."""
    return join_non_null(sort_array(collect_set(column)), separator)


def count_distinct_with_null(column: Column | str) -> Column:
    """Count the distinct values in a group, treating null as one value."""
    return count_distinct(struct(column))
