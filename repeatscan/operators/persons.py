"""Person matching by name and birth date as entered, since requests have no patient id."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif

# Sentinel value that intake forms use for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def has_full_name() -> Column:
    """Check that both names are non-null and non-empty. Whitespace counts as non-empty."""
    first_name = col("first_name")
    last_name = col("last_name")
    return (
        first_name.isNotNull()
        & (first_name != "")
        & last_name.isNotNull()
        & (last_name != "")
    )


def real_birth_date() -> Column:
    """Return ``dob`` with the placeholder date replaced by null."""
    return nullif("dob", lit(PLACEHOLDER_BIRTH_DATE))


def exclude_names(requests: DataFrame, names: Iterable[tuple[str, str]]) -> DataFrame:
    """Filter out requests that match any given (first name, last name) pair, ignoring case."""
    for first_name, last_name in names:
        first_name_matches = lower("first_name").eqNullSafe(lower(lit(first_name)))
        last_name_matches = lower("last_name").eqNullSafe(lower(lit(last_name)))
        requests = requests.filter(~(first_name_matches & last_name_matches))
    return requests


def with_name_keys(requests: DataFrame) -> DataFrame:
    """Add ``first_key`` and ``last_key``, and rename ``id`` to ``request_id``.

    The keys are the lower-cased names, neither trimmed nor normalised.
    """
    return requests.withColumnRenamed("id", "request_id").withColumns(
        {"first_key": lower("first_name"), "last_key": lower("last_name")}
    )


def filter_named_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a full name to match on, with ``with_name_keys`` applied."""
    return with_name_keys(requests.filter(has_full_name()))
