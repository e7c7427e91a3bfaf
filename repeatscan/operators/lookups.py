"""Lookup joins and id filters that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from repeatscan.storage.scratch import materialize

# Maximum number of 64-bit ids to broadcast: tens of megabytes as a hash table.
MAX_BROADCAST_IDS = 2_000_000

# Larger id sets are broadcast as a Bloom filter of at most 64 MB. Its false positive rate is about
# 1% for up to 40 million ids and increases beyond that.
_MAX_FILTER_BLOCKS = 1 << 20
_WORDS_PER_BLOCK = 8
_IDS_PER_BLOCK = 40


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small, and otherwise splits skewed partitions. Skew
    join optimization requires both inputs to come directly from shuffles, which is not the case
    if the lookup table was just grouped by the join key. A null-safe comparison hashes differently
    from a grouping, so both inputs always get their own shuffle.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_match: Treat null keys as equal, as ``groupBy`` does.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=join_keys)
    renames = {key: f"_wanted_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in renames.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, to prevent a broadcast.

    Spark estimates a materialized table's size from its files. Highly compressible rows, such as
    one per facility and date, are 100 times larger on the driver, where broadcasts are built.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Broadcast a materialized table of up to ``max_rows`` rows; otherwise disable broadcast."""
    return broadcast(df) if df.count() <= max_rows else disable_broadcast(df)


def filter_by_ids(
    rows: DataFrame,
    ids: DataFrame,
    project: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Keep the rows whose id is in ``ids``, whose only column is the integer or string join key.

    Ids increase over time, so the requested ids usually fall in a narrow range. That range is
    pushed down to the scan to skip unrelated files. Small id sets are broadcast. For larger ones,
    a bounded-size Bloom filter drops most non-matching rows at the scan, and a regular join removes
    the false positives. That join can use skew optimization or the bucketing of ``rows``.

    Args:
        ids: Evaluated twice, so it should be cheap to compute.
        project: A row-wise transformation that reduces row size. It runs before any shuffle.
    """
    (key,) = ids.columns
    id_count, can_broadcast, in_range = _compute_id_stats(ids)
    rows = rows.filter(in_range)
    if can_broadcast:
        return project(rows.join(broadcast(ids), key, "left_semi"))
    distinct_ids = materialize(ids.distinct())
    candidates = rows.join(*_build_bloom_filter(distinct_ids, id_count), "left_semi")
    # Use an inner join because Spark would push a semi join, and its shuffle, below ``project``.
    return project(candidates).join(distinct_ids, key)


def exclude_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows ``filter_by_ids`` would drop, shuffling at most the Bloom filter matches."""
    (key,) = ids.columns
    id_count, can_broadcast, _ = _compute_id_stats(ids)
    if can_broadcast:
        return rows.join(broadcast(ids), key, "left_anti")
    distinct_ids = materialize(ids.distinct())
    bloom_filter = _build_bloom_filter(distinct_ids, id_count)
    false_positives = rows.join(*bloom_filter, "left_semi").join(
        distinct_ids, key, "left_anti"
    )
    return false_positives.unionByName(rows.join(*bloom_filter, "left_anti"))


def _compute_id_stats(ids: DataFrame) -> tuple[int, bool, Column]:
    """Return the id count, whether the ids fit in a broadcast, and a min/max range predicate."""
    (key,) = ids.columns
    is_string = isinstance(ids.schema[key].dataType, StringType)
    size_in_words = F.sum(octet_length(key) / 8 + 1) if is_string else count(key)
    id_count, size, *bounds = ids.agg(
        count(key), zeroifnull(size_in_words), F.min(key), F.max(key)
    ).first()
    return id_count, size <= MAX_BROADCAST_IDS, col(key).between(*bounds)


def _build_bloom_filter(
    ids: DataFrame, id_count: int
) -> tuple[DataFrame, list[Column]]:
    """Return a Bloom filter as a broadcast table, and the join conditions that test membership.

    This is a split-block Bloom filter: each id sets one bit in every word of the block it hashes
    to. It has no false negatives and few false positives.
    """
    (field,) = ids.schema
    # Cast to the id type, because equal integers of different widths hash differently.
    key = col(field.name).cast(field.dataType)
    block_index = pmod(
        xxhash64(key), lit(min(id_count // _IDS_PER_BLOCK + 1, _MAX_FILTER_BLOCKS))
    )

    def make_bit_mask(word_index: int) -> Column:
        position = shiftright(xxhash64(key, lit(1)), 6 * word_index).bitwiseAND(63)
        return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

    masks = {f"_word_{i}": make_bit_mask(i) for i in range(_WORDS_PER_BLOCK)}
    words = [bit_or(mask).alias(word_col) for word_col, mask in masks.items()]
    blocks = ids.groupBy(block_index.alias("_block")).agg(*words)
    bit_checks = [
        col(word_col).bitwiseAND(mask) != 0 for word_col, mask in masks.items()
    ]
    return broadcast(blocks), [block_index == col("_block"), *bit_checks]
