"""Skew-resistant window aggregates that spread large groups across tasks.

A standard Spark window sorts each group in a single task, and a placeholder patient or a standing
request can account for a third of a table. ``GroupWindows`` splits such groups into contiguous
slices. Each slice is windowed independently, and the contribution of the other slices is joined
from a small table with one row per slice. Tables without a skewed group use a standard window.

Slice boundaries come from a sample. They affect only partitioning, never the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from repeatscan.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# Session config key: groups with fewer rows than this are never split.
MIN_SLICE_ROWS_SETTING = "spark.repeatscan.minSliceRows"
_MIN_SLICE_ROWS = 50_000

_MAX_PARTITIONS = 4_096
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

# The hash of the keys comes first because it sorts much faster than the keys themselves.
_SLICE_KEY = ["_hash", "_group", "_slice"]


@dataclass(frozen=True)
class _Reduction:
    """An aggregate that can be computed by merging per-slice partial results."""

    over_frame: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _simple_reduction(
    aggregate: Callable[..., Column], combine: Callable[..., Column]
) -> _Reduction:
    return _Reduction(aggregate, lambda value, sort_key: aggregate(value), combine)


def _nearest_non_null_reduction(
    select_by: Callable[[Column, Column], Column],
) -> _Reduction:
    return _Reduction(
        lambda value: last(value, ignorenulls=True),
        lambda value, sort_key: select_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


_SUM = _simple_reduction(F.sum, lambda left, right: coalesce(left + right, left, right))
_MIN = _simple_reduction(F.min, least)
_MAX = _simple_reduction(F.max, greatest)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over the preceding rows, the following rows, or the whole group."""

    value: Column
    reduction: _Reduction
    span: Literal["earlier", "later", "group"]

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the aggregate as a standard window expression."""
        window = Window.partitionBy(*partition_by)
        if self.span != "group":
            direction = asc if self.span == "earlier" else desc
            window = window.orderBy(*map(direction, order_by))
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.reduction.over_frame(value).over(window)

    def complete(self, in_slice: Column, across_slices: Column) -> Column:
        """Merge the within-slice and cross-slice results into the row's final value."""
        if self.span == "group":
            return coalesce(across_slices, in_slice)
        return self.reduction.combine(in_slice, across_slices)


def nearest_earlier(value: Column) -> WindowAggregate:
    """Return the last non-null value before the current row."""
    return WindowAggregate(value, _nearest_non_null_reduction(max_by), "earlier")


def nearest_later(value: Column) -> WindowAggregate:
    """Return the first non-null value after the current row."""
    return WindowAggregate(value, _nearest_non_null_reduction(min_by), "later")


def earlier_sum(value: Column) -> WindowAggregate:
    """Return the sum over the preceding rows, or null for the first row."""
    return WindowAggregate(value, _SUM, "earlier")


def later_sum(value: Column) -> WindowAggregate:
    """Return the sum over the following rows, or null for the last row."""
    return WindowAggregate(value, _SUM, "later")


def earlier_max(value: Column) -> WindowAggregate:
    """Return the maximum over the preceding rows, or null for the first row."""
    return WindowAggregate(value, _MAX, "earlier")


def group_sum(value: Column) -> WindowAggregate:
    """Return the sum over the whole group."""
    return WindowAggregate(value, _SUM, "group")


def group_count() -> WindowAggregate:
    """Return the number of rows in the group."""
    return group_sum(lit(1))


def group_min(value: Column) -> WindowAggregate:
    """Return the minimum value in the group."""
    return WindowAggregate(value, _MIN, "group")


def group_max(value: Column) -> WindowAggregate:
    """Return the maximum value in the group."""
    return WindowAggregate(value, _MAX, "group")


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries for skewed groups: a few per shuffle partition, regardless of input size."""

    table: DataFrame
    group_hashes: list[int]
    most_points: int


class GroupWindows:
    """Window aggregates by group, with skewed groups split across multiple tasks.

    Args:
        rows: The DataFrame to check for skew. It is scanned eagerly, so pass it before adding
            expensive columns. Results are correct for any DataFrame with these columns, and tasks
            are balanced for any with the same skewed groups.
        keys: The grouping columns, at least one. Nulls are grouped together.
        order_by: The ascending sort columns within a group. Rows that tie on all of them stay in
            one slice, so the last column should be unique.
        min_slice_rows: Groups with fewer rows are never split. Defaults to the session setting.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_slice_rows: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._hash = xxhash64(*keys)
        self._position = struct(*order_by)
        self._cuts = self._find_cuts(rows, min_slice_rows)

    @property
    def is_sliced(self) -> bool:
        """Whether any group is split. If so, ``add`` reads the rows of those groups twice."""
        return self._cuts is not None

    def is_large(self) -> Column:
        """Check whether a row belongs to a group that is split into slices."""
        return self._hash.isin(self._cuts.group_hashes) if self._cuts else lit(False)

    def add(
        self,
        rows: DataFrame,
        within: Sequence[str] = (),
        keep_slices: bool = False,
        **aggs: WindowAggregate,
    ) -> DataFrame:
        """Add one column per window aggregate.

        Args:
            within: Additional partition columns that subdivide each group.
            keep_slices: Keep the helper columns so that a subsequent ``add`` over the same groups
                reuses the partitioning and avoids a shuffle.
        """
        keys = [*self._keys, *within]
        if not self.is_sliced:
            return self._windowed(rows, keys, aggs)

        if "_slice" not in rows.columns:
            rows = self._with_slice(rows).withColumn("_group", struct(*keys))
        merged_columns = {
            name: agg.complete(col(name), col(f"_across_{name}"))
            for name, agg in aggs.items()
        }
        result = (
            self._windowed(rows, _SLICE_KEY, aggs)
            .join(self._across_slices(rows, aggs), _SLICE_KEY, "left")
            .withColumns(merged_columns)
            .drop(*(f"_across_{name}" for name in aggs))
        )
        return result if keep_slices else result.drop(*_SLICE_KEY)

    def _windowed(
        self, rows: DataFrame, keys: list[str], aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        return rows.withColumns(
            {name: agg.over(agg.value, keys, self._order) for name, agg in aggs.items()}
        )

    def _across_slices(
        self, sliced: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each aggregate across the slices of each skewed group, with one row per slice."""
        aggs_by_alias = {f"_across_{name}": agg for name, agg in aggs.items()}
        partial_aggs = [
            agg.reduction.of_slice(agg.value, self._position).alias(name)
            for name, agg in aggs_by_alias.items()
        ]
        cross_slice_columns = {
            name: agg.over(col(name), ["_hash", "_group"], ["_slice"])
            for name, agg in aggs_by_alias.items()
        }
        return (
            sliced.filter(col("_hash").isin(self._cuts.group_hashes))
            .groupBy(*_SLICE_KEY)
            .agg(*partial_aggs)
            .withColumns(cross_slice_columns)
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, using binary search."""
        rows = rows.withColumns({"_hash": self._hash, "_slice": lit(0)})
        rows = rows.join(broadcast(self._cuts.table), "_hash", "left")
        for bit in reversed(range(self._cuts.most_points.bit_length())):
            candidate = col("_slice") + 2**bit
            boundary_reached = get("_points", candidate - 1) <= self._position
            rows = rows.withColumn(
                "_slice", when(boundary_reached, candidate).otherwise(col("_slice"))
            )
        return rows.drop("_points")

    def _find_cuts(
        self, rows: DataFrame, min_slice_rows: int | None
    ) -> _SliceBoundaries | None:
        """Find groups too large for one shuffle partition and compute their slice boundaries.

        The sample has a fixed number of rows per slice, so its size does not grow with the table.
        """
        spark = rows.sparkSession
        if min_slice_rows is None:
            min_slice_rows = int(
                spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))
            )
        row_count = rows.count()
        rows_per_partition = row_count // min(
            get_shuffle_partitions(spark), _MAX_PARTITIONS
        )
        rows_per_slice = max(
            min_slice_rows, rows_per_partition // _SLICES_PER_PARTITION
        )
        skew_threshold = max(min_slice_rows, rows_per_partition)
        if row_count <= skew_threshold:
            return None

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sorted_samples = sort_array(collect_list(self._position))
        boundaries = (
            rows.sample(stride / rows_per_slice, seed=0)
            .groupBy(self._hash.alias("_hash"))
            .agg(
                F.filter(
                    sorted_samples, lambda _, i: (i > 0) & (i % stride == 0)
                ).alias("_points")
            )
            .filter(size("_points") >= skew_threshold // rows_per_slice)
        )
        boundaries_arrow = boundaries.toArrow()
        if not boundaries_arrow.num_rows:
            return None
        max_boundaries = max(map(len, boundaries_arrow["_points"]))
        logger.info(
            "cutting %d group(s) of %s; the largest has about %d of %d rows",
            boundaries_arrow.num_rows,
            self._keys,
            max_boundaries * rows_per_slice,
            row_count,
        )
        table = spark.createDataFrame(boundaries_arrow, boundaries.schema)
        return _SliceBoundaries(
            table, boundaries_arrow["_hash"].to_pylist(), max_boundaries
        )
