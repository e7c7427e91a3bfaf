"""All matches of a regular expression with their positions, from built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    zip_with,
)

_BLOCK_SIZE = 256


def find_matches(text: Column, pattern: str, context: int) -> Column:
    """An array of the leftmost, non-overlapping matches of a pattern that never matches nothing.

    Each is a struct of ``start`` and ``end`` (code points, the end excluded), ``value``, and up to
    ``context`` characters ``before`` and ``after`` it that belong to no other match.
    """

    def locate(found: Column) -> Column:
        gaps, values = found["gaps"], found["values"]

        def describe(end: Column, number: Column) -> Column:
            return struct(
                (end - length(values[number])).alias("start"),
                end.alias("end"),
                values[number].alias("value"),
                right(gaps[number], lit(context)).alias("before"),
                left(gaps[number + 1], lit(context)).alias("after"),
            )

        steps = transform(
            values, lambda value, number: length(gaps[number]) + length(value)
        )
        return transform(bind_once(steps, _running_totals), describe)

    gaps = split(text, pattern).alias("gaps")
    values = regexp_extract_all(text, lit(pattern), 0).alias("values")
    return bind_once(struct(gaps, values), locate)


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once. Inside an array function it would be computed for every element."""
    return transform(array(value), use)[0]


def _running_totals(numbers: Column) -> Column:
    """Appending to an array copies it, so the totals are built in short blocks."""

    def totals(values: Column, start: Column) -> Column:
        def extend(so_far: Column, value: Column) -> Column:
            return array_append(so_far, element_at(so_far, -1) + value)

        return aggregate(values, array(start), extend)

    def over_blocks(blocks: Column) -> Column:
        sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        starts = F.slice(totals(sums, lit(0)), 1, size(blocks))
        parts = zip_with(
            blocks, starts, lambda block, at: F.slice(totals(block, at), 2, _BLOCK_SIZE)
        )
        return flatten(parts)

    firsts = sequence(lit(1), size(numbers) + 1, lit(_BLOCK_SIZE))
    return bind_once(
        transform(firsts, lambda first: F.slice(numbers, first, _BLOCK_SIZE)),
        over_blocks,
    )
