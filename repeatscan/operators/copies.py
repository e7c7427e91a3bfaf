"""Expand rows with a count back into that many duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

from repeatscan.session import get_shuffle_partitions

_COPIES_PER_BLOCK = 10_000


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times.

    Copies are generated in blocks, so large counts are spread across tasks. ``block`` replaces
    ``copies`` in the output, so a later sort can keep the blocks separate too. ``df`` is read twice.
    """
    copies = col("copies")
    block_offsets = explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_BLOCK)))
    single_block_rows = df.filter(copies <= _COPIES_PER_BLOCK).withColumn(
        "block", lit(0)
    )
    multi_block_rows = df.filter(copies > _COPIES_PER_BLOCK).withColumn(
        "block", block_offsets
    )
    block_size = least(copies - col("block"), lit(_COPIES_PER_BLOCK)).cast("int")
    return (
        single_block_rows.union(
            multi_block_rows.repartition(
                get_shuffle_partitions(df.sparkSession), "block"
            )
        )
        .withColumn("copies", explode(array_repeat(lit(1), block_size)))
        .drop("copies")
    )
