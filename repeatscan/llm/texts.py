"""Helpers for applying NumPy kernels to a text column in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from repeatscan.llm import ragged

Kernel = Callable[[pa.Array], pa.Array]

# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 64


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def map_texts(
    text_col: Column | str,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    max_chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply a kernel to a text column as an Arrow UDF.

    Args:
        kernel_factory: Called once per task. Returns a function that maps an Arrow array of
            non-null texts to an array of ``result_type``.
        max_chunk_bytes: Maximum bytes per kernel call, unless a single text is larger. This, rather
            than Spark's batch size, bounds the memory used by the kernel's temporary arrays.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in ragged.iter_batch_slices(
                byte_lengths(batch) + _ROW_BYTES, max_chunk_bytes
            ):
                yield kernel(batch[chunk])

    return arrow_udf(apply_kernel, result_type)(sanitize_text(text_col))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine a kernel's output columns into a single struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing those of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
