"""Size-limited sampling of labelled rows, for models that are fitted in a single process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

_HASH_BUCKETS = 1 << 40


def sample_by_hash(df: DataFrame, key_col: str, size: int, row_count: int) -> DataFrame:
    """Sample up to ``size`` rows by hash of ``key_col``, prefiltering to keep the shuffle small."""
    rate = lit(1.2 * size / max(row_count, 1))
    return (
        df.filter(_is_sampled(key_col, rate))
        .orderBy(F.hash(key_col), *df.columns)
        .limit(size)
    )


def sample_stratified(
    df: DataFrame, label_col: str, value_col: str, size: int
) -> DataFrame:
    """Sample about ``size`` labelled rows, split evenly across labels, without shuffling them.

    Rows are selected by a hash of ``value_col``, so the sample is deterministic and duplicates are
    kept or dropped together.

    Raises:
        ValueError: If there are more distinct labels than ``size``.
    """
    df = df.filter(col(label_col).isNotNull())
    counts = dict(df.groupBy(label_col).count().limit(size + 1).collect())
    if len(counts) > size:
        raise ValueError(f"{label_col} has more than {size} different values")
    rates = lit([size / len(counts) / count for count in counts.values()]).cast(
        "array<double>"
    )
    rate = map_from_arrays(lit(list(counts)).cast("array<string>"), rates)[
        col(label_col)
    ]
    return df.filter(_is_sampled(value_col, rate))


def _is_sampled(column: str, rate: Column) -> Column:
    return pmod(xxhash64(column), lit(_HASH_BUCKETS)) < rate * _HASH_BUCKETS
