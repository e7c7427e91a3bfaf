"""Approximate aggregates from bounded, mergeable sketches, for when exact counts are too costly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from repeatscan.functions.utc import DAY, utc_date, utc_month_start
from repeatscan.operators.follow_ups import Timeline
from repeatscan.operators.persons import filter_named_requests
from repeatscan.settings import PERSON_KEY_COLUMNS

# 2 ** 13 HyperLogLog buckets: at most 8 KB per sketch and a standard error of about 1.2%.
_SKETCH_BITS = 13
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2_000
_MERGE_TASK_COUNT = 1_024


def _distinct_sketch(columns: Sequence[str], condition: Column | None = None) -> Column:
    """Build an HLL sketch of the column combinations, hashed so nulls and empty strings count."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return hll_sketch_agg(
        row_hash if condition is None else when(condition, row_hash), _SKETCH_BITS
    )


def build_daily_barcode_summaries(requests: DataFrame) -> DataFrame:
    """Aggregate named requests into a count and a barcode sketch per facility and day.

    Each is computed for the whole day and again without requests at exactly midnight, because a
    look-back window starting on that day excludes them.
    """
    after_midnight = unix_micros("created_at") % DAY != 0
    return (
        filter_named_requests(requests)
        .dropna(subset="facility_id")
        .groupBy("facility_id", utc_date("created_at").alias("day"))
        .agg(
            count("*").alias("requests"),
            _distinct_sketch(["barcode"]).alias("barcodes"),
            count_if(after_midnight).alias("requests_after_midnight"),
            _distinct_sketch(["barcode"], after_midnight).alias(
                "barcodes_after_midnight"
            ),
        )
    )


def estimate_barcode_volumes(summaries: DataFrame, lookback_days: int) -> DataFrame:
    """Merge daily summaries into rolling look-back totals for each day that has a summary."""
    facility_window = Window.partitionBy("facility_id").orderBy(unix_date("day"))
    full_days_window = facility_window.rangeBetween(1 - lookback_days, 0)
    first_day_window = facility_window.rangeBetween(-lookback_days, -lookback_days)
    request_count = F.sum("requests").over(full_days_window) + coalesce(
        first("requests_after_midnight").over(first_day_window), lit(0)
    )
    barcode_sketch = hll_union(
        hll_union_agg("barcodes").over(full_days_window),
        coalesce(first("barcodes_after_midnight").over(first_day_window), "barcodes"),
    )
    return summaries.select(
        "facility_id",
        col("day").alias("report_date"),
        request_count.alias("request_count"),
        hll_sketch_estimate(barcode_sketch).alias("barcode_estimate"),
    )


def estimate_persons(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct persons by product and month, with all subtotals."""
    keys = ["product_id", "month_start"]
    level = get(
        lit(["product_month", "product", "month", "all"]), grouping_id().cast("int")
    )
    return (
        filter_named_requests(requests)
        .dropna(subset="product_id")
        .withColumn("month_start", utc_month_start("created_at"))
        .groupBy(*keys)
        .agg(
            count("*").alias("requests"),
            _distinct_sketch(PERSON_KEY_COLUMNS).alias("persons"),
        )
        .cube(*keys)
        .agg(
            level.alias("level"),
            F.sum("requests").alias("request_count"),
            hll_sketch_estimate(hll_union_agg("persons")).alias("person_estimate"),
        )
        .select("level", *keys, "request_count", "person_estimate")
    )


def estimate_gap_quantiles(timeline: Timeline, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of the gap between requests, in seconds, per product."""
    quantiles = percentile_approx(
        "gap_seconds",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return (
        timeline.with_predecessor()
        .dropna(subset=["product_id", "gap_seconds"])
        .groupBy("product_id")
        .agg(count("*").alias("gap_count"), quantiles.alias("quantiles"))
        .select(
            "product_id", "gap_count", percentile_entries.alias("pct", "gap_seconds")
        )
        .select("product_id", "pct", "gap_count", "gap_seconds")
    )


def find_frequent_values(values: DataFrame, min_share: float) -> DataFrame:
    """Find the heavy hitters among the non-null values of each ``kind``.

    Returns every ``value`` with at least ``min_share`` of the rows and none with under half that.
    A frequent-items sketch with k counters has an error below 3.5 / k of the rows. k is sized to
    keep the error below a quarter of ``min_share``, and the threshold is midway between the bounds.
    """
    num_counters = math.ceil(16 / min_share)
    max_items = math.ceil(2 / min_share)
    sketch = call_function("approx_top_k_accumulate", "value", lit(num_counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    top_items = call_function("approx_top_k_estimate", merged_sketch, lit(max_items))
    # Merge the per-task sketches in two stages so that no single task has to merge them all.
    return (
        values.dropna(subset="value")
        .groupBy("kind", spark_partition_id() % _MERGE_TASK_COUNT)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("rows").alias("total_count"), top_items.alias("top"))
        .select(
            "kind", inline("top").alias("key_value", "count_estimate"), "total_count"
        )
        .filter(col("count_estimate") >= 0.75 * min_share * col("total_count"))
    )


def find_hot_keys(
    requests: DataFrame, patches: DataFrame, min_share: float
) -> DataFrame:
    """Find names, facilities and patched requests with at least ``min_share`` of their rows."""

    def select_key_values(kind: str, df: DataFrame, value: Column) -> DataFrame:
        return df.select(lit(kind).alias("kind"), value.cast("string").alias("value"))

    key_values = (
        select_key_values(
            "name",
            filter_named_requests(requests),
            concat_ws("|", "first_key", "last_key"),
        )
        .union(select_key_values("facility", requests, col("facility_id")))
        .union(select_key_values("patched_request", patches, col("request_id")))
    )
    return find_frequent_values(key_values, min_share)
