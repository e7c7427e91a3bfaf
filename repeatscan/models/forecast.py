"""Forecast daily follow-up counts per product.

Follow-ups have weekly seasonality, with rare spikes caused by faulty interfaces. The daily total is
therefore forecast as the median of the same weekday over recent weeks, which is robust to spikes
and holidays. It is then allocated to products by their mean daily share, which gives a spike day
the same weight as any other. Low-volume products thus inherit the overall weekly seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from repeatscan.functions.utc import utc_date, utc_day_start
from repeatscan.operators.follow_ups import Timeline
from repeatscan.settings import RepeatRule
from repeatscan.storage.scratch import materialize


def forecast_follow_ups(
    requests: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    training_weeks: int = 6,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, training only on earlier requests.

    Returns:
        One row per ``forecast_date`` and product seen before ``start_date``, with the ``forecast``
        and, for comparison, the ``actual_count`` of follow-ups present in ``requests``.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    daily_counts = materialize(
        Timeline(requests.filter(col("created_at") < utc_day_start(end_date, 1)), rule)
        .with_predecessor()
        .dropna(subset="product_id")
        .groupBy("product_id", utc_date("created_at").alias("day"))
        .agg(count_if("is_follow_up").alias("follow_ups"))
    )
    history = daily_counts.filter(col("day") < start_date)
    training_start = start_date - timedelta(weeks=training_weeks)
    shares = history.withColumn(
        "share",
        try_divide("follow_ups", F.sum("follow_ups").over(Window.partitionBy("day"))),
    )
    recent_share_sum = F.sum(when(col("day") >= training_start, col("share")))
    forecast = col("typical_total") * try_divide(
        "recent", shares.agg(recent_share_sum).scalar()
    )
    return (
        shares.groupBy("product_id")
        .agg(recent_share_sum.alias("recent"))
        .withColumn("day", _explode_date_range(lit(start_date), end_date))
        .withColumn("weekday", weekday("day"))
        .join(
            _median_totals_by_weekday(history, training_start, start_date),
            "weekday",
            "left",
        )
        .join(daily_counts, ["product_id", "day"], "left")
        .select(
            "product_id",
            col("day").alias("forecast_date"),
            zeroifnull("follow_ups").alias("actual_count"),
            F.round(zeroifnull(forecast), 6).alias("forecast"),
        )
    )


def _explode_date_range(start_date: Column, end_date: date) -> Column:
    return explode(sequence(start_date, lit(end_date)))


def _median_totals_by_weekday(
    history: DataFrame, training_start: date, forecast_start: date
) -> DataFrame:
    """Return the median total per weekday, zero-filling missing days after the history starts."""
    totals = history.groupBy("day").agg(F.sum("follow_ups").alias("total"))
    return (
        history.agg(greatest(F.min("day"), lit(training_start)).alias("start"))
        .select(
            _explode_date_range(col("start"), forecast_start - timedelta(days=1)).alias(
                "day"
            )
        )
        .join(totals, "day", "left")
        .groupBy(weekday("day").alias("weekday"))
        .agg(median(zeroifnull("total")).alias("typical_total"))
    )
