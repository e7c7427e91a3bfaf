"""Precision and recall of repeat detection per person-matching rule, based on audited charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from repeatscan.functions.utc import days_between
from repeatscan.operators.near_names import with_name_clusters
from repeatscan.operators.windows import GroupWindows, nearest_earlier
from repeatscan.settings import NAME_KEY_COLUMNS, PERSON_KEY_COLUMNS
from repeatscan.storage.scratch import materialize

_PERSON_RULES = {
    "name": NAME_KEY_COLUMNS,
    "name_dob": PERSON_KEY_COLUMNS,
    "near_name": ("cluster_id",),
}


def evaluate_person_rules(
    requests: DataFrame, chart_audit: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return one row per ``person_rule`` with its accuracy metrics on the audited requests.

    A rule flags a named request if it is a follow-up, under that rule, of any request, audited or
    not. The ground truth applies the same logic to audited requests only, including unnamed ones,
    with ``chart_id`` as the person key.
    """
    base_columns = ["request_id", "product_id", "created_at"]
    named = materialize(
        with_name_clusters(requests).select(
            *base_columns, *PERSON_KEY_COLUMNS, "cluster_id"
        )
    )
    audited = requests.withColumnRenamed("id", "request_id").select(*base_columns)
    audited = materialize(audited.join(chart_audit, "request_id"))

    def find_follow_ups(
        df: DataFrame, person_keys: Sequence[str], flag_column: str
    ) -> DataFrame:
        windows = GroupWindows(
            df, [*person_keys, "product_id"], ["created_at", "request_id"]
        )
        with_previous = windows.add(df, previous_at=nearest_earlier(col("created_at")))
        within_max_gap = days_between("previous_at", "created_at") <= max_gap_days
        return with_previous.filter(within_max_gap).select(
            "request_id", lit(True).alias(flag_column)
        )

    flagged = audited.join(
        find_follow_ups(audited, ["chart_id"], "is_true"), "request_id", "left"
    )
    for rule, person_keys in _PERSON_RULES.items():
        flagged = flagged.join(
            find_follow_ups(named, person_keys, rule), "request_id", "left"
        )
    metrics_by_rule = flagged.agg(
        array(*map(_accuracy_metrics, _PERSON_RULES)).alias("rules")
    )
    return metrics_by_rule.select(inline("rules"))


def _accuracy_metrics(rule: str) -> Column:
    actual_positives = count_if("is_true")
    predicted_positives = count_if(rule)
    true_positives = count_if(col("is_true") & col(rule))
    return struct(
        lit(rule).alias("person_rule"),
        count("*").alias("audited_count"),
        actual_positives.alias("true_count"),
        predicted_positives.alias("flagged_count"),
        true_positives.alias("hit_count"),
        try_divide(true_positives, predicted_positives).alias("precision_rate"),
        try_divide(true_positives, actual_positives).alias("recall_rate"),
    )
