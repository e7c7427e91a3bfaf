"""Predict at intake whether a request will convert to an order and whether it will be repeated.

Both models are a logistic regression on features available at intake, plus a per-facility
intercept correction. There are too many facilities to use as coefficients, so their corrections
are kept in a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    when,
    zeroifnull,
)

from repeatscan.functions.utc import utc_day_start
from repeatscan.operators.follow_ups import Timeline
from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.orders import with_converted
from repeatscan.operators.persons import has_full_name, real_birth_date, with_name_keys
from repeatscan.settings import RepeatRule
from repeatscan.storage.scratch import materialize

_FEATURE_COLUMNS = (
    "flow",
    "product",
    "has_barcode",
    "has_dob",
    "has_facility",
    "earlier",
    "gap",
)
_NUM_HASHED_FEATURES = 2**14
# The inverse variance of the facility corrections on the log-odds scale. It shrinks the
# corrections of facilities with few requests towards zero.
_FACILITY_SHRINKAGE = 5.0


def _build_examples(requests: DataFrame, label_column: str) -> DataFrame:
    """Materialize each request's label and categorical features. Null is its own category."""
    features = (
        col("order_flow"),
        col("product_id"),
        col("barcode") != "",
        when(isnotnull("dob"), real_birth_date().isNotNull()),
        isnotnull("facility_id"),
        _log_bucket("earlier_count", base=2, highest=4),
        _log_bucket("gap_seconds", base=40, highest=4),
    )
    categorical_features = [
        coalesce(feature.cast("string"), lit("(null)")).alias(name)
        for name, feature in zip(_FEATURE_COLUMNS, features, strict=True)
    ]
    return materialize(
        requests.select(
            "request_id",
            "created_at",
            "facility_id",
            col(label_column).alias("label"),
            *categorical_features,
        )
    )


def _log_bucket(column: str, base: int, highest: int) -> Column:
    bucket = ceil(log(float(base), col(column) + 1))
    return when(bucket > highest, highest + 1).otherwise(bucket)


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(examples)


def _with_base_rate(
    examples: DataFrame, regression: LogisticRegressionModel | None
) -> DataFrame:
    if regression is None:
        return examples.withColumn("base_rate", lit(0.5))
    scored = regression.transform(_with_features(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("base_rate")
    )


@dataclass(frozen=True)
class RequestScorer:
    """A fitted model. With no training data, ``regression`` is ``None`` and every score is 0.5."""

    regression: LogisticRegressionModel | None
    facility_corrections: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> RequestScorer:
        """Fit on all examples, collapsing duplicates into weighted rows for cheap iterations."""
        target = col("label").cast("double")
        weighted_examples = materialize(
            examples.groupBy(*_FEATURE_COLUMNS, target.alias("label")).agg(
                count("*").alias("weight")
            )
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4
        )
        regression = (
            None
            if weighted_examples.isEmpty()
            else estimator.fit(_with_features(weighted_examples))
        )

        # Estimate each facility's intercept with one Newton step from zero.
        base_rate = col("base_rate")
        correction = F.sum(target - base_rate) / (
            F.sum(base_rate * (1 - base_rate)) + _FACILITY_SHRINKAGE
        )
        by_facility = _with_base_rate(examples, regression).groupBy("facility_id")
        return cls(regression, by_facility.agg(correction.alias("correction")))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``probability``. Unseen categories and facilities do not affect the score."""
        base_scores = _with_base_rate(examples, self.regression)
        positive_weight = col("base_rate") * exp(zeroifnull("correction"))
        return join_lookup(
            base_scores, self.facility_corrections, "facility_id"
        ).withColumn(
            "probability", positive_weight / (positive_weight + (1 - col("base_rate")))
        )


def _train_and_score(
    examples: DataFrame, label_column: str, start_date: date
) -> DataFrame:
    is_training = col("created_at") < utc_day_start(start_date)
    scored = RequestScorer.fit(examples.filter(is_training)).score(
        examples.filter(~is_training)
    )
    return scored.select("request_id", col("label").alias(label_column), "probability")


def score_conversion(
    requests: DataFrame, lab_orders: DataFrame, start_date: date
) -> DataFrame:
    """Train a conversion model on the requests before ``start_date`` and score the rest.

    Returns:
        ``request_id``, the true label ``converted`` (not used in scoring) and ``probability``.
    """
    unnamed_requests = with_name_keys(requests.filter(~has_full_name()))
    all_requests = (
        Timeline(requests)
        .with_predecessor()
        .unionByName(unnamed_requests, allowMissingColumns=True)
    )
    examples = _build_examples(with_converted(all_requests, lab_orders), "converted")
    return _train_and_score(examples, "converted", start_date)


def score_repeat_risk(
    requests: DataFrame,
    start_date: date,
    end_date: date,
    rule: RepeatRule = RepeatRule(),
) -> DataFrame:
    """Train a repeat model on named requests before ``start_date`` and score the date range.

    Returns:
        ``request_id``, the true label ``repeated`` (not used in scoring) and ``probability``.
    """
    labelled = Timeline(requests, rule).with_outcome()
    through_end_date = labelled.filter(col("created_at") < utc_day_start(end_date, 1))
    return _train_and_score(
        _build_examples(through_end_date, "repeated"), "repeated", start_date
    )
