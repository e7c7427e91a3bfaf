"""A text quality classifier trained with positive-unlabelled (PU) learning.

Web text is a mixture of positives, which resemble the trusted texts, and negatives. The positive
fraction is the class prior. The loss on negatives can therefore be estimated as the loss on all
unlabelled text minus the prior times the loss on trusted text. Keeping that estimate non-negative
prevents overfitting (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator",
2017).

Training uses all unlabelled documents. They are hash-partitioned into shards of bounded size, one
task fits each shard against the trusted sample, and Spark averages the linear models (Zhang, Duchi
and Wainwright, "Communication-efficient algorithms for statistical optimization", 2013).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    greatest,
    least,
    lit,
    pmod,
    zip_with,
)

from repeatscan.llm import ragged
from repeatscan.llm.descent import optimize_adam
from repeatscan.llm.sampling import sample_by_hash
from repeatscan.llm.text_signals import SIGNALS, text_signals
from repeatscan.storage.scratch import materialize, scratch_scope

# Each signal is a ratio. Piecewise linear encoding over these bins lets the model, for example,
# ignore a few exclamation marks but still reject a text with many.
_BIN_EDGES = np.array([0, 0.03, 0.08, 0.16, 0.3, 0.5, 1], np.float32)
_NUM_FEATURES = len(SIGNALS) * (len(_BIN_EDGES) - 1) + 1

_TRAINING_STEPS = 250
_WEIGHT_PENALTY = 0.02
_SPREAD_PENALTY = 1.0
# The top-scoring fraction of trusted texts used to estimate the class prior.
_TYPICAL_SHARE = 0.9

_LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_signals``, with the class prior it was trained with."""

    weights: np.ndarray
    prior: float

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add the probability, from 0 to 1, that each full text is in the trusted class.

        Null texts are scored as empty strings, and identical texts get the same score. No shuffle
        is required.
        """
        return docs.withColumn(output, self.probability(text_signals(text)))

    def probability(self, signals: Column | str) -> Column:
        """Return the score for a column of precomputed signals."""

        def score_signal(signal: Column, weights: Column) -> Column:
            bins = enumerate(pairwise(_BIN_EDGES.tolist()))
            return sum(
                weights[i]
                * least(greatest((signal - low) / (high - low), zero), zero + 1)
                for i, (low, high) in bins
            )

        zero = lit(0.0)
        signal_weights = lit(self.weights[:-1].reshape(len(SIGNALS), -1).tolist())
        logit = aggregate(
            zip_with(signals, signal_weights, score_signal), zero, lambda a, b: a + b
        )
        return 1 / (1 + exp(-logit - float(self.weights[-1])))


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, text: str = "text", **options
) -> QualityModel:
    """Fit a model on trusted and unlabelled texts. See ``fit_on_signals`` for the options."""

    def materialize_signals(docs: DataFrame) -> DataFrame:
        return materialize(docs.select(text_signals(text).alias("signals")))

    with scratch_scope(trusted.sparkSession):
        return fit_on_signals(
            materialize_signals(trusted), materialize_signals(unlabelled), **options
        )


def fit_on_signals(
    trusted: DataFrame,
    unlabelled: DataFrame,
    *,
    max_trusted: int = 10_000,
    shard_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on two materialized DataFrames that have a ``signals`` column.

    Rows are deduplicated so that heavily duplicated unlabelled text is not learned as low quality.
    If either input is empty, there are no classes to separate and every text scores 0.5.

    Args:
        max_trusted: Maximum size of the trusted sample sent to every task.
        shard_rows: Approximate number of unlabelled rows per task. All rows are used.
        prior: Fraction of good text in the unlabelled data. Estimated if not provided.
    """
    trusted, unlabelled = (
        df.select("signals").distinct() for df in (trusted, unlabelled)
    )
    sample = sample_by_hash(trusted, "signals", max_trusted, trusted.count())
    positives = sample.toArrow()["signals"].combine_chunks()
    num_unlabelled = unlabelled.count()
    if not num_unlabelled or not len(positives):
        return QualityModel(np.zeros(_NUM_FEATURES), 0.5)

    shard_id = pmod(F.hash("signals"), lit(ceil(num_unlabelled / shard_rows)))
    shards = unlabelled.withColumn("shard", shard_id)
    if prior is None:
        discriminator = QualityModel(
            _fit_shards(shards, positives, _logistic_loss_gradients), 0.5
        )
        prior = _estimate_prior(discriminator, positives, unlabelled, num_unlabelled)
    return QualityModel(
        _fit_shards(shards, positives, partial(risk_slopes, prior)), prior
    )


def risk_slopes(
    prior: float, trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative PU logistic risk with respect to the logits."""
    unlabelled_grad = _sigmoid(unlabelled) / len(unlabelled)
    if _softplus(unlabelled).mean() - prior * _softplus(trusted).mean() < 0:
        # The true risk on negatives cannot be below zero, so the model has overfitted.
        # Switch to gradient ascent on that term.
        return prior * _sigmoid(trusted) / len(trusted), -unlabelled_grad
    return np.full_like(trusted, -prior / len(trusted)), unlabelled_grad


def _logistic_loss_gradients(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-logit loss gradients for a standard trusted vs. unlabelled classifier."""
    return -_sigmoid(-trusted) / len(trusted), _sigmoid(unlabelled) / len(unlabelled)


def _estimate_prior(
    discriminator: QualityModel,
    positives: pa.Array,
    unlabelled: DataFrame,
    num_unlabelled: int,
) -> float:
    """Estimate the class prior as the ratio of unlabelled to trusted density in the top score bin.

    This is the top-bin estimate of Garg et al., "Mixture proportion estimation and PU learning",
    2021, which assumes that the bin contains only good text. Up to two standard errors are
    subtracted: overestimating the prior makes the model accept low-quality text, while slightly
    underestimating it only rescales the scores.
    """
    scores = _sigmoid(_build_features(positives) @ discriminator.weights)
    # Allow for rounding error so that ties at the threshold are counted in both datasets.
    threshold = float(np.quantile(scores, 1 - _TYPICAL_SHARE, method="lower")) - 1e-6
    trusted_rate = float(np.mean(scores >= threshold))
    unlabelled_rate = (
        unlabelled.filter(discriminator.probability("signals") >= threshold).count()
        / num_unlabelled
    )
    std_error = sqrt(
        trusted_rate * (1 - trusted_rate) / len(scores)
        + unlabelled_rate * (1 - unlabelled_rate) / num_unlabelled
    )
    return min(
        max(unlabelled_rate - 2 * std_error, 0.85 * unlabelled_rate) / trusted_rate, 1.0
    )


def _fit_shards(
    shards: DataFrame, positives: pa.Array, gradient_fn: _LossGradientFn
) -> np.ndarray:
    def fit(shard: pa.Table) -> pa.Table:
        unlabelled = _build_features(shard["signals"])
        # Sort the rows so that floating-point rounding is deterministic across task retries.
        weights = _fit_single_shard(
            _build_features(positives),
            unlabelled[np.lexsort(unlabelled.T)],
            gradient_fn,
        )
        row_counts = np.full(_NUM_FEATURES, len(unlabelled))
        return pa.table(
            {"feature": np.arange(_NUM_FEATURES), "weight": weights, "rows": row_counts}
        )

    shard_weights = shards.groupBy("shard").applyInArrow(
        fit, "feature long, weight double, rows long"
    )
    weighted_mean = F.sum(col("weight") * col("rows")) / F.sum("rows")
    averaged = shard_weights.groupBy("feature").agg(F.round(weighted_mean, 9)).collect()
    return np.array([weight for _, weight in sorted(averaged)])


def _fit_single_shard(
    trusted: np.ndarray, unlabelled: np.ndarray, gradient_fn: _LossGradientFn
) -> np.ndarray:
    """Fit one shard. Features are centred on the trusted mean; the last one is the intercept."""
    trusted_mean = np.append(trusted[:, :-1].mean(axis=0), np.float32(0))
    trusted, unlabelled = trusted - trusted_mean, unlabelled - trusted_mean
    weights = np.zeros(_NUM_FEATURES, np.float32)
    # L2 regularization, plus a penalty on the variance of the trusted texts' logits.
    l2_penalty = np.diag(np.append(np.full(_NUM_FEATURES - 1, _WEIGHT_PENALTY), 0))
    penalty = (
        l2_penalty + _SPREAD_PENALTY * trusted.T @ trusted / len(trusted)
    ) / sqrt(len(trusted))

    def compute_gradients(_step: int) -> list[np.ndarray]:
        trusted_grad, unlabelled_grad = gradient_fn(
            trusted @ weights, unlabelled @ weights
        )
        return [
            trusted_grad @ trusted + unlabelled_grad @ unlabelled + penalty @ weights
        ]

    optimize_adam([weights], compute_gradients, _TRAINING_STEPS, rate=0.1)
    weights[-1] -= trusted_mean @ weights
    return weights.astype(np.float64)


def _build_features(signals: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = ragged.from_lists(signals)[0].reshape(-1, len(SIGNALS), 1)
    bin_features = np.clip(
        (values - _BIN_EDGES[:-1]) / np.diff(_BIN_EDGES), 0, 1
    ).reshape(-1, _NUM_FEATURES - 1)
    return np.column_stack([bin_features, np.ones(len(values), np.float32)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
