"""Language identification with a small byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled over each window, and
classified by a softmax layer (Kim, "Convolutional neural networks for sentence classification",
2014). Texts are split into fixed-length windows, so a whole batch shares the same matrix
multiplications. A text's prediction is the average over its windows, weighted by byte count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from repeatscan.llm import ragged
from repeatscan.llm.descent import optimize_adam
from repeatscan.llm.sampling import sample_stratified
from repeatscan.llm.texts import (
    as_bytes,
    map_texts,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_SIZE = 96
_FILTER_WIDTHS = (2, 3, 4)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
# Pads windows past the end of their text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF

_EXCERPT_LENGTH = 512
_BATCH_WINDOWS = 64


class ByteNetwork:
    """The network's weights, with its forward and backward passes.

    Narrow filters are zero-padded to the maximum width, so one matrix product applies all widths.
    """

    def __init__(self, n_classes: int, rng: np.random.Generator) -> None:
        widths = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        self._taps = (np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM) // _EMBEDDING_DIM)[
            :, None
        ] < widths
        self.embedding = rng.standard_normal((256, _EMBEDDING_DIM), np.float32) * 0.3
        self.filters = (
            rng.standard_normal(self._taps.shape, np.float32) * self._taps * 0.3
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = rng.standard_normal((len(widths), n_classes), np.float32) * 0.1
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batch_starts = range(0, len(windows), _BATCH_WINDOWS)
        maxima = [
            self._convolve(windows[i : i + _BATCH_WINDOWS]).max(axis=0)
            for i in batch_starts
        ]
        return self._classify(np.concatenate(maxima))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean cross-entropy gradients. Only each filter's argmax contributes."""
        feature_maps = self._convolve(windows)
        pooled, grad_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)

        patch_positions = feature_maps.argmax(axis=0)[..., None] + np.arange(
            _MAX_FILTER_WIDTH
        )
        patch_bytes = windows[rows[:, None, None], patch_positions]
        patches = self.embedding[patch_bytes].reshape(*pooled.shape, -1)
        grad_filters = np.einsum("wft,wf->tf", patches, grad_pooled) * self._taps
        grad_patches = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = np.stack(
            [np.bincount(patch_bytes.ravel(), grad, 256) for grad in grad_patches.T], 1
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            pooled.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed by position, window and filter."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_DIM
        ]
        feature_maps = (
            patches.swapaxes(0, 1).reshape(-1, len(self.filters)) @ self.filters
        )
        return feature_maps.reshape(_WINDOW_SIZE, len(windows), -1)

    def _classify(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: Sequence[str]
    network: ByteNetwork

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, that language's mean probability over the whole text.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the
        training set was empty. Ties are broken by language name. No shuffle is required.
        """
        prediction = map_texts(
            text, lambda: self._predict, "lang_pred string, score double"
        )
        return with_struct_fields(docs, prediction)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        scores = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            windows, sizes, offsets = _windows(texts)
            weighted_probs = self.network.probabilities(windows) * sizes[:, None]
            sums = np.add.reduceat(weighted_probs, offsets[:-1])
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            scores[has_letter, 1:] = (sums / sums.sum(axis=1, keepdims=True))[
                has_letter
            ]
        names = pa.array([UNDETERMINED, *self.languages], pa.string())
        return to_struct_array(
            lang_pred=names.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    max_examples: int = 16_000,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train on the labelled rows whose text contains a letter. Training is deterministic.

    Args:
        max_examples: The maximum size of the training sample, split evenly across languages.
            An example is up to 512 characters from a hash-derived offset in one text. Duplicate
            texts count as one example.
        steps: The number of gradient steps, each on a batch of 64 windows.

    Raises:
        ValueError: If there are more languages than ``max_examples``.
    """
    examples = _sample_training_data(labelled, text, lang, max_examples)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), rng)
    if len(languages) > 1:
        windows, _, offsets = _windows(examples["excerpt"].combine_chunks())
        labels = np.repeat(labels, np.diff(offsets))
        # Oversample rare languages without fully balancing the classes.
        sample_weights = np.bincount(labels)[labels] ** -0.5
        batches = rng.choice(
            len(labels),
            (steps, _BATCH_WINDOWS),
            p=sample_weights / sample_weights.sum(),
        )

        def compute_gradients(step: int) -> list[np.ndarray]:
            # Randomly truncate some windows so the model also learns to classify short texts.
            lengths = rng.integers(8, 2 * _WINDOW_SIZE, (_BATCH_WINDOWS, 1))
            truncated = np.where(
                np.arange(windows.shape[1]) < lengths, windows[batches[step]], _PADDING
            )
            return network.gradients(truncated, labels[batches[step]])

        optimize_adam(network.weights, compute_gradients, steps, rate=0.02)
    return LanguageModel(languages.tolist(), network)


def _sample_training_data(
    labelled: DataFrame, text: str, lang: str, max_examples: int
) -> pa.Table:
    docs = labelled.select(
        sanitize_text(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    n_offsets = greatest(length("text") - _EXCERPT_LENGTH, lit(0)) + 1
    excerpt = substring("text", pmod(F.hash("text"), n_offsets) + 1, _EXCERPT_LENGTH)
    return (
        sample_stratified(docs, "lang", "text", max_examples)
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .filter(col("excerpt").rlike(_LETTER))
        .orderBy(xxhash64("excerpt"), "lang")
        .limit(max_examples)
        .toArrow()
    )


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lowercased texts into windows, which overlap so that no filter misses a position.

    Returns:
        The windows, their byte counts excluding overlap and padding, and each text's window offset.
    """
    padded_texts = [b" " + data + b" " for data in as_bytes(pc.utf8_lower(texts))]
    lengths = np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    window_counts = -(-lengths // _WINDOW_SIZE)
    span = _WINDOW_SIZE + _MAX_FILTER_WIDTH - 1
    buffer = np.frombuffer(
        bytes([_PADDING] * span).join([*padded_texts, b""]), np.uint8
    )
    local_starts = ragged.ranges(0, window_counts) * _WINDOW_SIZE
    starts = (
        np.repeat(ragged.lengths_to_offsets(lengths + span)[:-1], window_counts)
        + local_starts
    )
    sizes = np.minimum(np.repeat(lengths, window_counts) - local_starts, _WINDOW_SIZE)
    return (
        sliding_window_view(buffer, span)[starts],
        sizes,
        ragged.lengths_to_offsets(window_counts),
    )
