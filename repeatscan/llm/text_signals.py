"""Document-level writing style signals that are independent of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from repeatscan.llm import ragged
from repeatscan.llm.texts import as_bytes, byte_lengths, map_texts
from repeatscan.llm.words import WHITESPACE_TRANSLATION, WordBatch, hash_shingles

# Byte classes, each measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_SIGNALS = (
    "short_words",
    "long_words",
    "words_without_letter",
    "words_ending_in_symbol",
    "doubled_words",
    "repeated_phrases",
)
SIGNALS = (*_BYTE_CLASSES, *_WORD_SIGNALS, "brevity", "no_words")

# Added to the denominators to damp ratios on short texts, e.g. one capital in three letters.
_SMOOTHING_BYTES = 24
_SMOOTHING_WORDS = 3
_PHRASE_WORDS = 4


def text_signals(text_col: Column | str) -> Column:
    """Return an array with a ratio in [0, 1] for each of ``SIGNALS``. Null is treated as empty."""
    return map_texts(text_col, lambda: _compute_signals, "array<float>")


def _compute_signals(batch: pa.Array) -> pa.ListArray:
    texts = as_bytes(batch)
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    class_masks = np.stack(
        [_build_byte_mask(characters) for characters in _BYTE_CLASSES.values()], axis=1
    )
    byte_ratios = (
        histograms @ class_masks / (byte_lengths(batch)[:, None] + _SMOOTHING_BYTES)
    )

    words = WordBatch(texts, WHITESPACE_TRANSLATION)
    signal_counts = _count_word_signals(words)
    denominator = words.counts + _SMOOTHING_WORDS
    word_ratios = [signal_counts[name] / denominator for name in _WORD_SIGNALS]
    signals = np.column_stack(
        [byte_ratios, *word_ratios, _SMOOTHING_WORDS / denominator, words.counts == 0]
    )
    offsets = np.arange(len(texts) + 1) * len(SIGNALS)
    return ragged.to_lists(signals.astype(np.float32).ravel(), offsets)


def _count_word_signals(words: WordBatch) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return ragged.row_sums(mask, words.offsets)

    data = np.frombuffer(words.buffer, np.uint8)
    first = data[words.starts]
    last = data[words.ends - 1]
    lengths = words.ends - words.starts
    is_non_letter = _build_byte_mask(string.punctuation + string.digits)
    is_symbol = _build_byte_mask(
        _BYTE_CLASSES["symbols"] + _BYTE_CLASSES["exclamations"]
    )

    hashes = words.hashes()
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[words.offsets] = False
    shingles, shingle_offsets = hash_shingles(hashes, words.counts, _PHRASE_WORDS)
    is_duplicate_shingle = ~ragged.sort_rows(shingles, shingle_offsets)
    return {
        "short_words": count_per_text(lengths <= 3),
        "long_words": count_per_text(lengths > 20),
        "words_without_letter": count_per_text(
            is_non_letter[first] & is_non_letter[last]
        ),
        "words_ending_in_symbol": count_per_text(is_symbol[last]),
        "doubled_words": count_per_text(repeats_previous),
        "repeated_phrases": ragged.row_sums(is_duplicate_shingle, shingle_offsets),
    }


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))
