"""Vectorized word tokenization of text batches, as buffer offsets and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from repeatscan.llm import ragged

_SPACE_BYTE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants: the increment and the two finalizer multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    separator_set = set(separators)
    return bytes(
        _SPACE_BYTE if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITESPACE_TRANSLATION = build_translation_table(range(0x09, 0x0E))
PUNCTUATION_TRANSLATION = build_translation_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def combine(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Hash short sequences, given one array of element hashes per sequence position."""
    acc = np.uint64(0)
    for hashes in hash_arrays:
        acc = (acc + hashes) * _GOLDEN_GAMMA
    return mix64(acc)


class WordBatch:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Attributes:
        starts, ends: The start and end byte offsets of each word in ``buffer``.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.buffer, np.uint8) != _SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = np.searchsorted(
            self.starts, ragged.lengths_to_offsets(text_lengths + 1)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` consecutive words from index ``start``, joined by single spaces."""
        return b" ".join(
            self.buffer[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash each selected word (all by default) in full, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))

        def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix64(chunks[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)])

        starts = self.starts[selection]
        ends = self.ends[selection]
        lengths = ends - starts
        hashes = hash_chunk(starts, ends) + lengths.astype(np.uint64)
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_extra_chunks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_extra_chunks)
            chunk_idx = ragged.ranges(1, n_extra_chunks)
            chunk_hashes = mix64(
                hash_chunk(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
                + chunk_idx.astype(np.uint64)
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, ragged.lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return mix64(hashes)


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle and the offsets of each text's shingles.

    ``word_hashes`` covers all texts, and ``word_counts`` gives the number of words per text. A text
    with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    padded_offsets = ragged.lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ragged.ranges(padded_offsets[:-1], word_counts)] = word_hashes
    window_hashes = combine(
        padded[shift : shift + padded_offsets[-1]] for shift in range(width)
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return window_hashes[
        ragged.ranges(padded_offsets[:-1], shingle_counts)
    ], ragged.lengths_to_offsets(shingle_counts)
