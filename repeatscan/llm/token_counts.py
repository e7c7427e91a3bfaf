"""Exact token counts for byte-level BPE, using vectorized merges.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges
the lowest-ranked pair of every pre-token in a few array operations. A pre-token is removed from
the array once it has no mergeable pair, and its remaining symbols are its tokens.

A long run of letters would take thousands of iterations, so it is merged in overlapping windows. A
token sequence is the encoding of its text if and only if the same holds for every adjacent pair
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Windows can therefore be joined
at any shared token. If two adjacent windows share none, the pre-token is merged without windows.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from repeatscan.llm import ragged
from repeatscan.llm.texts import (
    as_bytes,
    byte_lengths,
    map_texts,
    to_struct_array,
    with_struct_fields,
)

# Suffixes that form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One example per pre-tokenizer character class: other, letter, number, whitespace.
_CLASS_EXAMPLES = "!a1\n"
_WHITE_SPACE = _CLASS_EXAMPLES.index("\n")

_NO_MERGE = np.iinfo(np.int32).max

# Window stride and overlap for long pre-tokens, in bytes.
_STRIDE = 128
_OVERLAP = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching ``tokenizers`` with ``add_special_tokens=False``.

    A special token that appears in a text counts as one token. Null and empty texts count as 0.
    Texts are not truncated, and no shuffle is required.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer JSON file. Only the submitting process
            reads it.

    Raises:
        ValueError: If the file describes an unsupported tokenizer.
    """
    counter = TokenCounter(tokenizer_path)
    counts = map_texts(
        text_column, lambda: counter.count, "n_bytes long, n_tokens long", 2 << 20
    )
    return with_struct_fields(docs, counts)


class TokenCounter:
    """Counts tokens using a tokenizer's merge rules and character classes, stored as arrays."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._id_limit = max(vocab.values()) + 1
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] * self._id_limit + vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._token_bytes = np.zeros(self._id_limit, np.int32)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._classes = _character_classes(tokenizer)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = "|".join(map(re.escape, reversed(added_tokens)))

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return the byte and token counts of each text."""
        if self._special:
            parts = pc.split_pattern_regex(texts, self._special)
            part_counts = parts.value_lengths().to_numpy()
            n_tokens = self._count_ordinary(parts.flatten())
            n_tokens = (
                ragged.row_sums(n_tokens, ragged.lengths_to_offsets(part_counts))
                + part_counts
                - 1
            )
        else:
            n_tokens = self._count_ordinary(texts)
        return to_struct_array(n_bytes=byte_lengths(texts), n_tokens=n_tokens)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data = b"".join(as_bytes(texts))
        text_offsets = ragged.lengths_to_offsets(byte_lengths(texts))
        boundaries = self._pre_token_offsets(data, text_offsets)
        encoded = ragged.to_binary(
            np.frombuffer(data, np.uint8), boundaries
        ).dictionary_encode()
        symbols = self._byte_ids[
            np.frombuffer(b"".join(as_bytes(encoded.dictionary)), np.uint8)
        ]
        token_counts = self._count_survivors(symbols, byte_lengths(encoded.dictionary))
        first_pre_tokens = np.searchsorted(boundaries, text_offsets)
        return ragged.row_sums(
            token_counts[encoded.indices.to_numpy()], first_pre_tokens
        )

    def _pre_token_offsets(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-tokens.

        A pre-token is a contraction, or a run of one character class with an optional leading space.
        """
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        )
        is_text_start = np.zeros(len(byte_offsets), bool)
        is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

        classes = self._classes.take(code_points, mode="clip")
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        is_whitespace = classes == _WHITE_SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return byte_offsets[is_boundary]

    def _count_survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token."""
        counts = np.zeros_like(lengths)
        is_long = lengths > _STRIDE + _OVERLAP
        counts[is_long] = self._count_by_windows(
            symbols[np.repeat(is_long, lengths)], lengths[is_long]
        )
        pending = counts == 0
        _, counts[pending] = self._merge(
            symbols[np.repeat(pending, lengths)], lengths[pending]
        )
        return counts

    def _count_by_windows(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each long pre-token, or 0 if its windows cannot be joined."""
        offsets = ragged.lengths_to_offsets(lengths)
        window_counts = -((_OVERLAP - lengths) // _STRIDE)
        pre_token_ids = ragged.lengths_to_row_ids(window_counts)
        window_numbers = ragged.ranges(0, window_counts)
        starts = offsets[pre_token_ids] + _STRIDE * window_numbers
        sizes = np.minimum(offsets[pre_token_ids + 1] - starts, _STRIDE + _OVERLAP)
        symbol_idx = ragged.ranges(starts, sizes)
        tokens, token_counts = self._merge(symbols[symbol_idx], sizes)
        window_ids = ragged.lengths_to_row_ids(token_counts)
        token_offsets = symbol_idx[
            ragged.lengths_to_offsets(self._token_bytes[tokens])[:-1]
        ]

        # Join adjacent windows at the last token that both have at the same offset.
        is_shared = pd.Index(token_offsets * self._id_limit + tokens).duplicated()
        boundaries = np.append(np.where(window_numbers == 0, starts, -1), offsets[-1])
        np.maximum.at(boundaries, window_ids[is_shared], token_offsets[is_shared])
        in_range = (boundaries[window_ids] <= token_offsets) & (
            token_offsets < boundaries[window_ids + 1]
        )
        counts = np.bincount(
            pre_token_ids[window_ids[in_range]], minlength=len(lengths)
        )
        counts[pre_token_ids[boundaries[:-1] < 0]] = 0
        return counts

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no BPE rule applies, and return the tokens and their count per sequence."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        tokens = np.empty_like(symbols)
        output_starts = ragged.lengths_to_offsets(lengths)[:-1]
        # ranks[i] is the merge rank of symbols i and i + 1.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep = np.repeat(can_merge, lengths)
            tokens[
                ragged.ranges(output_starts[active[~can_merge]], lengths[~can_merge])
            ] = symbols[~keep]
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = -1
            keep[merge_idx + 1] = False
            symbols, ranks = symbols[keep], ranks[keep]
            lengths = (lengths - np.diff(np.searchsorted(merge_idx, offsets)))[
                can_merge
            ]
            active = active[can_merge]
            token_counts[active] = lengths

            # Only pairs that contain a newly merged symbol need their rank recomputed.
            changed = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return tokens[ragged.ranges(output_starts, token_counts)], token_counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._id_limit + right)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs overlap (e.g. in a run of one symbol)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_symbols() -> list[str]:
    """Map bytes to characters: visible ones to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]


def _character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the class of every code point in the four Unicode planes that contain letters.

    Unicode versions differ between libraries, so the classes are derived by probing the tokenizer.
    """
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    classes = np.zeros(0x40000, np.uint8)
    code_points = np.setdiff1d(
        np.arange(len(classes)), [ord(" "), *range(0xD800, 0xE000)]
    )
    for chunk in np.array_split(code_points, 16):
        for _, (start, end) in split("".join(map(chr, chunk.tolist()))):
            matches = [
                len(split(example + chr(chunk[start]))) == 1
                for example in _CLASS_EXAMPLES
            ]
            classes[chunk[start:end]] = matches.index(True)
    classes[ord(" ")] = _WHITE_SPACE
    return classes


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
        *map(model.get, ["dropout", "ignore_merges"]),
        *map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer or affixes can be counted"
        )
