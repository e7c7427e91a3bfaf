"""Detect benchmark contamination in a corpus with word-level Wu-Manber search.

A pattern-length window slides over the words. Its suffix block is looked up in a shift table,
which gives the distance the window can advance before a pattern could end with that block. This
is usually close to a full window, so most words are never hashed. When the shift is zero, the
candidate patterns in the block's hash bucket are verified by direct comparison (Wu and Manber,
"A fast algorithm for multi-pattern searching", 1994).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from repeatscan.llm import ragged
from repeatscan.llm.texts import (
    as_bytes,
    map_texts,
    to_struct_array,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from repeatscan.llm.words import PUNCTUATION_TRANSLATION, WordBatch, combine
from repeatscan.operators.lookups import join_lookup
from repeatscan.storage.scratch import materialize

_BLOCK_WORDS = 3
# Each cursor scans a lane of this many words; all cursors advance in one vectorized operation.
_LANE_WORDS = 128
# Memory overhead per pattern in a task, on top of the pattern's own bytes.
_PATTERN_OVERHEAD_BYTES = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    max_pattern_bytes: int = 32 << 20,
) -> DataFrame:
    """Annotate each document with its contaminated word positions and matching benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Patterns are
    an item's word n-grams of length ``window``; a shorter non-empty item is a single pattern. Null
    text has no words. Items with a null id still produce hits but are omitted from ``items``.

    Args:
        max_pattern_bytes: Approximate memory budget for patterns per task. A benchmark that fits
            needs one corpus scan and no shuffle. A larger one is hash-partitioned into shards of
            this size, with one scan per shard, and gives the same result.

    Returns:
        The documents with ``n_words``, ``hit_words`` (zero-based positions of the words in any
        match), ``n_hit``, ``items`` (distinct ids as sorted strings) and ``contaminated``.
    """
    patterns = _patterns(benchmark, item_id, item_text, window)
    pattern_bytes = (
        octet_length(concat_ws("", "pattern", "item")) + _PATTERN_OVERHEAD_BYTES
    )
    n_shards = ceil(
        (patterns.agg(F.sum(pattern_bytes)).first()[0] or 1) / max_pattern_bytes
    )

    def search_shard(shard_id: int) -> Column:
        shard = patterns.filter(
            pmod(xxhash64("pattern", "item"), lit(n_shards)) == shard_id
        ).toArrow()
        result_type = "n_words long, hit_words array<int>, items array<string>"
        return map_texts(text, lambda: _PatternMatcher(shard).run, result_type)

    annotated = with_struct_fields(docs, search_shard(0))
    if n_shards > 1:
        digest = sha2(sanitize_text(text), 256)
        shard_hits = [
            materialize(_find_hits_by_digest(docs, digest, search_shard(i)))
            for i in range(1, n_shards)
        ]
        annotated = _merge_hits(annotated, digest, reduce(DataFrame.union, shard_hits))
    n_hit = size("hit_words").cast("long")
    return annotated.withColumns(
        {"items": sort_array("items"), "n_hit": n_hit, "contaminated": n_hit > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the input columns unchanged."""
    packed = docs.select(struct("*").alias("row"), col(text).alias("text"))
    annotated = find_contamination(packed, benchmark, **options)
    return annotated.filter(~col("contaminated")).select("row.*")


def _patterns(
    benchmark: DataFrame, item_id: str, item_text: str, window: int
) -> DataFrame:
    """Materialize the benchmark's distinct ``(pattern, item)`` pairs."""

    def extract_ngrams(batch: pa.Array) -> pa.Array:
        ngrams = []
        for words in (
            data.translate(PUNCTUATION_TRANSLATION).split() for data in as_bytes(batch)
        ):
            count = max(len(words) - window + 1, bool(words))
            ngrams.append([b" ".join(words[i : i + window]) for i in range(count)])
        return pa.array(ngrams, pa.list_(pa.binary()))

    pattern = explode(
        map_texts(item_text, lambda: extract_ngrams, "array<binary>")
    ).alias("pattern")
    item = col(item_id).cast("string").alias("item")
    return materialize(benchmark.select(pattern, item).distinct())


def _find_hits_by_digest(
    docs: DataFrame, digest: Column, search_result: Column
) -> DataFrame:
    hits = F.filter(array(search_result), lambda result: size(result["hit_words"]) > 0)
    return docs.select(digest.alias("digest"), inline(hits)).distinct()


def _merge_hits(docs: DataFrame, digest: Column, hits: DataFrame) -> DataFrame:
    """Merge in hits from the remaining shards. ``hits`` has at most one row per text and shard."""
    join_key = unique_column_name(docs, "digest")
    hits_col = unique_column_name(docs, "more")
    array_cols = ("hit_words", "items")
    collected = struct(
        *(flatten(collect_list(name)).alias(name) for name in array_cols)
    )
    by_digest = hits.groupBy(col("digest").alias(join_key)).agg(
        collected.alias(hits_col)
    )
    merged = {
        name: coalesce(sort_array(array_union(name, col(hits_col)[name])), name)
        for name in array_cols
    }
    return (
        join_lookup(docs.withColumn(join_key, digest), by_digest, join_key)
        .withColumns(merged)
        .drop(join_key, hits_col)
    )


class WuManber:
    """Wu-Manber shift table and hash buckets for patterns with the same word count."""

    def __init__(self, patterns: Sequence[bytes], length: int) -> None:
        self._patterns, self._length = patterns, length
        self._block = min(_BLOCK_WORDS, length)
        max_shift = length - self._block + 1
        self._spare_bits = np.uint64(64 - (8 * max_shift * len(patterns)).bit_length())

        hashes = (
            WordBatch(patterns, PUNCTUATION_TRANSLATION).hashes().reshape(-1, length).T
        )
        self._shifts = np.full(
            1 << 64 - int(self._spare_bits), min(max_shift, 255), np.uint8
        )
        for i in range(max_shift):
            slots = self._slots(hashes[i : i + self._block])
            self._shifts[slots] = min(max_shift - 1 - i, 255)

        keys = self._keys(hashes)
        self._by_key = np.argsort(keys)
        self._keys_in_order = keys[self._by_key]

    def find(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match that lies within one text."""
        starts = self._stops(words)
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        starts = starts[starts + self._length <= text_ends]

        keys = self._keys([words.hashes(starts + i) for i in range(self._length)])
        left = np.searchsorted(self._keys_in_order, keys, "left")
        counts = np.searchsorted(self._keys_in_order, keys, "right") - left
        starts, pattern_ids = (
            np.repeat(starts, counts),
            self._by_key[ragged.ranges(left, counts)],
        )
        candidates = zip(starts.tolist(), pattern_ids.tolist())
        is_match = [
            words.phrase(pos, self._length) == self._patterns[i]
            for pos, i in candidates
        ]
        return starts[np.array(is_match, bool)], pattern_ids[np.array(is_match, bool)]

    def _stops(self, words: WordBatch) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot rule out."""
        n_windows = len(words.starts) - self._length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_windows)
        suffix_offsets = np.arange(self._length - self._block, self._length)[:, None]
        candidates = [cursors[:0]]
        while len(cursors):
            block = words.hashes((suffix_offsets + cursors).ravel()).reshape(
                self._block, -1
            )
            shifts = self._shifts[self._slots(block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, block: Sequence[np.ndarray]) -> np.ndarray:
        return combine(block) >> self._spare_bits

    def _keys(self, hashes: Sequence[np.ndarray]) -> np.ndarray:
        """Build sort keys from the suffix bucket (high bits) and a hash of all words (low bits).

        Each bucket is sorted by that hash, so lookups stay fast when many patterns share a suffix.
        """
        pattern_hash = combine(hashes) >> (np.uint64(64) - self._spare_bits)
        return self._slots(hashes[-self._block :]) << self._spare_bits | pattern_hash


class _PatternMatcher:
    """Matcher for one shard. Each length has its own tables, so short items don't reduce shifts."""

    def __init__(self, patterns: pa.Table) -> None:
        encoded = patterns["pattern"].combine_chunks().dictionary_encode()
        items = patterns["item"].combine_chunks().dictionary_encode()
        pattern_ids = encoded.indices.to_numpy()
        self._item_names = items.dictionary
        self._item_counts = np.bincount(pattern_ids)
        self._item_offsets = ragged.lengths_to_offsets(self._item_counts)
        self._items = items.indices.fill_null(-1).to_numpy()[np.argsort(pattern_ids)]

        distinct = encoded.dictionary.to_pylist()
        lengths = np.array([pattern.count(b" ") + 1 for pattern in distinct])
        self._searches = []
        for length in np.unique(lengths).tolist():
            ids = np.flatnonzero(lengths == length)
            self._searches.append(
                (length, ids, WuManber([distinct[i] for i in ids], length))
            )

    def run(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch(as_bytes(texts), PUNCTUATION_TRANSLATION)
        hit_mask = np.zeros(len(words.starts), bool)
        matches: dict[int, set[int]] = {}
        for length, pattern_ids, matcher in self._searches:
            starts, local_ids = matcher.find(words)
            for i in range(length):
                hit_mask[starts + i] = True
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            for row, pattern_id in zip(rows.tolist(), pattern_ids[local_ids].tolist()):
                matches.setdefault(row, set()).add(pattern_id)

        hits = np.flatnonzero(hit_mask)
        offsets = np.searchsorted(hits, words.offsets)
        hits -= np.repeat(words.offsets[:-1], np.diff(offsets))
        items = [
            self._items_of(matches[row]) if row in matches else []
            for row in range(len(texts))
        ]
        return to_struct_array(
            n_words=words.counts,
            hit_words=ragged.to_lists(hits.astype(np.int32), offsets),
            items=pa.array(items, pa.list_(pa.string())),
        )

    def _items_of(self, pattern_ids: set[int]) -> list[str]:
        ids = list(pattern_ids)
        rows = ragged.ranges(self._item_offsets[ids], self._item_counts[ids])
        items = np.unique(self._items[rows])
        return self._item_names.take(items[items >= 0]).to_pylist()
