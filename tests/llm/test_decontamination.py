"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import hashlib
import re

import pytest

from repeatscan.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_contamination,
)
from repeatscan.llm.queries import benchmark_contamination
from repeatscan.llm.words import PUNCTUATION_TRANSLATION, WordBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_sequences,
    read_rows,
)
from tests.support import collect_tuples


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(texts, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    items = [tuple(item.values()) for item in read_rows(sample_dir, "benchmark")]
    expected = [
        (
            num_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for num_words, hits, ids in brute_force(texts, items, 10)
    ]
    assert any(row[-1] for row in expected)
    actual = sorted(collect_tuples(benchmark_contamination(spark, sample_dir)))
    assert [row[1:] for row in actual] == expected


@pytest.mark.parametrize(
    "window, max_pattern_bytes", [(10, 1 << 20), (4, 1 << 20), (6, 20_000)]
)
def test_handles_edge_cases_short_items_and_chunked_benchmark(
    spark, window, max_pattern_bytes
):
    fragments = [
        "a ",
        "B, ",
        "É-",
        "é\n",
        "1_",
        "longer-than-eight-bytes ",
        "longerthaneightbytes ",
    ]
    item_texts = [
        *generate_random_sequences(fragments, 40, 20, seed=1),
        None,
        "",
        "?!",
        "W29999",
        "twice same",
    ]
    items = [
        *enumerate(item_texts),
        (3, item_texts[3]),
        (100, item_texts[3]),
        (None, "same words"),
    ]
    texts = (
        EDGE_CASE_TEXTS + generate_random_sequences(fragments, 300, 200) + item_texts
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = find_contamination(
        documents(spark, texts),
        benchmark,
        window=window,
        max_pattern_bytes=max_pattern_bytes,
    )
    rows = sorted(collect_tuples(result, "doc_id", "n_words", "hit_words", "items"))
    assert [row[1:] for row in rows] == list(brute_force(texts, items, window))


def test_shift_table_skips_most_words():
    class CountingWordBatch(WordBatch):
        hashed = 0

        def hashes(self, indices):
            self.hashed += len(indices)
            return super().hashes(indices)

    words = CountingWordBatch([EDGE_CASE_TEXTS[-1].encode()], PUNCTUATION_TRANSLATION)
    match_starts, _ = WuManber([words.phrase(777, 10)], 10).find(words)
    assert match_starts.tolist() == [777]
    assert words.hashed < 0.45 * len(words.starts)


def test_drop_contaminated_preserves_columns_with_conflicting_names(spark):
    docs = documents(spark, ["a Leak", "clean", None]).selectExpr(
        "*", "7 items", "8 row"
    )
    benchmark = spark.createDataFrame([(1, "leak")], "item_id long, text string")
    clean_docs = drop_contaminated(docs, benchmark)
    assert sorted(collect_tuples(clean_docs)) == [(1, "clean", 7, 8), (2, None, 7, 8)]
