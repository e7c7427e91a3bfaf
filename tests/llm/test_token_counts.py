"""Tests for token counting against the tokenizers library."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from repeatscan.llm.queries import BYTE_LEVEL_TOKENIZER, token_counts
from repeatscan.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_random_sequences,
    read_rows,
    tokenizer_path,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_LEVEL_TOKENIZER)


def get_reference_token_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [len(encoding.ids) for encoding in encodings]


def test_sample_token_counts_match_library(spark, sample_dir, path):
    docs = read_rows(sample_dir, "documents")
    counts = get_reference_token_counts(path, [doc["text"] for doc in docs])
    expected = [
        (d["doc_id"], len(d["text"].encode()), n, n > 512) for d, n in zip(docs, counts)
    ]
    assert sorted(collect_tuples(token_counts(spark, sample_dir))) == expected


def test_edge_case_token_counts_match_library(spark, path):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), path)
    assert collect_in_id_order(counts_df, "n_tokens") == get_reference_token_counts(
        path, EDGE_CASE_TEXTS
    )


def test_handles_contractions_whitespace_runs_and_special_tokens(path):
    parts = [
        *"''   \n\t\r\xa0　\x1c\x85stmdaA1٣!.é漢😀",
        "re",
        "ll",
        "ve",
        "<|endoftext|>",
        "===",
    ]
    texts = generate_random_sequences(parts, 20_000, 14)
    counts = TokenCounter(path).count(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == get_reference_token_counts(path, texts)


def test_unicode_character_classes_match_library(path):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, 0x110000, 997),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    counts = TokenCounter(path).count(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == get_reference_token_counts(path, texts)


def test_long_pre_token_counts_match_library_regardless_of_window_alignment(path):
    texts = generate_random_sequences(
        [*"abé漢", "the", "ation", "a" * 90, "ab" * 50], 300, 200
    )
    texts += generate_random_sequences([*"-=.*_", "-" * 64, "=" * 33], 300, 60)
    texts += [" " + "x" * length for length in range(180, 460)]
    counts = TokenCounter(path).count(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == get_reference_token_counts(path, texts)


def test_text_without_whitespace_is_merged_in_short_windows(path, monkeypatch):
    words = sorted(
        w for w in Tokenizer.from_file(path).get_vocab() if w.isascii() and w.isalpha()
    )
    texts = generate_random_sequences(words, 3, 50_000)
    max_lengths = []
    original_merge = TokenCounter._merge

    def merge_spy(counter, symbols, lengths):
        max_lengths.append(lengths.max(initial=0))
        return original_merge(counter, symbols, lengths)

    monkeypatch.setattr(TokenCounter, "_merge", merge_spy)
    counts = TokenCounter(path).count(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == get_reference_token_counts(path, texts)
    assert max(max_lengths) < 200


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_path("word_bpe_49k.json"))
