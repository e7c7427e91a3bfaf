"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re

from repeatscan.llm.personal_data import find_personal_data, redact_personal_data
from repeatscan.llm.queries import personal_data_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_sequences,
    read_rows,
    write_corpus,
)
from tests.support import plan_of, session_settings, find_shuffles, collect_tuples


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
]


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
        if kind != "email" or re.search("@.", text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_rules_match_reference_regexes(spark, sample_dir, tmp_path):
    parts = [*"@.. -+(_é😀\n07", "a.b", "@x.y", "255", "256", "1.2."]
    parts += ["4111 1111", "00000000", "+49 30"]
    texts = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    texts += EDGE_CASE_TEXTS + generate_random_sequences(parts, 3000, 30)
    texts += ["1 " * 100_000 + "1x", "a@b" + ".c" * 100_000, "a." * 100_000 + " @"]
    texts += ["1.2.3.4, " * 5000]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    actual = sorted(
        collect_tuples(
            personal_data_findings(spark, write_corpus(tmp_path, documents=docs))
        )
    )
    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected = find_reference_spans(text or "")
        assert [
            s for s in spans.split(",") if s and not s.startswith("learned")
        ] == expected
        assert counts == [
            sum(s.startswith(kind) for s in expected) for kind, *_ in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


def collect_learned_values(spark, texts, **options):
    spans_df = find_personal_data(documents(spark, texts), **options).spans.filter(
        "kind = 'learned'"
    )
    spans = collect_tuples(spans_df, "doc_id", "start", "end", "value")
    assert all(texts[doc_id][start:end] == value for doc_id, start, end, value in spans)
    return {value for *_, value in spans}


def test_each_bootstrap_pass_expands_one_hop_from_seeds(spark):
    local_numbers = [f"555-01{number:02}" for number in range(20)]
    texts = [f"Call me at +1 202 555 {number:04}" for number in range(400)]
    texts += [
        f"{prefix} {number}"
        for number in local_numbers
        for prefix in ("É, call me at:", "my pager is")
    ]
    texts += [
        "my pager is 77 88 99",
        "we sold 120000",
        "call me at noon",
        "on 2024-01-31",
    ]
    assert collect_learned_values(spark, texts, passes=1) == set(local_numbers)
    assert collect_learned_values(spark, texts) == {*local_numbers, "77 88 99"}


def test_learns_new_identifier_type_from_custom_seeds(spark):
    record_numbers = [f"MRN-{number:05}" for number in range(12)]
    seeds_df = spark.createDataFrame(
        [(value,) for value in record_numbers[1:]], "value string"
    )
    texts = [f"{value} was admitted" for value in record_numbers]
    texts += [f"ISO-900{number} was adopted" for number in range(5)]
    assert collect_learned_values(spark, texts) == set()
    assert collect_learned_values(spark, texts, seeds=seeds_df) == set(record_numbers)


def test_does_not_learn_from_duplicates_or_ambiguous_contexts(spark):
    texts = ["host 10.0.0.1"] * 500 + ["host 123456"]
    texts += [
        f"see {value}" for n in range(30) for value in (f"10.0.1.{n}", f"1999{n:02}")
    ]
    assert collect_learned_values(spark, texts) == set()


def test_deduplicates_spans_from_duplicate_rows(spark):
    docs = documents(spark, ["to a@b.example"])
    spans_df = find_personal_data(docs.union(docs)).spans
    assert collect_tuples(spans_df) == [(0, "email", 3, 14, "a@b.example", 1.0)]


def test_assigns_spans_to_correct_rows_with_null_or_duplicate_ids(spark, tmp_path):
    rows = [
        (None, "a@b.example", "email:0:11"),
        (None, None, ""),
        (1, "x 10.0.0.1", "ip:2:10"),
        (1, "x 10.0.0.1", "ip:2:10"),
        (1, "clean", ""),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text, _ in rows],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        findings_df = personal_data_findings(spark, corpus_dir)
        assert "Python" not in plan_of(findings_df)
        assert not any("text" in columns for columns, _ in find_shuffles(findings_df))
        actual = collect_tuples(findings_df, "doc_id", "spans")
    assert sorted(actual, key=str) == sorted(
        ((doc_id, spans) for doc_id, _, spans in rows), key=str
    )


def test_redaction_replaces_only_detected_spans(spark):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "a@b.example": "#",
        "\ufeff😀 a@b.example\ufeff or +1 202 555 0100.": "\ufeff😀 #\ufeff or #.",
        "to a@10.0.0.1.example, 10.0.0.2": "to #, #",
        "é 1.2.3.4, " * 5000: "é #, " * 5000,
    }
    docs = documents(spark, list(expected)).selectExpr("*", "1 AS spans", "2 AS key")
    redacted = sorted(collect_tuples(redact_personal_data(docs, mark="#")))
    assert redacted == [
        (doc_id, text, 1, 2) for doc_id, text in enumerate(expected.values())
    ]
