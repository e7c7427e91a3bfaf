"""Tests for secret scanning against reference regexes. All credentials are randomly generated."""

import hashlib
import random
import re
import string

import numpy as np

from repeatscan.llm.grammars import EncodedStrings, infer_automaton
from repeatscan.llm.queries import secret_findings
from repeatscan.llm.secret_scan import fit_secret_scanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_random_sequences,
    read_rows,
    write_corpus,
)
from tests.support import collect_tuples

SECRET_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX = "0123456789abcdef"
CAPITALS = string.ascii_uppercase + string.digits
_RNG = random.Random(0)


def key(alphabet, length, prefix=""):
    return prefix + "".join(_RNG.choices(alphabet, k=length))


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_rules_match_reference_regexes(spark, sample_dir, tmp_path):
    parts = [
        *"\"' :=é😀ſK\n",
        "Token",
        "api_key",
        "ecret",
        "AKIA",
        "AB12CD34",
        "0123abcdef01",
        "x",
    ]
    sample_texts = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    texts = (
        sample_texts
        + EDGE_CASE_TEXTS
        + generate_random_sequences(parts, 3000, 40)
        + ["token=abcdef " * 20_000]
    )
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    actual = sorted(
        collect_tuples(secret_findings(spark, write_corpus(tmp_path, documents=docs)))
    )
    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected = find_reference_spans(text)
        assert counts == [
            sum(s.startswith(kind) for s in expected) for kind, *_ in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in spans.split(",") if s and not s.startswith("format")
        ] == expected
    assert all(bool(row[-1]) == any(row[1:4]) for row in actual[: len(sample_texts)])


def test_detects_learned_formats_without_keywords(spark, sample_dir):
    alphanumeric = string.ascii_letters + string.digits
    corpus = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    corpus += [
        f"password={key(HEX, 18)} token: {key(alphanumeric, 30, 'zz_')}"
        for _ in range(150)
    ]
    labelled_rows = [
        ("licence", f"LK-{key(CAPITALS, 6)}-{key(CAPITALS, 6)}") for _ in range(150)
    ]
    labelled_df = spark.createDataFrame(labelled_rows, "kind string, value string")
    scanner = fit_secret_scanner(documents(spark, corpus), labelled=labelled_df)

    def compute_detection_rate(tokens):
        spans_by_doc = collect_in_id_order(
            scanner.scan(documents(spark, [f"é {t}." for t in tokens])), "secrets"
        )
        span_tuples = [
            [(s["kind"], s["start"], s["end"]) for s in spans] for spans in spans_by_doc
        ]
        return np.mean(
            [
                spans == [("format", 2, 2 + len(t))]
                for spans, t in zip(span_tuples, tokens)
            ]
        )

    assert compute_detection_rate([key(HEX, 18) for _ in range(100)]) >= 0.95
    assert (
        compute_detection_rate([key(alphanumeric, 30, "zz_") for _ in range(100)])
        >= 0.95
    )
    assert (
        compute_detection_rate(
            [f"LK-{key(CAPITALS, 6)}-{key(CAPITALS, 6)}" for _ in range(100)]
        )
        >= 0.95
    )
    non_secrets = [
        "characteristically",
        "state-of-the-art",
        "2024-01-31T10-00",
        "usr/local/share/doc",
    ]
    non_secrets += [
        "INTERNATIONALIZATION",
        "AbstractSingletonProxyFactoryBean",
        "=" * 18,
        "-" * 18,
    ]
    assert (
        compute_detection_rate(
            non_secrets + [key(string.digits, 16) for _ in range(100)]
        )
        == 0
    )


def test_state_merging_yields_compact_automaton_that_distinguishes_formats():
    examples = [key(HEX, 12, "a-") for _ in range(300)] + [
        key("XYZ", 6, "b-") for _ in range(300)
    ]
    automaton = infer_automaton(example.encode() for example in examples)
    assert len(automaton.moves) <= 25
    candidates = [
        key(HEX, 12, "a-"),
        key("XYZ", 6, "b-"),
        key(HEX, 12, "b-"),
        key("XYZ", 6, "a-"),
    ]
    log_likelihoods = automaton.log_likelihoods(
        EncodedStrings([candidate.encode() for candidate in candidates])
    )
    assert np.allclose(log_likelihoods[:2], [-1 - 12 * 4, -1 - 6 * np.log2(3)], atol=4)
    assert all(log_likelihoods[2:] < log_likelihoods[:2] - 20)


def test_redaction_replaces_only_credentials(spark):
    texts = [
        f'é token = "{key(HEX, 40)}" and {key(CAPITALS, 16, "AKIA")}.',
        "clean",
        "",
        None,
    ]
    docs = documents(spark, texts)
    redacted = collect_in_id_order(fit_secret_scanner(docs).redact(docs), "text")
    assert redacted == ['é token = "[SECRET]" and [SECRET].', "clean", "", None]
