"""Tests for language identification, including held-out accuracy and gradient checks."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from repeatscan.llm.language import ByteNetwork, fit_language_model
from repeatscan.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    read_rows,
    write_corpus,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(read_corpus_table(spark, sample_dir, "documents"))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir, "documents")
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs]
    mislabelled_docs = [
        {**doc, "lang": "xx"} if is_held_out else doc
        for doc, is_held_out in zip(docs, held_out)
    ]
    actual = sorted(
        collect_tuples(
            document_languages(
                spark, write_corpus(tmp_path, documents=mislabelled_docs)
            )
        )
    )
    assert [row[1] for row in actual] == held_out
    assert all(0 <= row[3] <= 1 and row[2] != "xx" for row in actual)
    assert (
        np.mean([row[2] == doc["lang"] for row, doc in zip(actual, docs) if row[1]])
        >= 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(spark, sample_dir, model):
    docs = read_rows(sample_dir, "documents")
    german, french = (
        " ".join(d["text"] for d in docs if d["lang"] == lang) for lang in ("de", "fr")
    )
    mixed_df = documents(
        spark, [german[:5000] + french[:50_000], french[:5000] + german[:50_000]]
    )
    assert collect_in_id_order(model.predict(mixed_df), "lang_pred") == ["fr", "de"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 30 = 42 😀", "漢"]
    actual = sorted(
        collect_tuples(
            model.predict(documents(spark, texts)), "doc_id", "lang_pred", "score"
        )
    )
    for text, (_, language, score) in zip(texts, actual, strict=True):
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0.25 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


@pytest.mark.parametrize("label, expected", [(None, "und"), ("en", "en")])
def test_fits_with_zero_or_one_language(spark, label, expected):
    docs = documents(spark, ["some words", None]).withColumn("lang", lit(label))
    assert collect_in_id_order(fit_language_model(docs).predict(docs), "lang_pred") == [
        expected,
        "und",
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    windows = rng.integers(97, 123, (6, 99))
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weight[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
