"""Tests for the positive-unlabelled quality classifier, using deliberately corrupted junk text."""

import random
import zlib

import numpy as np
import pytest

from repeatscan.llm.quality import fit_quality_model, risk_slopes
from repeatscan.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.support import collect_tuples


def generate_good_texts(count, seed):
    rng = random.Random(seed)
    return [generate_prose(rng, rng.randint(20, 200)) for _ in range(count)]


def generate_junk_texts(count, seed):
    corruptions = [str.upper, lambda t: t.replace(" ", " $$ "), lambda t: t[:30] * 20]
    return [
        corruptions[i % 3](text)
        for i, text in enumerate(generate_good_texts(count, seed))
    ]


def test_scores_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0

    docs = read_rows(sample_dir, "documents")
    labels = read_rows(sample_dir, "labels")
    actual = sorted(collect_tuples(quality_scores(spark, sample_dir)))
    assert [row[:2] for row in actual] == [
        (doc["doc_id"], is_held_out(doc)) for doc in docs
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in actual
    )
    predicted = {row[0]: row[3] for row in actual}
    is_correct = [
        predicted[row["doc_id"]] == row["quality"]
        for row in filter(is_held_out, labels)
    ]
    assert np.mean(is_correct) >= 0.97

    train_positives = [
        row for row in labels if row["quality"] == 1 and not is_held_out(row)
    ]
    positive_labels_dir = write_corpus(tmp_path, documents=docs, labels=train_positives)
    assert sorted(collect_tuples(quality_scores(spark, positive_labels_dir))) == actual


@pytest.mark.parametrize(
    "good, shard_rows", [(600, 20_000), (1700, 20_000), (1200, 400)]
)
def test_estimates_class_prior_and_rejects_unseen_junk(spark, good, shard_rows):
    positive_df = documents(spark, generate_good_texts(500, 1))
    unlabelled_df = documents(
        spark, generate_good_texts(good, 2) + generate_junk_texts(2000 - good, 3)
    )
    model = fit_quality_model(positive_df, unlabelled_df, shard_rows=shard_rows)
    assert model.prior == pytest.approx(good / 2000, abs=0.08)

    junk_with_clean_prefix = generate_good_texts(1, 6)[0] + " ".join(
        generate_junk_texts(300, 7)[1::3]
    )
    unseen_df = documents(
        spark,
        [
            *generate_good_texts(100, 4),
            *generate_junk_texts(99, 5),
            junk_with_clean_prefix,
        ],
    )
    scores = np.array(collect_in_id_order(model.score(unseen_df), "score"))
    assert scores[:100].min() >= 0.3 > scores[100:].max()


def test_unlabelled_duplicates_do_not_affect_model(spark):
    positive_df = documents(spark, generate_good_texts(300, 1))
    unlabelled_texts = generate_good_texts(800, 2) + generate_junk_texts(200, 3)
    baseline, with_duplicates = (
        fit_quality_model(positive_df, documents(spark, texts))
        for texts in (unlabelled_texts, unlabelled_texts + unlabelled_texts[:1] * 500)
    )
    assert (
        with_duplicates.prior == baseline.prior
        and with_duplicates.weights.tolist() == baseline.weights.tolist()
    )


def test_scores_edge_case_texts_and_treats_null_as_empty(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = collect_in_id_order(
        fit_quality_model(docs.filter("doc_id > 5"), docs).score(docs), "score"
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[6] == scores[7]


def test_returns_neutral_scores_without_positive_examples(spark):
    docs = documents(spark, ["any", None])
    model = fit_quality_model(documents(spark, []), docs)
    assert collect_in_id_order(model.score(docs), "score") == [0.5, 0.5]


def test_negative_risk_estimate_reverses_gradient():
    positive_logits = np.array([5.0])
    assert risk_slopes(0.5, positive_logits, np.array([5.0]))[1] > 0
    assert risk_slopes(0.5, positive_logits, np.array([-5.0]))[1] < 0
