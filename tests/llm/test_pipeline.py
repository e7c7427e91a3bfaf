"""Tests for the corpus pipeline on injected cases. The junk text and credential are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from repeatscan.llm.queries import PIECE_MODEL, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_prose,
    tokenizer_path,
    write_corpus,
)
from tests.support import records


def test_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_prose(rng, 150) for _ in range(200)]
    benchmark_text = generate_prose(rng, 30)
    text_with_secret = f"{generate_prose(rng, 150)} password=abc123xyz"
    texts_to_drop = [
        generate_prose(rng, 80).upper().replace(" ", "!! ") for _ in range(30)
    ]
    texts_to_drop += [
        clean_texts[0],
        clean_texts[1] + " one more",
        f"{generate_prose(rng, 99)} {benchmark_text[20:]}",
    ]
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in enumerate([*clean_texts, text_with_secret, *texts_to_drop])
    ]
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in range(0, 200, 2)]
    benchmark = [{"item_id": 1, "text": benchmark_text}]
    corpus_dir = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=benchmark
    )

    rows = records(corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id"))
    expected = [*clean_texts, text_with_secret.replace("abc123xyz", "[SECRET]")]
    assert list(rows[0]) == [*SCHEMAS["documents"].names, "piece_ids", "n_pieces"]
    assert [(row["doc_id"], row["text"]) for row in rows] == list(enumerate(expected))
    assert [row["n_chars"] for row in rows] == [len(text) for text in expected]
    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert [row["piece_ids"] for row in rows] == reference_tokenizer.encode(expected)


def test_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name
):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*rows, rows[3]], benchmark=[{}], labels=[{}]
    )
    extra_columns = [
        "score",
        "signals",
        "held_out",
        "component_id",
        "id",
        "contaminated",
        "secrets",
    ]
    docs = read_corpus_table(spark, corpus_dir, "documents")
    docs = docs.withColumns(dict.fromkeys(extra_columns, lit("kept")))

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    actual = records(result_df)
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert {row[column] for row in actual for column in extra_columns} == {"kept"}
    assert len(actual) == len(rows) + (-1 if name == "jaccard_join" else 1)
