"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Null text is treated as empty, empty input produces empty output, and other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from repeatscan.llm.decontamination import drop_contaminated
from repeatscan.llm.jaccard_join import JaccardJoin
from repeatscan.llm.pieces import encode_pieces
from repeatscan.llm.queries import (
    MIN_QUALITY,
    PIECE_MODEL,
    train_quality_classifier,
    read_corpus_table,
    get_tokenizer_path,
)
from repeatscan.llm.secret_scan import fit_secret_scanner
from repeatscan.llm.text_signals import text_signals
from repeatscan.llm.texts import unique_column_name
from repeatscan.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keeps all if there are no positive labels."""
    model, _ = train_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.probability(text_signals("text")) >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Each cluster keeps one row, with the lowest id. Documents with no words never match and are
    kept. Rows with a null id are dropped.
    """
    return JaccardJoin(shingle_words=5, percent=80).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for changed rows. No rows are dropped."""
    clean_col = unique_column_name(docs, "clean")
    redacted = fit_secret_scanner(docs).redact(docs, output=clean_col)
    new_length = when(col(clean_col) != col("text"), length(clean_col))
    updates = {"text": col(clean_col), "n_chars": coalesce(new_length, "n_chars")}
    return redacted.withColumns(updates).drop(clean_col)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``piece_ids`` and ``n_pieces``."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
