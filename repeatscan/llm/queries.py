"""Queries that apply each operator to a full table in a directory of Parquet files.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer
files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from repeatscan.llm import personal_data, secret_scan
from repeatscan.llm.decontamination import find_contamination
from repeatscan.llm.html_text import extract_main_text
from repeatscan.llm.jaccard_join import JaccardJoin
from repeatscan.llm.language import fit_language_model
from repeatscan.llm.pieces import encode_and_decode
from repeatscan.llm.quality import QualityModel, fit_on_signals
from repeatscan.llm.text_signals import text_signals
from repeatscan.llm.texts import sanitize_text
from repeatscan.llm.token_counts import count_tokens
from repeatscan.llm.top_k import quantize, top_k_by_inner_product
from repeatscan.session import configure_session
from repeatscan.storage.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file on the submitting machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, decoded text and whether it round-trips."""
    model_file = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    round_trip = (col("decoded") == sanitize_text("text")).alias("round_trip")
    decoded = encode_and_decode(docs, model_file)
    return decoded.select("doc_id", "piece_ids", "n_pieces", "decoded", round_trip)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> tuple[QualityModel, DataFrame]:
    """Train a quality model and return it with the materialized ``signals`` of all documents.

    Documents labelled good are the positive examples. A fifth of the documents are ``held_out``:
    neither their labels nor their texts are used for training.
    """
    signals = docs.select(
        "doc_id", _is_held_out(5, 0), text_signals("text").alias("signals")
    )
    signals = materialize(signals)
    unlabelled = signals.filter(~col("held_out"))
    positive_ids = labels.filter(col("quality") == 1).select("doc_id")
    return (
        fit_on_signals(
            unlabelled.join(positive_ids, "doc_id", "left_semi"), unlabelled
        ),
        signals,
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return each document's quality score and predicted label (1 if at least ``min_score``)."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model, signals = train_quality_classifier(*tables)
    scored = signals.select(
        "doc_id", "held_out", model.probability("signals").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over ``limit`` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir))
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's credentials: per-rule counts, a rule match hash and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = secret_scan.fit_secret_scanner(docs).scan(docs)
    return scanned.select(
        "doc_id", *_span_summary(col("secrets"), list(secret_scan.RULES))
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's personal data: per-rule counts, a rule match hash and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    summary = _span_summary(col("personal_data"), list(personal_data.RULES))
    return personal_data.mark_personal_data(docs).select("doc_id", *summary)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables, window=window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours of each query by inner product, excluding the query itself.

    The queries are the embeddings whose id is divisible by ``every``.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % every == 0), vectors, k
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 3,
    percent: int = 90,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its smallest document id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(shingle_words, percent, count_links).groups(docs)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4, 2)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def _span_summary(spans: Column, rule_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
