"""Tests for every operator on empty tables, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql.functions import col, lit

from repeatscan.llm import queries
from repeatscan.llm.decontamination import find_contamination
from repeatscan.llm.html_text import extract_main_text
from repeatscan.llm.jaccard_join import JaccardJoin
from repeatscan.llm.language import fit_language_model
from repeatscan.llm.personal_data import find_personal_data
from repeatscan.llm.pieces import decode_pieces, encode_pieces
from repeatscan.llm.quality import fit_quality_model
from repeatscan.llm.secret_scan import fit_secret_scanner
from repeatscan.llm.token_counts import count_tokens
from repeatscan.llm.top_k import top_k_by_inner_product
from tests.llm.corpus import tokenizer_path, write_corpus
from tests.support import plan_of

QUERIES = [
    queries.piece_encodings,
    queries.quality_scores,
    queries.token_counts,
    queries.page_texts,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.benchmark_contamination,
    queries.nearest_vectors,
    queries.near_duplicate_groups,
    queries.document_languages,
]

CONFLICTING_COLUMN_NAMES = (
    "cell component_id confidence contaminated count decoded digest distance end excerpt fields"
    " hit_words id items key kind lang_pred n_bytes n_chars n_hit n_pieces n_tokens n_words pattern"
    " piece_ids rank rows score secrets set shard signals size start tokens value dotted.name"
).split()


def round_trip(docs):
    model_path = tokenizer_path(queries.PIECE_MODEL)
    return decode_pieces(encode_pieces(docs, model_path), model_path)


OPERATORS = {
    "pieces": round_trip,
    "quality": lambda docs: fit_quality_model(docs.filter("doc_id = 1"), docs).score(
        docs
    ),
    "tokens": lambda docs: count_tokens(
        docs, tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    ),
    "html": lambda docs: extract_main_text(docs, html="text"),
    "secrets": lambda docs: fit_secret_scanner(docs).scan(docs),
    "personal": lambda docs: find_personal_data(docs).spans,
    "leaks": lambda docs: find_contamination(
        docs, docs.filter("doc_id = 1"), item_id="doc_id"
    ),
    "search": lambda docs: top_k_by_inner_product(docs, docs, 2, "doc_id"),
    "join": JaccardJoin().deduplicate,
    "language": lambda docs: fit_language_model(docs, steps=5).predict(docs),
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with nulls in every column, a duplicate row and invalid UTF-8.

    The email address and token are synthetic.
    """
    rows = [
        (1, b"mail a@b.example, token=abcdefg", "en", [1, 2]),
        (1, b"mail a@b.example, token=abcdefg", "en", [1, 2]),
        (2, b"kaputt \xff\xc3", "de", [3, 1]),
        (3, None, None, None),
        (None, b"no id", "en", [1, 1]),
    ]
    raw_df = spark.createDataFrame(
        rows, "doc_id long, text binary, lang string, vector array<long>"
    )
    return raw_df.withColumn("text", col("text").cast("string")).coalesce(1)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(docs, name):
    baseline_df = OPERATORS[name](docs)
    result_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))
    )
    expected = sorted(baseline_df.collect(), key=str)
    assert (
        expected
        and sorted(result_df.select(baseline_df.columns).collect(), key=str) == expected
    )


@pytest.mark.parametrize(
    "name", ["quality", "tokens", "html", "secrets", "leaks", "language"]
)
def test_plan_has_single_python_eval_and_no_shuffle(docs, name):
    plan = plan_of(OPERATORS[name](docs))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
