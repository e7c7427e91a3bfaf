"""Tests for the exact queries against reference SQL that uses no hashing or pruning bounds."""

import random
from math import nan

import duckdb
import pytest

from repeatscan.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_random_sequences,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.support import to_multiset

SQL_DEFINITIONS = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def folder(sample_dir, tmp_path_factory):
    """Write the sample tables with extra synthetic rows and return the corpus directory.

    The extra rows cover edge cases, short benchmark items and a chain of near-duplicates.
    """
    words = generate_prose(random.Random(0), 200).split()
    near_duplicates = [
        " ".join(words[start : start + 100]) for start in range(0, 100, 4)
    ]
    extra_values = {
        "documents": [
            *EDGE_CASE_TEXTS,
            *near_duplicates,
            *generate_random_sequences([*"aAbÉé  \n,\xa0"], 300, 30),
        ],
        "benchmark": [None, "", "É", "a, b", near_duplicates[3]],
        "embeddings": [None, [nan], [1.0, None], [], [9.0], [9.0]],
    }

    def build_rows(table):
        id_col, value_col = SCHEMAS[table].names[:2]
        extra_rows = [
            {id_col: -50 * i, value_col: value}
            for i, value in enumerate(extra_values[table], 1)
        ]
        return read_rows(sample_dir, table) + extra_rows

    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        **{name: build_rows(name) for name in extra_values},
    )


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, folder, query):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(SQL_DEFINITIONS[query]).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
