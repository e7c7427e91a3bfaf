"""DuckDB reference SQL for the exact whole-table queries, using brute-force comparison."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_PUNCTUATION_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def _build_words_sql(table: str, key: str, pattern: str) -> str:
    """Build SQL returning one row per word, with its 1-based ``place`` and the text's ``n_words``."""
    return f"""
        SELECT {key}, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT DISTINCT {key}, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{pattern}') AS words
              FROM {table})"""


def _build_ngram_sql(key: str, width: str | int) -> str:
    """Build a window expression that concatenates up to ``width`` words from the current row on."""
    return f"""string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING)"""


BENCHMARK_CONTAMINATION = f"""
WITH document_words AS ({_build_words_sql("documents", "doc_id", _PUNCTUATION_TOKEN_PATTERN)}),
item_words AS ({_build_words_sql("benchmark", "item_id, text", _PUNCTUATION_TOKEN_PATTERN)}),
patterns AS (
    SELECT item_id, least(n_words, 10) AS width, {_build_ngram_sql("item_id, text", 10)} AS phrase
    FROM item_words QUALIFY place <= greatest(n_words - 9, 1)
),
passages AS (
    SELECT doc_id, place, width, {_build_ngram_sql("doc_id, width", "width")} AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM patterns)) AS width
          FROM document_words)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
          FROM passages JOIN patterns USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM document_words) USING (doc_id)
LEFT JOIN hits USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, held.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(asked.vector, held.vector)]), 0) AS dot
    FROM vectors AS asked JOIN vectors AS held ON asked.vec_id <> held.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, dot::BIGINT AS score
FROM scores WINDOW best_first AS (PARTITION BY query_id ORDER BY dot DESC, vec_id)
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, {_build_ngram_sql("doc_id", 3)} AS shingle
    FROM ({_build_words_sql("documents", "doc_id", _WHITESPACE_TOKEN_PATTERN)})
    QUALIFY place <= greatest(n_words - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""
