"""DuckDB SQL equivalents of ``queries.quality``."""

from repeatscan.queries.shared_sql import DOCUMENTS, utc_date
from repeatscan.sources.checks import FOREIGN_KEYS
from repeatscan.sources.schemas import SCHEMAS

SOURCE_SCHEMA_CHECK = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
           count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table, schema in SCHEMAS.items() for column in schema.names)

SOURCE_LINK_CHECK = " UNION ALL ".join(f"""
    SELECT '{fk.name}' AS link, count(*) AS row_count, count(*) - count(child) AS null_count,
           count(child) FILTER (parent IS NULL) AS orphan_rows,
           count(DISTINCT child) FILTER (parent IS NULL) AS orphan_values
    FROM (SELECT {fk.column} AS child FROM {fk.child})
    LEFT JOIN (SELECT DISTINCT {fk.parent_column} AS parent FROM {fk.parent}) ON parent = child
    """ for fk in FOREIGN_KEYS)

PATCH_DOCUMENT_LOAD = f"""
SELECT id AS patch_id, request_id,
       CASE WHEN data IS NULL THEN 'missing' WHEN NOT json_valid(data) THEN 'invalid'
            WHEN json_type(doc) = 'OBJECT' THEN 'ok' ELSE 'not_object' END AS doc_state,
       (json_type(doc, '$.order_product.sub_products') = 'ARRAY') IS TRUE AS has_tests,
       json_exists(doc, '$.specimen') IS TRUE AS has_specimen,
       json_exists(doc, '$.external_identifiers.raw_panel_code') IS TRUE AS has_panel_code,
       json_exists(doc, '$.status.display_name') IS TRUE AS has_status
FROM ({DOCUMENTS})
"""

PATCH_MEMBER_PROFILE = f"""
WITH top_level AS (
    SELECT d.id, request_id, created_at, m.key AS path, m.value AS content, m.type AS kind
    FROM (FROM ({DOCUMENTS}) WHERE json_type(doc) = 'OBJECT') d, json_each(d.doc) m
), members AS (
    SELECT id, request_id, created_at, 1 AS depth, path, kind FROM top_level
    UNION ALL
    SELECT t.id, request_id, created_at, 2, t.path || '.' || m.key, m.type
    FROM (FROM top_level WHERE kind = 'OBJECT') t, json_each(t.content) m
)
SELECT depth, path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT id) AS patch_count, count(DISTINCT request_id) AS request_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM members GROUP BY ALL
"""

LATE_REQUEST_PROFILE = f"""
SELECT {utc_date("created_at")} AS created_date, count(*) AS request_count,
       count(*) FILTER (lateness > 3600000000) AS late_count,
       count(*) FILTER ({utc_date("clock")} > {utc_date("created_at")}) AS missed_day_count,
       max(lateness) // 1000000 AS max_late_seconds
FROM (
    SELECT created_at, max(created_at) OVER (ORDER BY id) AS clock,
           epoch_us(clock) - epoch_us(created_at) AS lateness
    FROM requests
)
GROUP BY ALL
"""
