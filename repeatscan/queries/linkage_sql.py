"""DuckDB SQL equivalents of ``queries.linkage``, using pairwise comparison and recursive CTEs."""

from repeatscan.queries.detection_sql import REPEAT_REQUESTS, repeats
from repeatscan.queries.shared_sql import (
    MICROS_PER_DAY,
    DOCUMENTS,
    IS_TRANSFER,
    NAMED_REQUESTS,
    SINGLE_REPORT_DATE,
    in_lookback,
)

SHARED_BARCODES = f"""
SELECT carried AS barcode, count(DISTINCT id) AS request_count,
       count(DISTINCT (first_key, last_key, dob)) AS person_count, bool_or(moved) AS transferred
FROM ({NAMED_REQUESTS})
JOIN (
    SELECT id, barcode AS carried, false AS moved FROM requests
    UNION ALL
    SELECT request_id, json_extract_string(doc, '$.specimen.barcode'), {IS_TRANSFER}
    FROM ({DOCUMENTS})
) USING (id)
WHERE carried <> '' GROUP BY carried HAVING person_count >= 2
"""


def _one_edit_apart_sql(x: str, y: str) -> str:
    """Build a single-edit check manually: DuckDB's edit distance counts bytes, not code points."""
    x_without_char, y_without_char = (
        f"{name}[:i - 1] || {name}[i + 1:]" for name in (x, y)
    )
    return f"""list_bool_or([
        CASE length({x}) - length({y})
            WHEN 0 THEN {x_without_char} = {y_without_char}
            WHEN 1 THEN {x_without_char} = {y}
            WHEN -1 THEN {x} = {y_without_char}
        END FOR i IN range(1, length({x}) + 2)
    ])"""


_PERSONS = f"""
SELECT first_key, last_key, dob, min(id) AS person FROM ({NAMED_REQUESTS}) WHERE dob IS NOT NULL GROUP BY ALL
"""

NEAR_NAME_PAIRS = " UNION ALL ".join(
    f"""
    SELECT a.person AS person_a, b.person AS person_b, a.dob, '{kind}' AS kind
    FROM ({_PERSONS}) a JOIN ({_PERSONS}) b ON a.dob = b.dob AND a.person < b.person
    WHERE {condition}
    """
    for kind, condition in {
        "first_name": "a.last_key = b.last_key AND "
        + _one_edit_apart_sql("a.first_key", "b.first_key"),
        "last_name": "a.first_key = b.first_key AND "
        + _one_edit_apart_sql("a.last_key", "b.last_key"),
        "swapped": "a.first_key = b.last_key AND a.last_key = b.first_key",
    }.items()
)


def _connected_components_sql(nodes_sql: str, edges_sql: str) -> str:
    """Build SQL that labels each node with the minimum node id in its connected component."""
    return f"""
    WITH RECURSIVE one_way(a, b) AS ({edges_sql}),
    both_ways AS (SELECT a, b FROM one_way UNION ALL SELECT b, a FROM one_way),
    reach(node, origin) AS (
        SELECT node, node FROM ({nodes_sql}) nodes(node)
        UNION SELECT b, origin FROM reach JOIN both_ways ON a = node WHERE origin < b
    )
    SELECT node, min(origin) AS cluster_id FROM reach GROUP BY node
    """


_NAME_CLUSTERS = _connected_components_sql(
    f"SELECT person FROM ({_PERSONS})",
    f"SELECT person_a, person_b FROM ({NEAR_NAME_PAIRS})",
)

NEAR_NAME_CLUSTERS = f"""
SELECT id AS request_id, cluster_id, count(DISTINCT person) OVER w AS spelling_count,
       count(*) OVER w AS request_count
FROM ({NAMED_REQUESTS})
JOIN ({_PERSONS}) USING (first_key, last_key, dob)
JOIN ({_NAME_CLUSTERS}) ON node = person
WINDOW w AS (PARTITION BY cluster_id)
"""

_CLUSTERED_REQUESTS = f"""
WITH requests AS (FROM requests WHERE {in_lookback("epoch_us(created_at)", "DATE '2024-01-31'")})
SELECT id, first_name, last_name, product_id, created_at,
       coalesce(c.cluster_id, min(id) OVER (PARTITION BY first_key, last_key, dob)) AS cluster_id
FROM ({NAMED_REQUESTS}) LEFT JOIN ({NEAR_NAME_CLUSTERS}) c ON request_id = id
"""

REPEATS_BY_NEAR_NAME = f"""
SELECT request_id, cluster_id, product_key, group_size, standard_id IS NOT NULL AS in_standard
FROM (WITH requests AS ({_CLUSTERED_REQUESTS}) {repeats(SINGLE_REPORT_DATE, person="cluster_id")})
LEFT JOIN (SELECT request_id AS standard_id FROM ({REPEAT_REQUESTS})) ON standard_id = request_id
"""

_REQUEST_LINKS = f"""
SELECT * FROM (
    SELECT id, min(id) OVER (PARTITION BY first_key, last_key, dob) FROM ({NAMED_REQUESTS})
    UNION ALL SELECT id, min(id) OVER (PARTITION BY barcode) FROM requests WHERE barcode <> ''
    UNION ALL SELECT id, min(id) OVER (PARTITION BY requisition_number)
              FROM requests WHERE requisition_number <> ''
)
"""

LINKED_REQUEST_CLUSTERS = f"""
SELECT node AS request_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM ({_connected_components_sql("SELECT id FROM requests", _REQUEST_LINKS)})
"""

KIT_TRANSFER_LINEAGE = f"""
WITH RECURSIVE received AS (
    SELECT request_id, arg_min(json_extract_string(doc, '$.specimen.barcode'), id) AS barcode
    FROM ({DOCUMENTS})
    WHERE {IS_TRANSFER} AND json_type(doc, '$.specimen.barcode') = 'VARCHAR'
      AND json_extract_string(doc, '$.specimen.barcode') <> ''
    GROUP BY request_id
), sources AS (
    SELECT request_id, s.id AS source_id
    FROM received
    JOIN requests r ON r.id = request_id
    JOIN requests s ON s.barcode = received.barcode AND (s.created_at, s.id) < (r.created_at, r.id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY s.created_at DESC, s.id DESC) = 1
), walk AS (
    SELECT request_id, source_id, source_id AS root_id, 1 AS hops FROM sources
    UNION ALL
    SELECT w.request_id, w.source_id, s.source_id, hops + 1
    FROM walk w JOIN sources s ON s.request_id = w.root_id
)
SELECT * FROM walk WHERE root_id NOT IN (SELECT request_id FROM sources)
"""


def _is_follow_up_sql(person_key: str) -> str:
    previous_created_at = f"lag(created_at) OVER (PARTITION BY {person_key}, product_id ORDER BY created_at, id)"
    return f"epoch_us(created_at) - epoch_us({previous_created_at}) < 30.5 * {MICROS_PER_DAY}"


REPEAT_RULE_ACCURACY = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS person_rule, count(*) AS audited_count,
           count(*) FILTER (is_true) AS true_count, count(*) FILTER (is_flagged) AS flagged_count,
           count(*) FILTER (is_true AND is_flagged) AS hit_count,
           hit_count / nullif(flagged_count, 0) AS precision_rate,
           hit_count / nullif(true_count, 0) AS recall_rate
    FROM (
        SELECT id, {_is_follow_up_sql("chart_id")} AS is_true
        FROM requests JOIN chart_audit ON request_id = id
    )
    LEFT JOIN (
        SELECT id, {_is_follow_up_sql(person_key)} AS is_flagged
        FROM ({NAMED_REQUESTS}) LEFT JOIN ({NEAR_NAME_CLUSTERS}) ON request_id = id
    ) USING (id)
    """
    for rule, person_key in {
        "name": "first_key, last_key",
        "name_dob": "first_key, last_key, dob",
        "near_name": "cluster_id, if(dob IS NULL, [first_key, last_key], NULL)",
    }.items()
)
