"""DuckDB reference SQL for ``queries.detection``. Each date is evaluated independently."""

from repeatscan.queries.history_sql import REQUEST_TEST_LISTS
from repeatscan.queries.shared_sql import (
    MICROS_PER_DAY,
    ALL_REPORT_DATES,
    NAMED_REQUESTS,
    SINGLE_REPORT_DATE,
    in_lookback,
    utc_date,
)

_PERSON_KEY_SQL = "first_key, last_key, dob"


def candidates(
    dates_sql: str,
    lookback_days: int = 30,
    max_gap_days: int = 30,
    person: str = _PERSON_KEY_SQL,
) -> str:
    """Build the first-pass SQL for the report dates returned by ``dates_sql``."""
    partition_clause = f"PARTITION BY report_date, {person}, product_id"
    group_stats_sql = f"""
    SELECT *, count(*) FILTER (stays) OVER ({partition_clause}) AS first_size,
           max(created_at) OVER ({partition_clause}) AS first_newest
    FROM (
        SELECT *, (micros - lag(micros) OVER w >= {max_gap_days}.5 * {MICROS_PER_DAY}) IS NOT TRUE AS stays
        FROM ({dates_sql}) JOIN ({NAMED_REQUESTS}) ON {in_lookback("micros", "report_date", lookback_days)}
        WINDOW w AS ({partition_clause} ORDER BY micros, id)
    )
    """
    return f"""
    FROM ({group_stats_sql}) WHERE stays AND first_size >= 2 AND {utc_date("first_newest")} = report_date
    """


def regrouped_candidates_sql(
    dates_sql: str,
    lookback_days: int = 30,
    max_gap_days: int = 30,
    person: str = _PERSON_KEY_SQL,
) -> str:
    """Build the SQL that assigns candidates with a known product to their final groups."""
    return f"""
    SELECT *, count(*) OVER w AS group_size, max(created_at) OVER w AS last_created_at
    FROM (
        SELECT c.*, c.id AS request_id, p.name AS product_name, tests, statuses,
               if(p.slug = 'panel', p.name || tests, p.name) AS product_key
        FROM ({candidates(dates_sql, lookback_days, max_gap_days, person)}) c
        JOIN products p ON p.id = c.product_id
        LEFT JOIN ({REQUEST_TEST_LISTS}) t ON t.request_id = c.id
    )
    WINDOW w AS (PARTITION BY report_date, {person}, product_key)
    """


def repeats(
    dates_sql: str,
    lookback_days: int = 30,
    max_gap_days: int = 30,
    person: str = _PERSON_KEY_SQL,
) -> str:
    """Build the SQL for both detection passes, keeping all request columns."""
    return f"""
    FROM ({regrouped_candidates_sql(dates_sql, lookback_days, max_gap_days, person)})
    WHERE group_size >= 2 AND {utc_date("last_created_at")} = report_date
    """


LOOKBACK_REQUEST_GAPS = f"""
SELECT id AS request_id, created_at, gap_days, gap_days <= 30 AS in_range,
       count(*) FILTER (gap_days <= 30) OVER w AS in_range_count,
       max(created_at) OVER w AS last_created_at
FROM (
    SELECT *, ((micros - lag(micros, 1, micros) OVER w + {MICROS_PER_DAY // 2}) // {MICROS_PER_DAY})::INTEGER AS gap_days
    FROM ({NAMED_REQUESTS}) WHERE {in_lookback("micros", "DATE '2024-01-31'")}
    WINDOW w AS (PARTITION BY {_PERSON_KEY_SQL}, product_id ORDER BY micros, id)
)
WINDOW w AS (PARTITION BY {_PERSON_KEY_SQL}, product_id)
"""

REPEAT_CANDIDATES = f"""
SELECT id AS request_id, product_id, created_at, first_size AS group_size,
       first_newest AS last_created_at
FROM ({candidates(SINGLE_REPORT_DATE)})
"""

_REPEAT_COLUMNS = (
    "request_id, product_id, created_at, product_key, group_size, last_created_at"
)

REPEAT_REQUESTS = f"SELECT {_REPEAT_COLUMNS} FROM ({repeats(SINGLE_REPORT_DATE)})"

REPEATS_ALL_DATES = (
    f"SELECT report_date, {_REPEAT_COLUMNS} FROM ({repeats(ALL_REPORT_DATES)})"
)

REJECTED_CANDIDATES = f"""
SELECT report_date, id AS request_id,
       CASE WHEN j.group_size IS NULL THEN 'unknown_product'
            WHEN j.group_size = 1 THEN 'alone' ELSE 'not_on_date' END AS reason
FROM (
    SELECT report_date, id FROM ({candidates(ALL_REPORT_DATES)})
    EXCEPT SELECT report_date, id FROM ({repeats(ALL_REPORT_DATES)})
)
LEFT JOIN ({regrouped_candidates_sql(ALL_REPORT_DATES)}) j USING (report_date, id)
"""

REPEATS_BY_NAME_ONLY = f"""
SELECT request_id, product_key, group_size,
       count(DISTINCT coalesce(dob::VARCHAR, 'none'))
           OVER (PARTITION BY first_key, last_key, product_key) AS dob_count,
       standard_id IS NOT NULL AS in_standard
FROM ({repeats(SINGLE_REPORT_DATE, person="first_key, last_key")})
LEFT JOIN (SELECT request_id AS standard_id FROM ({REPEAT_REQUESTS})) ON standard_id = request_id
"""

REPORT_ROW_ORDER = f"""
SELECT report_date, request_id,
       rank() OVER (
           PARTITION BY report_date ORDER BY product_id, last_key, first_key, micros DESC
       ) AS sort_rank
FROM ({repeats(ALL_REPORT_DATES)})
"""

REPORT_APPEARANCES = f"""
SELECT request_id, min(report_date) AS first_report_date, max(report_date) AS last_report_date,
       count(*) AS report_count, max(group_size) AS largest_group_size,
       min(report_date - created_date)::INTEGER AS days_to_first_report
FROM ({repeats(ALL_REPORT_DATES)}) GROUP BY request_id
"""

_REPEAT_COUNT_AGGREGATES = f"count(*) AS repeat_count, count(DISTINCT ({_PERSON_KEY_SQL}, product_key)) AS group_count"

DETECTION_FUNNEL = f"""
SELECT report_date, lookback_count, named_count, coalesce(candidate_count, 0) AS candidate_count,
       coalesce(repeat_count, 0) AS repeat_count, coalesce(group_count, 0) AS group_count
FROM (
    SELECT report_date, count(*) AS lookback_count,
           count(*) FILTER (first_name <> '' AND last_name <> '') AS named_count
    FROM ({ALL_REPORT_DATES}) JOIN requests ON {in_lookback("epoch_us(created_at)", "report_date")}
    GROUP BY report_date
)
LEFT JOIN (
    SELECT report_date, count(*) AS candidate_count FROM ({candidates(ALL_REPORT_DATES)}) GROUP BY ALL
) USING (report_date)
LEFT JOIN (
    SELECT report_date, {_REPEAT_COUNT_AGGREGATES} FROM ({repeats(ALL_REPORT_DATES)}) GROUP BY ALL
) USING (report_date)
"""

LOOKBACK_SENSITIVITY = " UNION ALL ".join(
    f"""
    SELECT {lookback_days} AS lookback_days, {max_gap_days} AS max_gap_days, *
    FROM (SELECT count(*) AS candidate_count FROM ({candidates(SINGLE_REPORT_DATE, lookback_days, max_gap_days)}))
    POSITIONAL JOIN (SELECT {_REPEAT_COUNT_AGGREGATES} FROM ({repeats(SINGLE_REPORT_DATE, lookback_days, max_gap_days)}))
    """
    for lookback_days, max_gap_days in (
        (7, 2),
        (7, 7),
        (30, 7),
        (30, 30),
        (60, 60),
        (90, 90),
    )
)

LARGEST_REQUEST_GROUPS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, min(id)))::INTEGER AS size_rank,
       {_PERSON_KEY_SQL}, product_id, count(*) AS request_count,
       count(DISTINCT facility_id) AS facility_count, count(DISTINCT created_date) AS day_count
FROM ({NAMED_REQUESTS}) GROUP BY {_PERSON_KEY_SQL}, product_id QUALIFY size_rank <= 100
"""
