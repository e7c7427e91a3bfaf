"""DuckDB SQL equivalents of ``queries.history``."""

from repeatscan.queries.shared_sql import DOCUMENTS, TEST_ENTRIES, IS_TRANSFER


def dated_values(required_path: str, **json_paths: str) -> str:
    """Build SQL that extracts JSON values from timestamped patches containing ``required_path``."""
    select_list = ", ".join(
        f"json_extract_string(doc, '{path}') AS {alias}"
        for alias, path in json_paths.items()
    )
    return f"""
    SELECT request_id, id AS patch_id, created_at AS patched_at, {select_list}
    FROM ({DOCUMENTS}) WHERE created_at IS NOT NULL AND json_exists(doc, '{required_path}')
    """


SPECIMENS = dated_values(
    "$.specimen",
    specimen_barcode="$.specimen.barcode",
    specimen_collection_date="$.specimen.collection_date",
)
PANEL_CODES = dated_values(
    "$.external_identifiers.raw_panel_code",
    raw_panel_code="$.external_identifiers.raw_panel_code",
)
STATUSES = dated_values("$.status.display_name", status="$.status.display_name")


def _latest_with_ties_sql(values: str) -> str:
    return f"FROM ({values}) QUALIFY patched_at = max(patched_at) OVER (PARTITION BY request_id)"


def newest_one(values: str, condition: str = "true") -> str:
    """Build SQL for each request's latest patch matching ``condition``, breaking ties by max id."""
    return f"""
    FROM ({values}) WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY patched_at DESC, patch_id DESC) = 1
    """


def with_latest_state_sql(requests_sql: str, condition: str = "true") -> str:
    """Left join the latest specimen, panel code and status to a query on ``request_id``."""
    return f"""
    SELECT r.*, specimen_barcode, specimen_collection_date, raw_panel_code, status
    FROM ({requests_sql}) r
    LEFT JOIN ({newest_one(SPECIMENS, condition)}) USING (request_id)
    LEFT JOIN ({newest_one(PANEL_CODES, condition)}) USING (request_id)
    LEFT JOIN ({newest_one(STATUSES, condition)}) USING (request_id)
    """


LATEST_SPECIMEN = _latest_with_ties_sql(SPECIMENS)
LATEST_PANEL_CODE = _latest_with_ties_sql(PANEL_CODES)
LATEST_STATUS = _latest_with_ties_sql(STATUSES)

END_OF_REPORT_DATE = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"

REQUEST_STATE_AS_OF = with_latest_state_sql(
    f"SELECT id AS request_id FROM requests WHERE created_at < {END_OF_REPORT_DATE}",
    f"patched_at < {END_OF_REPORT_DATE}",
)

PATCH_TEST_ENTRIES = f"""
SELECT *, patch_id = max(patch_id) OVER (PARTITION BY request_id, test) AS is_current
FROM ({TEST_ENTRIES})
"""

REQUEST_TEST_LISTS = f"""
SELECT request_id,
       string_agg(test, ';' ORDER BY test NULLS LAST, entry_no) AS tests,
       string_agg(test_status, ';' ORDER BY test NULLS LAST, entry_no) AS statuses
FROM ({PATCH_TEST_ENTRIES}) WHERE is_current GROUP BY request_id
"""

ORIGINAL_TEST_LISTS = f"""
WITH tests AS (
    SELECT *, min(patch_id) OVER (PARTITION BY request_id) AS first_patch_id
    FROM ({TEST_ENTRIES}) WHERE test IS NOT NULL
), marked AS (
    SELECT request_id, first_patch_id, test, bool_or(patch_id = first_patch_id) AS is_original
    FROM tests GROUP BY ALL
)
SELECT request_id, first_patch_id,
       string_agg(test, ';' ORDER BY test) FILTER (is_original) AS first_tests,
       string_agg(test, ';' ORDER BY test) FILTER (NOT is_original) AS added_tests
FROM marked GROUP BY request_id, first_patch_id
"""

REQUEST_PATCH_SUMMARY = f"""
SELECT counts.*, users.email AS creator_email
FROM (
    SELECT r.id AS request_id, count(p.id) AS patch_count,
           count(*) FILTER ({IS_TRANSFER}) AS transfer_count, min(p.id) AS first_patch_id
    FROM requests r LEFT JOIN patches p ON p.request_id = r.id GROUP BY r.id
) counts
LEFT JOIN patches ON patches.id = first_patch_id
LEFT JOIN users ON users.id = patches.created_by_id
"""

STATUS_PERIODS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY patched_at, patch_id) AS place,
           row_number() OVER (PARTITION BY request_id, status ORDER BY patched_at, patch_id) AS nth
    FROM ({STATUSES})
), runs AS (
    SELECT request_id, status, min(place) AS first_place, min(patched_at) AS valid_from,
           count(*) AS patch_count
    FROM numbered GROUP BY request_id, status, place - nth
)
SELECT request_id, row_number() OVER w AS period_no, status, valid_from,
       lead(valid_from) OVER w AS valid_to, patch_count
FROM runs WINDOW w AS (PARTITION BY request_id ORDER BY first_place)
"""

MERGED_TEST_STATUSES = f"""
SELECT request_id, test, patch_id, test_status FROM ({TEST_ENTRIES}) WHERE test IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, test ORDER BY patch_id DESC, entry_no DESC) = 1
"""
