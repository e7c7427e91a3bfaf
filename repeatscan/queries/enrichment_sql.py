"""DuckDB reference SQL for ``queries.enrichment``."""

from repeatscan.queries.history_sql import REQUEST_PATCH_SUMMARY
from repeatscan.queries.shared_sql import (
    ALL_REPORT_DATES,
    NAMED_REQUESTS,
    SINGLE_REPORT_DATE,
    in_lookback,
)

FACILITY_EXTERNAL_IDS = """
SELECT object_id AS facility_id,
       string_agg(DISTINCT external_id, ',' ORDER BY external_id) AS external_id_list
FROM external_ids
WHERE type_id IN (SELECT id FROM object_types WHERE app_label = 'healthcare' AND model = 'clinic')
  AND object_id IN (SELECT id FROM facilities)
GROUP BY object_id
"""

FACILITY_VENDOR_LISTS = """
SELECT facility_id, string_agg(DISTINCT name, ',' ORDER BY name) AS vendor_list
FROM facility_vendors JOIN emr_vendors ON id = vendor_id GROUP BY facility_id
"""


def barcode_volumes_sql(dates_sql: str, lookback_days: int = 30) -> str:
    """Build the SQL for each facility's barcode volume on the dates returned by ``dates_sql``."""
    return f"""
    SELECT facility_id, report_date, count(DISTINCT [barcode]) AS barcode_volume
    FROM ({dates_sql}) JOIN ({NAMED_REQUESTS}) ON {in_lookback("micros", "report_date", lookback_days)}
    WHERE facility_id IS NOT NULL GROUP BY ALL
    """


FACILITY_BARCODE_VOLUME = f"SELECT facility_id, barcode_volume FROM ({barcode_volumes_sql(SINGLE_REPORT_DATE)})"

ROLLING_BARCODE_VOLUME = f"""
SELECT v.* FROM ({barcode_volumes_sql(ALL_REPORT_DATES)}) v
SEMI JOIN ({NAMED_REQUESTS}) n ON n.facility_id = v.facility_id AND n.created_date = v.report_date
"""

REQUEST_SAMPLE_COUNTS = """
SELECT r.id AS request_id, count(o.id) > 0 AS converted, count(DISTINCT o.id) AS order_count,
       nullif(count(o.id), 0) AS order_sample_count, count(s.kit_id) AS actual_sample_count
FROM requests r
LEFT JOIN lab_orders o ON o.request_uuid = r.uuid
LEFT JOIN kits k ON k.order_id = o.id
LEFT JOIN samples s ON s.kit_id = k.id
GROUP BY r.id
"""


def _link(base_url: str, target: str, label: str) -> str:
    return f"""'=HYPERLINK("{base_url}' || {target} || '", "' || {label} || '")'"""


_ACCOUNT_ID = "string_split(external_id_list, ',')[-1]"

REQUEST_LINK_CELLS = f"""
SELECT r.id AS request_id,
       {_link("https://desk.example/request/", "r.id", "r.id")} AS request_link,
       CASE WHEN f.id >= 0 THEN {_link("https://desk.example/facility/", "f.id", "f.external_id")}
       END AS facility_link,
       CASE WHEN external_id_list IS NULL THEN f.name
            ELSE {_link("https://crm.example/", _ACCOUNT_ID, "f.name")} END AS crm_link,
       {_link("https://desk.example/search/?q=", "barcode", "barcode")} AS barcode_link
FROM requests r
LEFT JOIN facilities f ON f.id = r.facility_id
LEFT JOIN ({FACILITY_EXTERNAL_IDS}) x ON x.facility_id = f.id
"""

REQUEST_DISPLAY_LABELS = r"""
SELECT id AS request_id, left(first_name, 1) AS first_initial, left(last_name, 1) AS last_initial,
       make_timestamp(epoch_us(created_at)) AS created_at_utc,
       CASE WHEN order_flow <> '' THEN coalesce(array_to_string([
           upper(word[1]) || lower(word[2:])
           FOR word IN string_split_regex(order_flow, '[_\s\pZ]') IF word <> ''
       ], ' '), '') END AS flow_label,
       if(EXISTS (FROM lab_orders WHERE request_uuid = uuid), 'converted', 'not converted')
           AS converted_label
FROM requests
"""

REQUEST_HIGHLIGHTS = f"""
SELECT request_id,
       if(flow_label = 'Emr', '#a6fcff', 'white') AS flow_color,
       if(transfer_count > 0, '#ffa6b2', '#a6ffb3') AS transfer_color,
       if(converted, '#ffb52b', '#ffe8ff') AS converted_color,
       if(order_sample_count = 1, '#a6ffb3', '#ffa6b2') AS sample_color
FROM ({REQUEST_DISPLAY_LABELS})
JOIN ({REQUEST_PATCH_SUMMARY}) USING (request_id)
JOIN ({REQUEST_SAMPLE_COUNTS}) USING (request_id)
"""
