"""DuckDB SQL equivalents of ``queries.reports``, composed from full-table queries."""

from repeatscan.queries import enrichment_sql as facts
from repeatscan.queries import history_sql as history
from repeatscan.queries.detection_sql import repeats
from repeatscan.queries.shared_sql import SINGLE_REPORT_DATE, dates_between


def report(dates_sql: str, days: int = 30, keep_ties: bool = True) -> str:
    """Build SQL selecting ``report_date`` and the raw report columns for dates in ``dates_sql``."""
    latest_queries = (
        history.LATEST_SPECIMEN,
        history.LATEST_PANEL_CODE,
        history.LATEST_STATUS,
    )
    specimens, panel_codes, statuses = (
        latest_queries if keep_ties else map(history.newest_one, latest_queries)
    )
    return f"""
    SELECT report_date, first_name AS patient_first_name, last_name AS patient_last_name,
           dob AS patient_dob, r.id, accession_id, requisition_number, barcode, created_at,
           facility_id AS clinic_id, f.external_id AS clinic_external_id,
           external_id_list AS salesforces, f.name AS clinic_name,
           barcode_volume AS clinic_barcode_volume, emr_enabled_on AS clinic_emr_enabled_on,
           creator_email AS created_by_id, vendor_list AS vendors, product_id, product_name,
           tests AS test_offering_names, statuses AS test_statuses, order_flow,
           transfer_count AS tkpc, order_sample_count, converted,
           specimen_barcode AS speciman_barcode, specimen_collection_date, raw_panel_code, status
    FROM ({repeats(dates_sql, days, days)}) r
    JOIN ({history.REQUEST_PATCH_SUMMARY}) USING (request_id)
    JOIN ({facts.REQUEST_SAMPLE_COUNTS}) USING (request_id)
    LEFT JOIN ({specimens}) USING (request_id)
    LEFT JOIN ({panel_codes}) USING (request_id)
    LEFT JOIN ({statuses}) USING (request_id)
    LEFT JOIN ({facts.barcode_volumes_sql(dates_sql, days)}) USING (facility_id, report_date)
    LEFT JOIN ({facts.FACILITY_EXTERNAL_IDS}) USING (facility_id)
    LEFT JOIN ({facts.FACILITY_VENDOR_LISTS}) USING (facility_id)
    LEFT JOIN facilities f ON f.id = r.facility_id
    LEFT JOIN lab_orders ON request_uuid = r.uuid
    """


def sheets(dates_sql: str) -> str:
    """Build SQL selecting the formatted sheet rows for dates in ``dates_sql``."""
    return f"""
    SELECT r.* EXCLUDE (patient_first_name, patient_last_name, clinic_id, salesforces) REPLACE (
        request_link AS id, barcode_link AS barcode, created_at_utc AS created_at,
        facility_link AS clinic_external_id, crm_link AS clinic_name,
        flow_label AS order_flow, converted_label AS converted
    )
    FROM ({report(dates_sql)}) r
    JOIN ({facts.REQUEST_LINK_CELLS}) links ON links.request_id = r.id
    JOIN ({facts.REQUEST_DISPLAY_LABELS}) labels ON labels.request_id = r.id
    """


def _drop_report_date_sql(query: str) -> str:
    return f"SELECT * EXCLUDE (report_date) FROM ({query})"


DAILY_REPORT = _drop_report_date_sql(report(SINGLE_REPORT_DATE))
EXTENDED_RANGE_REPORT = _drop_report_date_sql(report(SINGLE_REPORT_DATE, days=90))
DAILY_REPORT_WITHOUT_TIES = _drop_report_date_sql(
    report(SINGLE_REPORT_DATE, keep_ties=False)
)

DAILY_REPORT_SHEET = _drop_report_date_sql(sheets(SINGLE_REPORT_DATE))
MONTHLY_REPORT_SHEETS = sheets(dates_between("2024-01-01", "2024-01-31"))
MONTH_TO_DATE_SHEETS = sheets(dates_between("2024-02-01", "2024-02-14"))

DAILY_REPORT_PLAIN_VIEW = f"""
SELECT r.* EXCLUDE (clinic_id, salesforces) REPLACE (
    first_initial AS patient_first_name, last_initial AS patient_last_name, id::VARCHAR AS id,
    created_at_utc AS created_at, flow_label AS order_flow, converted_label AS converted,
    if(clinic_id >= 0, clinic_external_id, NULL) AS clinic_external_id
)
FROM ({DAILY_REPORT}) r JOIN ({facts.REQUEST_DISPLAY_LABELS}) ON request_id = r.id
"""
