"""Test report contents, row ordering and display formatting."""

import colorsys
import re
from collections import Counter
from datetime import date, datetime

import pytest

from repeatscan.functions.colors import BLUE, GREEN, ORANGE, PINK, RED, WHITE
from repeatscan.functions.documents import InvalidDocumentError
from repeatscan.operators.display import tokenize_names
from repeatscan.plans.report import REPORT_SCHEMA, as_report_rows, build_report
from repeatscan.plans.sheets import present, build_row_colors
from repeatscan.queries.detection_sql import REPORT_ROW_ORDER
from repeatscan.queries.enrichment import name_tokens
from repeatscan.queries.reports import daily_report, daily_report_plain_view
from repeatscan.session import NAME_SALT_SETTING
from repeatscan.settings import (
    TRANSFER_ENDPOINT,
    DisplaySettings,
    LinkAddresses,
    ReportSettings,
)
from tests.support import (
    REPORT_DATE,
    parse_utc,
    make_patch_document,
    patch,
    records,
    request,
    run_sql,
    session_settings,
    sources,
    table,
    collect_tuples,
    with_status,
)

# Dummy value for tests only.
SALT = "test salt"


@pytest.fixture(scope="module")
def lab(spark):
    """Build sources where request 1 matches no lookups, 2 matches all, and 3 is not a repeat."""
    document = {
        **make_patch_document("b", "a"),
        **with_status("New"),
        "specimen": {"barcode": "S1", "collection_date": "1/30/2024"},
        "external_identifiers": {"raw_panel_code": "P^1"},
    }
    details = {"accession_id": "AC2", "requisition_number": "RQ2", "order_flow": "EMR"}
    return sources(
        spark,
        requests=[
            request(1, "2024-01-20 09:00"),
            request(
                2, "2024-01-31 01:02:03.000004", facility_id=7, barcode="007", **details
            ),
            request(3, first_name="Bo", facility_id=7),
        ],
        patches=[
            patch(1, 2, document, created_by_id=5),
            # Two intentionally truncated JSON documents.
            patch(2, 2, "{", created_by_endpoint=TRANSFER_ENDPOINT),
            patch(3, 3, "{"),
        ],
        users=[{"id": 5, "email": "desk@lab.example"}],
        facilities=[
            {
                "id": 7,
                "external_id": "F7",
                "name": "Hill",
                "emr_enabled_on": REPORT_DATE,
            }
        ],
        external_ids=[
            {"object_id": 7, "type_id": 1, "external_id": code} for code in "BAA"
        ],
        object_types=[{"id": 1, "app_label": "healthcare", "model": "clinic"}],
        facility_vendors=[{"facility_id": 7, "vendor_id": 1}],
        emr_vendors=[{"id": 1, "name": "Charts"}],
        lab_orders=[{"id": 1, "request_uuid": "u2"}],
        kits=[{"id": 1, "order_id": 1}, {"id": 2, "order_id": 1}],
        samples=[{"kit_id": 1}, {"kit_id": 1}],
    )


@pytest.fixture(scope="module")
def report(lab):
    return build_report(lab, [REPORT_DATE])


@pytest.fixture(scope="module")
def rows(spark, report):
    return spark.createDataFrame(report.rows.toArrow(), report.rows.schema)


def test_report_row_contains_all_fields(rows):
    assert rows.schema.simpleString() == REPORT_SCHEMA.simpleString()
    assert records(rows)[0] == {
        "report_date": REPORT_DATE,
        "patient_first_name": "Ann",
        "patient_last_name": "Lee",
        "patient_dob": date(1980, 5, 17),
        "id": 2,
        "accession_id": "AC2",
        "requisition_number": "RQ2",
        "barcode": "007",
        "created_at": parse_utc("2024-01-31 01:02:03.000004"),
        "clinic_id": 7,
        "clinic_external_id": "F7",
        "salesforces": "A,B",
        "clinic_name": "Hill",
        "clinic_barcode_volume": 2,
        "clinic_emr_enabled_on": REPORT_DATE,
        "created_by_id": "desk@lab.example",
        "vendors": "Charts",
        "product_id": 1,
        "product_name": "Screen",
        "test_offering_names": "a;b",
        "test_statuses": "ordered;ordered",
        "order_flow": "EMR",
        "tkpc": 1,
        "order_sample_count": 3,
        "converted": True,
        "speciman_barcode": "S1",
        "specimen_collection_date": "1/30/2024",
        "raw_panel_code": "P^1",
        "status": "New",
    }


def test_rows_without_lookup_matches_are_preserved(rows):
    columns = [
        "id",
        "tkpc",
        "converted",
        "order_sample_count",
        "clinic_barcode_volume",
        "status",
    ]
    assert collect_tuples(rows, *columns)[1:] == [(1, 0, False, None, None, None)]


def test_invalid_candidate_documents_are_counted_or_raise_in_strict_mode(lab, report):
    assert report.invalid_documents == 1
    with pytest.raises(InvalidDocumentError):
        build_report(lab, [REPORT_DATE], ReportSettings(strict_json=True))


def test_invalid_report_date_is_rejected(lab):
    with pytest.raises(ValueError, match="2024-02-30"):
        build_report(lab, ["2024-02-30"])


def test_tied_patches_and_multiple_orders_fan_out_rows(spark):
    document = {"specimen": {}, **with_status("New")}
    tied_sources = sources(
        spark,
        requests=[request(1), request(2)],
        patches=[patch(1, 1, document), patch(2, 1, document)],
        lab_orders=[{"id": i, "request_uuid": "u1"} for i in range(3)],
    )
    row_counts = Counter(
        collect_tuples(
            build_report(tied_sources, [REPORT_DATE]).rows, "id", "order_sample_count"
        )
    )
    assert row_counts == {(1, 3): 2 * 2 * 3, (2, None): 1}


@pytest.mark.parametrize("query", [daily_report, daily_report_plain_view])
def test_rows_are_sorted_in_report_order(spark, awkward_dir, query):
    sql = f"FROM ({REPORT_ROW_ORDER}) WHERE report_date = '{REPORT_DATE}'"
    ranked = run_sql(awkward_dir, sql).to_pylist()
    rank_by_request = {row["request_id"]: row["sort_rank"] for row in ranked}
    ranks = [
        rank_by_request[int(row["id"])] for row in records(query(spark, awkward_dir))
    ]
    assert ranks == sorted(ranks) and len(set(ranks)) > 50


def test_sheet_formats_links_and_labels_and_omits_patient_names(rows):
    addresses = LinkAddresses("r/", "f/", "b?q=", "a/")
    matched, unmatched = records(
        present(rows, DisplaySettings(addresses=addresses)).drop("report_date")
    )
    assert len(matched) == 24 and "Ann" not in str(matched)
    assert matched["id"] == '=HYPERLINK("r/2", "2")'
    assert matched["clinic_external_id"] == '=HYPERLINK("f/7", "F7")'
    assert matched["clinic_name"] == '=HYPERLINK("a/B", "Hill")'
    assert matched["barcode"] == '=HYPERLINK("b?q=007", "007")'
    assert matched["created_at"] == datetime(2024, 1, 31, 1, 2, 3, 4)
    assert (matched["order_flow"], matched["converted"]) == ("Emr", "converted")
    assert (unmatched["order_flow"], unmatched["converted"]) == (None, "not converted")
    assert unmatched["barcode"] is None and unmatched["clinic_name"] is None


def test_links_and_names_are_separate_settings(rows):
    linked = records(present(rows, DisplaySettings(show_names=True)))[0]
    assert (linked["patient_first_name"], linked["id"][0]) == ("A", "=")
    plain = records(present(rows, DisplaySettings(links=False)))[0]
    assert (plain.get("patient_first_name"), plain["id"], plain["barcode"]) == (
        None,
        "2",
        "007",
    )


def test_same_name_rows_share_background_and_cells_are_highlighted(rows):
    matched, unmatched = collect_tuples(
        build_row_colors(rows, SALT).drop("report_date", "request_id")
    )
    assert matched[0] == unmatched[0]
    assert (matched[1:], unmatched[1:]) == (
        (BLUE, RED, ORANGE, RED),
        (WHITE, GREEN, PINK, RED),
    )


def test_requests_convert_to_report_rows_and_can_be_colored_by_initials(spark):
    rows = as_report_rows(
        table(spark, "requests", [request(1), request(2, first_name="al")])
    )
    assert rows.schema.simpleString() == REPORT_SCHEMA.simpleString()
    assert collect_tuples(rows, "patient_first_name", "status") == [
        ("Ann", None),
        ("al", None),
    ]
    for by_initials, color_count in [(False, 2), (True, 1)]:
        colors = build_row_colors(
            rows, SALT, DisplaySettings(color_by_initials=by_initials)
        )
        assert len(set(collect_tuples(colors, "name_color"))) == color_count


def test_tokens_map_one_to_one_to_names_and_colors_are_light(spark, sample_dir):
    named_requests = run_sql(
        sample_dir, "FROM requests WHERE first_name <> '' AND last_name <> ''"
    )
    name_by_request = {
        r["id"]: (r["first_name"] + r["last_name"]).lower()
        for r in named_requests.to_pylist()
    }
    name_counts = Counter(name_by_request.values())
    tokens = records(name_tokens(spark, sample_dir, salt=SALT))

    assert sorted(row["request_id"] for row in tokens) == sorted(name_by_request)
    assert all(
        row["name_count"] == name_counts[name_by_request[row["request_id"]]]
        for row in tokens
    )
    assert len({row["token"] for row in tokens}) == len(name_counts)
    assert len(
        {(name_by_request[r["request_id"]], r["token"], r["color"]) for r in tokens}
    ) == len(name_counts)
    colors = {row["color"] for row in tokens}
    assert len(colors) > 0.9 * len(name_counts)
    for color in colors:
        assert re.fullmatch("#[0-9a-f]{6}", color)
        _, lightness, _ = colorsys.rgb_to_hls(
            *(channel / 255 for channel in bytes.fromhex(color[1:]))
        )
        assert 0.70 <= lightness <= 0.99


def test_tokens_depend_on_salt(spark, awkward_dir):
    def collect_tokens(**kwargs):
        return set(collect_tuples(name_tokens(spark, awkward_dir, **kwargs), "token"))

    assert not collect_tokens(salt=SALT) & collect_tokens(salt="another")
    with session_settings(spark, {NAME_SALT_SETTING: SALT}):
        assert collect_tokens() == collect_tokens(salt=SALT)
    with pytest.raises(ValueError):
        tokenize_names(table(spark, "requests"), salt="")
