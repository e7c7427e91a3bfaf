"""Synthetic source tables with a high rate of edge cases.

Persons, facilities and barcodes have low cardinality, so group keys collide. Timestamps fall on or
near midnight and noon, patches include ties and duplicates, some foreign keys are orphaned, and
documents vary in structure, with some deliberately malformed. The data is skewed: one person has
about a third of the requests, and one request has about a third of the patches.
"""

import json
import random
from datetime import date, timedelta

from repeatscan.settings import TRANSFER_ENDPOINT
from tests.support import PRODUCTS, parse_utc

_FIRST_NAMES = ["Ann", "ANN", "Anna", "Lee", " ", "Zoë", "𠮷子", "𠮷", "", None]
_LAST_NAMES = ["Lee", "lee", "Le", "Ann", 'O"Neil, \\\r\nJr', "", None]
_BIRTH_DATES = [date(1980, 5, 17)] * 3 + [date(1900, 1, 1), None]
_BARCODES = ["007", "7", "A1", "B2", 'C,"3"', "", None] + [
    f"K{number}" for number in range(12)
]
_FLOWS = ["emr", "EMR", "_emr ", "paper_form", "two  words_", "_", "", None]
_FACILITIES = [1, 1, 1, 2, 3, 4, -1, 99, None]
_TESTS = ["a", "a", "a", "b", "B", "", "a;b", 7, None]
_START = parse_utc("2023-12-29 00:00")


def _random_timestamp(rng):
    half_days = rng.choice([6, 7, 66, 67, 68, rng.randrange(100), rng.randrange(100)])
    return _START + timedelta(
        hours=12 * half_days, microseconds=rng.choice([0, 0, 1, -1, 10**9])
    )


def _random_request(rng, number):
    person = {
        "first_name": rng.choice(_FIRST_NAMES),
        "last_name": rng.choice(_LAST_NAMES),
        "dob": rng.choice(_BIRTH_DATES),
        "product_id": rng.choice([1, 1, 1, 2, 2, 2, 3, 4, 5, 6, 77, None]),
    }
    placeholder = {
        "first_name": "Test",
        "last_name": "Patient",
        "dob": None,
        "product_id": 2,
    }
    return {
        "id": number * 3,
        "uuid": f"u{number // 2 if number < 20 else number}",
        **(placeholder if number % 3 == 0 else person),
        "facility_id": rng.choice(_FACILITIES),
        "created_at": _random_timestamp(rng),
        "accession_id": rng.choice([f"AC{number}", " padded ", "", None]),
        "requisition_number": rng.choice(
            [f"RQ{number // 2}", "7", "", None, None, None]
        ),
        "barcode": rng.choice([rng.choice(_BARCODES), f"own{number}"]),
        "order_flow": rng.choice(_FLOWS),
    }


def _random_document(rng):
    def random_sub_product():
        entry = {
            "test_offering_name": rng.choice(_TESTS),
            "test_status": rng.choice("xy"),
        }
        return rng.choice(
            [entry] * 8 + [{"test_status": True}, {**entry, "test_status": None}, 1]
        )

    def maybe_corrupt(value):
        return rng.choice([value] * 8 + [None, "text", [], {}])

    fields = {
        "order_product": {
            "sub_products": maybe_corrupt(
                [random_sub_product() for _ in range(rng.randrange(3))]
            )
        },
        "specimen": {
            "barcode": rng.choice([*_BARCODES, 7]),
            "collection_date": rng.choice(["2024-01-05", "1/5/2024", None]),
        },
        "external_identifiers": {"raw_panel_code": rng.choice(["P^1", "é", 12, None])},
        "status": {"display_name": rng.choice(["New", "New", "Closed", "", None])},
        "Status": {"display_name": "wrong case"},
        "undo": {"specimen": {"barcode": "nested"}, "a.b": 1},
        "undo.a": {"b": 1.5},
    }
    text = json.dumps(
        {name: maybe_corrupt(fields[name]) for name in fields if rng.random() < 0.35}
    )
    escaped = text.replace("specimen", "\\u0073pecimen").replace("_", "\\u005f")
    invalid = [
        text[:-1],
        text + " x",
        text + text,
        text.replace('"', "'"),
        "",
        "null",
        "[]",
        None,
    ]
    return rng.choice([text] * 7 + [escaped, rng.choice(invalid)])


def _patches(rng, request_ids):
    hot_request_id = request_ids[2]
    patches = []
    for number in range(1800):
        request_id = (
            hot_request_id if number % 3 == 0 else rng.choice([*request_ids, -5])
        )
        patch = {
            "request_id": request_id,
            "created_at": None if number % 19 == 0 else _random_timestamp(rng),
            "created_by_id": rng.choice([1, 1, 2, 3, 404, None]),
            "created_by_endpoint": rng.choice(
                [
                    TRANSFER_ENDPOINT,
                    TRANSFER_ENDPOINT,
                    TRANSFER_ENDPOINT[:-1],
                    "/edit/",
                    None,
                ]
            ),
            "data": _random_document(rng),
        }
        patches += [patch] * rng.choice([1] * 9 + [2])
    rng.shuffle(patches)
    return [{"id": number * 2, **patch} for number, patch in enumerate(patches)]


def generate_edge_case_tables(seed=7):
    """Generate rows for the twelve source tables and the auxiliary tables."""
    rng = random.Random(seed)
    sources = _generate_sources(rng)
    requests = [*sources["requests"], {"id": 10**6, "created_at": None}]
    return {
        **sources,
        "request_arrivals": _generate_arrivals(rng, requests, "request_id"),
        "patch_arrivals": _generate_arrivals(rng, sources["patches"], "patch_id"),
        "chart_audit": [
            {"request_id": request["id"], "chart_id": rng.randrange(12)}
            for request in [*rng.sample(requests[:-1], 300), requests[-1]]
        ],
    }


def _generate_arrivals(rng, rows, id_column):
    """Generate arrival times: mostly on time, otherwise early or late (near 06:00) or missing."""
    arrivals = []
    for row in rng.sample(rows, len(rows) - 20):
        created_at = row["created_at"] or _random_timestamp(rng)
        cutoff = created_at.replace(hour=6, minute=0, second=0, microsecond=0)
        delay = timedelta(
            days=rng.choice([-2, 1, 1, 3, 35]), microseconds=rng.choice([-1, 0])
        )
        arrivals.append(
            {
                id_column: row["id"],
                "arrived_at": rng.choice([*[created_at] * 9, cutoff + delay]),
            }
        )
    return arrivals


def _generate_sources(rng):
    requests = [_random_request(rng, number) for number in range(1, 901)]
    uuids = [request["uuid"] for request in requests]
    return {
        "requests": requests,
        "patches": _patches(rng, [request["id"] for request in requests]),
        "users": [
            {"id": 1, "email": "Ünal@lab.example"},
            {"id": 2, "email": ""},
            {"id": 3},
        ],
        "products": PRODUCTS,
        "facilities": [
            {
                "id": 1,
                "external_id": "F1",
                "name": 'A, "B"',
                "emr_enabled_on": date(2020, 2, 29),
            },
            {"id": 2, "name": "No code"},
            {"id": 3, "external_id": ""},
            {"id": 4, "external_id": "F4", "name": ""},
            {"id": -1, "external_id": "none", "name": "Walk-in"},
        ],
        "external_ids": [
            {"object_id": object_id, "type_id": type_id, "external_id": external_id}
            for object_id, type_id, external_id in [
                (1, 1, "b"),
                (1, 1, "B"),
                (1, 1, "b"),
                (1, 1, "z,a"),
                (2, 2, "other type"),
                (2, 9, "unknown type"),
                (3, 1, "c"),
                (99, 1, "deleted facility"),
            ]
        ],
        "object_types": [
            {"id": 1, "app_label": "healthcare", "model": "clinic"},
            {"id": 2, "app_label": "Healthcare", "model": "clinic"},
        ],
        "facility_vendors": [
            {"facility_id": facility_id, "vendor_id": vendor_id}
            for facility_id, vendor_ids in {
                1: [1, 1, 2, 3],
                2: [4],
                3: [None, 9],
                99: [1],
            }.items()
            for vendor_id in vendor_ids
        ],
        "emr_vendors": [
            {"id": number, "name": name}
            for number, name in enumerate(["é", "Z", "Z", None], 1)
        ],
        "lab_orders": [
            {"id": number, "request_uuid": rng.choice([*uuids, *["gone", None] * 20])}
            for number in range(600)
        ],
        "kits": [
            {"id": number, "order_id": rng.randrange(620)} for number in range(700)
        ],
        "samples": [{"kit_id": rng.randrange(720)} for _ in range(800)],
    }
