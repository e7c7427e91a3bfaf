"""Table-driven tests for the two repeat detection passes."""

from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import col

from repeatscan.operators.detection import (
    REPEAT_COLUMNS,
    find_repeats,
    find_and_regroup_candidates,
)
from repeatscan.operators.follow_ups import Timeline
from repeatscan.queries.detection_sql import repeats
from repeatscan.queries.shared_sql import ALL_REPORT_DATES
from repeatscan.settings import RepeatRule
from repeatscan.sources.tables import read_tables
from tests.support import (
    PRODUCTS,
    REPORT_DATE,
    assert_matches_sql,
    assert_same_rows,
    make_patch_document,
    patch,
    request,
    table,
    collect_tuples,
)

NO, REPEAT = "no candidate", "repeat"
EARLIER = "2024-01-20 10:00"
TODAY = "2024-01-31 10:00"


@dataclass
class CaseRequest:
    """A request in a test case, with its expected outcome on the report date."""

    created_at: str
    outcome: str
    values: dict = field(default_factory=dict)
    tests: str | None = None


def pair(outcome, first=None, second=None):
    return [
        CaseRequest(EARLIER, outcome, first or {}),
        CaseRequest(TODAY, outcome, second or first or {}),
    ]


def panel(created_at, outcome, tests=None, product_id=2):
    return CaseRequest(created_at, outcome, {"product_id": product_id}, tests)


CASES = {
    "the start of the look-back is outside": [
        CaseRequest("2024-01-01", NO),
        CaseRequest(TODAY, NO),
    ],
    "a microsecond later is inside": [
        CaseRequest("2024-01-01 00:00:00.000001", REPEAT),
        CaseRequest(TODAY, REPEAT),
    ],
    "the next midnight is outside": [
        CaseRequest(TODAY, NO),
        CaseRequest("2024-02-01", NO),
    ],
    "a single request is no repeat": [CaseRequest(TODAY, NO)],
    "the newest must be on the date": [
        CaseRequest(EARLIER, NO),
        CaseRequest("2024-01-30 23:59", NO),
    ],
    "a double submission counts twice": [
        CaseRequest(TODAY, REPEAT),
        CaseRequest(TODAY, REPEAT),
    ],
    "a null name is dropped": pair(NO, {"first_name": None}),
    "an empty name is dropped": pair(NO, {"first_name": ""}),
    "a blank name stays": pair(REPEAT, {"first_name": " "}),
    "case plays no part": pair(REPEAT, {"first_name": "ÉЖ"}, {"first_name": "éж"}),
    "padding makes another person": pair(
        NO, {"first_name": "Ann"}, {"first_name": "Ann "}
    ),
    "accents are not normalised": pair(
        NO, {"first_name": "\u00e9"}, {"first_name": "e\u0301"}
    ),
    "null birth dates group together": pair(REPEAT, {"dob": None}),
    "the birth date is part of the person": [
        CaseRequest(EARLIER, NO),
        CaseRequest(TODAY, NO, {"dob": None}),
    ],
    "a gap of 30.5 days is too long": [
        CaseRequest("2024-01-01 01:00", NO),
        CaseRequest("2024-01-31 13:00", NO),
    ],
    "a gap just under that is not": [
        CaseRequest("2024-01-01 01:00", REPEAT),
        CaseRequest("2024-01-31 12:59:59.999999", REPEAT),
    ],
    "a dropped newest request passes only the first pass": [
        CaseRequest("2024-01-01 00:00:01", "not_on_date"),
        CaseRequest("2024-01-01 02:00", "not_on_date"),
        CaseRequest("2024-01-31 23:00", NO),
    ],
    "of two tied requests the lower id has the gap": [
        CaseRequest("2024-01-01 01:00", REPEAT),
        CaseRequest("2024-01-31 23:00", NO),
        CaseRequest("2024-01-31 23:00", REPEAT),
    ],
    "a predecessor outside the look-back makes no gap": [
        CaseRequest("2023-11-05 10:00", NO),
        *pair(REPEAT),
    ],
    "an unknown product is dropped": pair("unknown_product", {"product_id": 77}),
    "a null product is dropped": pair("unknown_product", {"product_id": None}),
    "products of one name are apart in the first pass": pair(
        NO, {"product_id": 1}, {"product_id": 3}
    ),
    "panels match on sorted tests": [
        panel(EARLIER, REPEAT, "ab"),
        panel(TODAY, REPEAT, "ba"),
    ],
    "panels with other tests do not": [
        panel(EARLIER, "alone", "a"),
        panel(TODAY, "alone", "b"),
    ],
    "the newest panel of equal tests must be on the date": [
        panel(EARLIER, "not_on_date", "a"),
        panel(EARLIER, "not_on_date", "a"),
        panel(TODAY, "alone", "b"),
    ],
    "panels without tests group across products": [
        panel(EARLIER, REPEAT),
        panel(TODAY, "alone", "a"),
        panel(EARLIER, "alone", "a", product_id=4),
        panel(TODAY, REPEAT, product_id=4),
    ],
    "the slug must match exactly": [
        panel(EARLIER, REPEAT, "a", product_id=6),
        panel(TODAY, REPEAT, "b", product_id=6),
    ],
}


def get_request_ids(case):
    return [
        100 * list(CASES).index(case) + offset for offset in range(len(CASES[case]))
    ]


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run detection once for all cases, isolating each by using its name as the last name."""
    requests, patches = [], []
    for case, rows in CASES.items():
        for request_id, row in zip(get_request_ids(case), rows):
            requests.append(
                request(request_id, row.created_at, last_name=case, **row.values)
            )
            if row.tests:
                patches.append(
                    patch(request_id, request_id, make_patch_document(*row.tests))
                )
    regrouped_df = find_and_regroup_candidates(
        table(spark, "requests", requests),
        table(spark, "patches", patches),
        table(spark, "products", PRODUCTS),
        [REPORT_DATE],
    )
    return dict(collect_tuples(regrouped_df.fillna(REPEAT), "request_id", "rejection"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "requests", "patches", "products")


@pytest.mark.parametrize("case", CASES)
def test_detection_outcome(outcomes, case):
    assert [outcomes.get(request_id, NO) for request_id in get_request_ids(case)] == [
        row.outcome for row in CASES[case]
    ]


@pytest.mark.parametrize(("lookback", "gap"), [(1, 0), (7, 0), (7, 2), (10, 40)])
def test_all_dates_in_one_job_match_per_date_sql(awkward, awkward_dir, lookback, gap):
    sql = f"SELECT {', '.join(REPEAT_COLUMNS)} FROM ({repeats(ALL_REPORT_DATES, lookback, gap)})"
    assert_matches_sql(
        find_repeats(*awkward, rule=RepeatRule(lookback, gap)), awkward_dir, sql
    )


@pytest.mark.parametrize("rule", [RepeatRule(), RepeatRule(2, 0)])
def test_non_contiguous_dates_return_only_requested_dates(awkward, rule):
    dates = [
        "2024-01-01",
        "2024-01-04",
        "2024-01-20",
        "2024-01-31",
        "2024-02-02",
        "2024-01-31",
    ]
    is_requested_date = col("report_date").cast("string").isin(dates)
    expected_df = find_repeats(*awkward, rule=rule).filter(is_requested_date)
    assert_same_rows(find_repeats(*awkward, dates, rule), expected_df)


def test_empty_date_list_returns_no_rows(awkward):
    assert find_repeats(*awkward, []).count() == 0


def test_refined_slug_is_configurable(spark):
    inputs = (
        table(spark, "requests", [request(1), request(2)]),
        table(
            spark,
            "patches",
            [
                patch(1, 1, make_patch_document("a")),
                patch(2, 2, make_patch_document("b")),
            ],
        ),
        table(spark, "products", PRODUCTS),
    )
    assert find_repeats(*inputs).count() == 2
    assert find_repeats(*inputs, rule=RepeatRule(refined_slug="screen")).count() == 0


def test_placeholder_names_are_excluded_from_repeats_and_follow_ups(awkward):
    rule = RepeatRule(placeholder_names=(("TEST", "patient"),))
    is_real_name = col("first_key") != "test"
    unfiltered_df = find_repeats(*awkward, [REPORT_DATE], keep=["first_key"])
    assert unfiltered_df.filter(~is_real_name).count() > 0
    assert_same_rows(
        find_repeats(*awkward, [REPORT_DATE], rule, keep=["first_key"]),
        unfiltered_df.filter(is_real_name),
    )
    assert Timeline(awkward[0], rule).follow_ups().filter(~is_real_name).count() == 0
