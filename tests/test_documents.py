"""Tests for patch document parsing. The malformed JSON inputs are intentional."""

import json
import random

import pytest
from pyspark.sql.functions import isnotnull

from repeatscan.functions.documents import STATUS, InvalidDocumentError
from repeatscan.operators.history import PatchHistory, parse_patches
from repeatscan.sources.patch_documents import load_documents, profile_members
from repeatscan.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    patch,
    records,
    table,
    collect_tuples,
    with_status,
)

EXPECTED_STATES = {
    None: "missing",
    "": "invalid",
    " ": "invalid",
    '{"a":': "invalid",
    '{"a":"cut': "invalid",
    "{'a':1}": "invalid",
    '{"a":1,}': "invalid",
    '{"a":NaN}': "invalid",
    '{"a":01}': "invalid",
    '{"a":1} x': "invalid",
    '{"a":1}{"a":2}': "invalid",
    '{"a":1},{"a":2}': "invalid",
    '{"a":1}]': "invalid",
    '[{"a":1}': "invalid",
    "null": "not_object",
    "[]": "not_object",
    '"{}"': "not_object",
    "7": "not_object",
    "{}": "ok",
    ' {\n"a" : 1 }\t': "ok",
}


def make_patches_df(spark, documents):
    return table(
        spark, "patches", [patch(i, i, data) for i, data in enumerate(documents)]
    )


def parse_documents(spark, column, *documents):
    rows = records(parse_patches(make_patches_df(spark, documents)).orderBy("patch_id"))
    return [row[column] for row in rows]


def test_document_must_be_single_standard_json_value(spark):
    assert (
        dict(
            zip(EXPECTED_STATES, parse_documents(spark, "doc_state", *EXPECTED_STATES))
        )
        == EXPECTED_STATES
    )


def parse_with_python(text):
    """Return a document's expected state and status, using ``json`` as the reference parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "invalid", None
    if not isinstance(document, dict):
        return "not_object", None
    status = document.get("status")
    has_status = isinstance(status, dict) and "display_name" in status
    return "ok", {"status": status["display_name"]} if has_status else None


def test_parser_matches_python_json_on_fuzzed_documents(spark):
    wide_document = {
        prefix + str(i): i for prefix in ("a", "\uff5a", "𠮷") for i in range(12)
    }
    originals = [
        '{"status": {"display_name": "a\\u00e9\\n"}, "n": [-1.5e3, 0, true, null, {}]}',
        '{"status": [1], "x": "y", "status": {"display_name": "a", "display_name": "b"}}',
        json.dumps({**wide_document, **with_status("wide")}, ensure_ascii=False),
        '[10, "]"]',
        "0",
    ]
    rng = random.Random(4)
    texts = list(originals)
    for _ in range(5000):
        text = rng.choice(originals)
        start = rng.randrange(len(text) + 1)
        replacement = rng.choice(
            [*"{}[]\",:\\/*#'-+.0eEu \t\n\f\x00\xa0\ufeff", "", "", "NaN"]
        )
        texts.append(
            text[:start] + replacement + text[start + rng.choice([0, 1, 1, 1000]) :]
        )

    parsed_df = parse_patches(make_patches_df(spark, texts)).orderBy("patch_id")
    actual = dict(
        zip(texts, collect_tuples(parsed_df, "doc_state", "workflow"), strict=True)
    )
    assert actual == {text: parse_with_python(text) for text in texts}


def test_null_field_is_distinguished_from_missing_field(spark):
    assert parse_documents(
        spark,
        "workflow",
        with_status(None),
        {"status": {}},
        {"status": "New"},
        {"status": [{"display_name": "New"}]},
        {"Status": {"display_name": "New"}},
        {"undo": with_status("New")},
    ) == [{"status": None}, None, None, None, None, None]


def test_values_of_any_type_are_parsed_as_strings(spark):
    values = [' "é"\n', 88104, True, [1], {"a": None}]
    texts = [' "é"\n', "88104", "true", "[1]", '{"a":null}']
    assert parse_documents(spark, "workflow", *map(with_status, values)) == [
        {"status": t} for t in texts
    ]


def test_duplicate_key_uses_last_value(spark):
    assert parse_documents(
        spark,
        "workflow",
        '{"status": {"display_name": "a", "display_name": "b"}}',
        '{"status": {"display_name": "a"}, "status": {}}',
    ) == [{"status": "b"}, None]


def test_entries_are_parsed_only_from_arrays(spark):
    values = [
        [1, {"test_offering_name": "a"}, None],
        [],
        {"test_offering_name": "a"},
        "[1]",
        None,
    ]
    documents = [{"order_product": {"sub_products": value}} for value in values]
    mixed_entries = [None, {"test": "a", "test_status": None}, None]
    assert parse_documents(spark, "entries", *documents) == [
        mixed_entries,
        [],
        None,
        None,
        None,
    ]


def test_fields_are_found_with_escaped_keys_or_after_long_values(spark):
    documents = [
        '{"st\\u0061tus": {"display\\u005fname": "escaped"}}',
        {"note": "x" * 2_000_000, **with_status("last")},
    ]
    statuses_df = PatchHistory(make_patches_df(spark, documents)).latest(STATUS)
    assert sorted(collect_tuples(statuses_df, "status")) == [("escaped",), ("last",)]


def test_load_stores_typed_rows_and_quarantines_invalid_json(spark, tmp_path):
    result_df = load_documents(
        make_patches_df(spark, [with_status("New"), "{", "[]", None]), tmp_path
    )
    assert result_df.count() == 4
    typed_df = spark.read.parquet(str(tmp_path / "typed"))
    assert collect_tuples(typed_df, "patch_id", "workflow.status") == [(0, "New")]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_tuples(quarantine_df, "patch_id", "data") == [(1, "{")]


def test_strict_load_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(InvalidDocumentError) as exc_info:
        load_documents(
            make_patches_df(spark, ["{}", "{", ""]), tmp_path, strict_json=True
        )
    assert exc_info.value.count == 2
    assert not list(tmp_path.iterdir())


def test_history_from_typed_table_matches_raw_patches(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "patches")
    load_documents(raw_df, tmp_path)
    typed_df = spark.read.parquet(str(tmp_path / "typed"))
    assert_same_rows(
        PatchHistory(typed_df).test_lists(), PatchHistory(raw_df).test_lists()
    )
    assert_same_rows(PatchHistory(typed_df).state(), PatchHistory(raw_df).state())


def test_profile_counts_each_patch_once_per_path(spark):
    document = {
        "a.b": {"c": 1},
        "a": {"b.c": 2.5, "": None},
        "list": [{"hidden": True}],
    }
    profile_df = profile_members(make_patches_df(spark, [document, "[]", "{"]))
    assert set(
        collect_tuples(profile_df, "depth", "path", "json_type", "patch_count")
    ) == {
        (1, "a.b", "object", 1),
        (1, "a", "object", 1),
        (1, "list", "array", 1),
        (2, "a.b.c", "number", 1),
        (2, "a.", "null", 1),
    }


@pytest.mark.parametrize(
    "unread",
    ['"' + "x" * 21_000_000 + '"', "[" * 100_000 + "]" * 100_000, "1" * 1200],
    ids=["long note", "deep nesting", "long number"],
)
def test_valid_document_exceeding_parser_limits_is_parsed(spark, unread):
    text = (
        f'{{"note": {unread}, "status": {{"display_name": "Done"}}, "specimen": null}}'
    )
    parsed_df = parse_patches(
        make_patches_df(spark, [text, text + "x", unread])
    ).orderBy("patch_id")
    not_null_flags = [isnotnull(column) for column in ("specimen", "panel")]
    assert collect_tuples(
        parsed_df, "doc_state", "workflow.status", *not_null_flags
    ) == [
        ("ok", "Done", True, False),
        ("invalid", None, False, False),
        ("not_object", None, False, False),
    ]


def test_fallback_parser_is_as_strict_as_primary_parser(spark):
    malformed = [text for text, state in EXPECTED_STATES.items() if state == "invalid"]
    malformed += ["1,2", '1,"a":2', '1],"a":[2', '{"a":"\t"}', "{/**/}"]
    assert set(
        parse_documents(spark, "doc_state", *(" " * 2000 + text for text in malformed))
    ) == {"invalid"}


def test_documents_exceeding_both_parsers_limits_are_quarantined_as_oversized(
    spark, tmp_path
):
    texts = [
        '{"specimen": ' + "[" * 100_000 + "]" * 100_000 + "}",
        json.dumps({"k" * 60_000: 1}),
    ]
    load_documents(make_patches_df(spark, texts), tmp_path)
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine"), "doc_state")
        == [("oversized",)] * 2
    )


def test_incremental_load_appends_only_new_patches(spark, tmp_path):
    load_documents(make_patches_df(spark, ["{}", "{"]), tmp_path)
    initial_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        load_documents(make_patches_df(spark, ["{}", "{", "{}", ""]), tmp_path)
    for name, ids in {"typed": [(0,), (2,)], "quarantine": [(1,), (3,)]}.items():
        assert (
            sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/{name}"), "patch_id"))
            == ids
        )
    assert initial_files < set(tmp_path.rglob("*.parquet"))
