"""Parsing and field extraction for patch JSON documents.

Documents are schemaless: any field may be missing, null or of an unexpected type. They are
therefore parsed to VARIANT, which distinguishes a missing field from JSON null, and values are
extracted as strings. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    octet_length,
    schema_of_variant,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from repeatscan.session import configure_session

# Random key that input documents cannot predict; see ``with_parsed_document``.
_SENTINEL = f"seal{token_hex(8)}"

# The VARIANT parser has fixed limits on nesting depth and on string and number length. Documents
# up to this many bytes cannot hit any of them.
_SAFE_DOCUMENT_LENGTH = 1000
# Options that make ``from_json`` accept only standard JSON, with no size limits.
_UNLIMITED_PARSER_OPTIONS = {
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
}
# Keys are limited to 50,000 characters, the only parser limit that is not configurable.
_OVERSIZED_KEY_PATTERN = r'"[^"]{50000,}+"\s*:'


class InvalidDocumentError(ValueError):
    """Raised in strict mode when patches hold text that is not valid JSON."""

    def __init__(self, count: int) -> None:
        super().__init__(f"{count} patch document(s) are not valid JSON")
        self.count = count


@dataclass(frozen=True)
class JsonField:
    """A JSON field that the report extracts into a typed column.

    Attributes:
        column: Output column name. The column is null when the field is missing.
        path: Dot-separated path to the field from the document root.
        fields: Maps each string field of the output column to its JSON path.
    """

    column: str
    path: str
    fields: Mapping[str, str]

    def read(self) -> Column:
        """Extract the field as a struct. JSON null counts as present."""
        columns = [
            get_json_value(path, "string").alias(name)
            for name, path in self.fields.items()
        ]
        return when(self.is_present(), struct(*columns))

    def is_present(self) -> Column:
        """Check whether ``read`` would be non-null, at a fraction of its cost."""
        return get_json_value(self.path).isNotNull()


class JsonArrayField(JsonField):
    """A JSON array of objects; ``fields`` refers to the keys of each element."""

    def read(self) -> Column:
        """Extract an array of structs, with null for non-object elements; null if not an array."""
        elements = get_json_value(self.path, _array_type(*self.fields.values()))
        return elements.cast(_array_type(*self.fields))

    def is_present(self) -> Column:
        return get_json_value(self.path, _array_type()).isNotNull()


def _array_type(*field_names: str) -> str:
    return f"array<struct< {', '.join(f'{name}: string' for name in field_names)} >>"


# JSON paths of the report's fields in the ordering system's documents.
TESTS = JsonArrayField(
    "entries",
    "order_product.sub_products",
    {"test": "test_offering_name", "test_status": "test_status"},
)
SPECIMEN = JsonField(
    "specimen",
    "specimen",
    {
        "specimen_barcode": "specimen.barcode",
        "specimen_collection_date": "specimen.collection_date",
    },
)
PANEL_CODE = JsonField(
    "panel",
    "external_identifiers.raw_panel_code",
    {"raw_panel_code": "external_identifiers.raw_panel_code"},
)
STATUS = JsonField("workflow", "status.display_name", {"status": "status.display_name"})

STATE_FIELDS = (SPECIMEN, PANEL_CODE, STATUS)
JSON_FIELDS = (TESTS, *STATE_FIELDS)


def with_parsed_document(patches: DataFrame) -> DataFrame:
    """Add a ``document`` column for ``get_json_value``; null unless ``data`` is one JSON value.

    Spark's parser stops after the first value and would accept trailing garbage. The input is
    therefore parsed as ``[data, sentinel]``: the sentinel is the second element only if the input
    was exactly one complete value. Rejected input that is long enough to have hit a parser limit
    falls back to a second parse that keeps only the fields in ``JSON_FIELDS``.
    """
    configure_session(patches.sparkSession)
    wrapped = concat(lit("["), "data", lit(f',{{"{_SENTINEL}":[]}}]'))
    is_valid = try_variant_get(
        "document", f"$[1].{_SENTINEL}", "array<int>"
    ).isNotNull()
    parsed = _with_pushdown_barrier(patches, "document", try_parse_json(wrapped))
    may_be_oversized = octet_length("data") > _SAFE_DOCUMENT_LENGTH
    document = when(is_valid, col("document")).when(
        may_be_oversized, _parse_pruned_document()
    )
    return _with_pushdown_barrier(parsed, "document", document)


def _parse_pruned_document() -> Column:
    """Parse only the required fields into ``[value]``, or ``[]`` if that still exceeds a limit.

    ``from_json`` skips other fields without materializing them. It also stops after the first
    value, so the input is embedded as both an object field and an array element: only a single
    JSON value is valid in both positions.
    """
    data = col("data")
    keys = [field.path.partition(".")[0] for field in JSON_FIELDS]

    def parse_fields(text: Column, field_names: list[str], data_type: str) -> Column:
        schema = ", ".join(f"{name} {data_type}" for name in field_names)
        return from_json(text, schema, _UNLIMITED_PARSER_OPTIONS)

    def to_non_null_map(record: Column) -> Column:
        field_map = map_from_arrays(lit(keys), array(*(record[key] for key in keys)))
        return map_filter(field_map, lambda _, value: value.isNotNull())

    wrapped = format_string(
        f'{{"a":%1$s,"{_SENTINEL}a":1,"b":[%1$s],"{_SENTINEL}b":1}}', data
    )
    is_single_value = parse_fields(
        wrapped, [f"{_SENTINEL}a", f"{_SENTINEL}b"], "int"
    ) == struct(lit(1), lit(1))
    # Reading a field as a string fails safely at depths where parsing it would overflow the stack.
    is_too_deep = parse_fields(data, [*keys, "_corrupt_record"], "string")[
        "_corrupt_record"
    ].isNotNull()
    empty_array = to_variant_object(array().cast("array<int>"))
    pruned = to_variant_object(
        transform(array(parse_fields(data, keys, "variant")), to_non_null_map)
    )
    value = when(~data.rlike(r"\A\s*\{"), to_variant_object(lit([0])))
    value = value.when(is_too_deep, empty_array).otherwise(pruned)
    return when(is_single_value, value).when(
        data.rlike(_OVERSIZED_KEY_PATTERN), empty_array
    )


def get_json_value(path: str | None, data_type: str = "variant") -> Column:
    """Extract the value at ``path`` (the root if ``None``) as ``data_type``; null on a mismatch."""
    return try_variant_get(
        "document", "$[0]" if path is None else f"$[0].{path}", data_type
    )


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown, which would evaluate it again.

    Spark scales its size estimate by row width for a projection but not for a generator, so the
    column is first added in a projection. Otherwise, dropping it would shrink the estimate 100x
    and the optimizer would consider the parsed patches small enough to broadcast.
    """
    return df.withColumn(name, array(value)).withColumn(name, explode_outer(name))


def may_contain_fields(*fields: JsonField) -> Column:
    """Build a cheap prefilter on raw ``data`` that only rejects documents with none of the fields.

    A key appears in the raw JSON either literally or with a ``\\u`` escape.
    """
    leaf_keys = [field.path.rsplit(".", 1)[-1] for field in fields]
    return reduce(or_, (col("data").contains(marker) for marker in (*leaf_keys, "\\u")))


def document_state() -> Column:
    """Classify a document as ``missing``, ``invalid``, ``oversized``, ``not_object`` or ``ok``."""
    return (
        when(isnull("data"), "missing")
        .when(isnull("document"), "invalid")
        .when(get_json_value(None, "struct<>").isNotNull(), "ok")
        .when(get_json_value(None).isNull(), "oversized")
        .otherwise("not_object")
    )


def is_unreadable() -> Column:
    """Whether a parsed patch has text that is not valid JSON, or too large where it matters."""
    return col("doc_state").isin("invalid", "oversized")


def json_type(value: Column | str) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    scalars = create_map(
        *map(lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    return (
        when(try_variant_get(value, "$", "struct<>").isNotNull(), "object")
        .when(try_variant_get(value, "$", _array_type()).isNotNull(), "array")
        .when(
            isnotnull(value), coalesce(scalars[schema_of_variant(value)], lit("number"))
        )
    )
