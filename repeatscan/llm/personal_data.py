"""Detect personal data (PII) by bootstrapping from seeds, using only built-in Spark functions.

Regex rules detect emails, IP addresses, card numbers and phone numbers. These seeds, and all other
candidate identifiers, are linked to their lexical context patterns, such as "call me at <number>".
A pattern is trusted if nearly all of its distinct values are known identifiers. Its remaining
values are then added to the known set, which may in turn make more patterns trusted (Agichtein and
Gravano, "Snowball: extracting relations from large plain-text collections", 2000).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from repeatscan.llm.matches import find_matches, bind_once
from repeatscan.llm.texts import unique_column_name, sanitize_text
from repeatscan.operators.lookups import join_lookup
from repeatscan.session import configure_session
from repeatscan.storage.scratch import materialize


class DetectionRule(NamedTuple):
    """A regex, a match validator, and a cheap prefilter (``sign``) that all valid matches pass."""

    pattern: str
    is_valid: Callable[[Column], Column]
    sign: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (index % 2 + 1)
        return when(term > 9, term - 9).otherwise(term)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda a, b: a + b)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return bind_once(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Seed rules, in tie-breaking order. Quantifiers are possessive and matching only begins at the
# start of a run, so long alphanumeric runs cause neither stack overflows nor quadratic runtime.
RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        "@",
    ),
    "ip": DetectionRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        r"\.[0-9]++\.[0-9]",
    ),
    "card": DetectionRule(
        r"[0-9](?:[ -]?[0-9])++", _is_card_number, r"[0-9](?:[ -]?[0-9]){13}"
    ),
    "phone": DetectionRule(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, r"\+[0-9]"),
}
LEARNED_KIND = "learned"

# Candidate identifiers: groups of digits, or a token containing a digit, "@" or "_".
_DIGIT_GROUP = r"[0-9]++(?![A-Za-z@_])"
_NUMBER = rf"[+(]?{_DIGIT_GROUP}(?:(?:[ ./-]|\) ?| \(){_DIGIT_GROUP})*+"
_CODE = r"(?:[A-Za-z]++[.+-]?)*+[0-9@_][A-Za-z0-9]*+(?:[._@%+-][A-Za-z0-9]++)*+"
_MIN_IDENTIFIER_LENGTH = 6

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = (1, 2, 3)

# The decoder strips a leading byte order mark (BOM). Prepending one preserves any BOM in the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


class PersonalDataFindings(NamedTuple):
    """Personal data detection results for a corpus.

    Attributes:
        spans: The id column, ``kind``, ``start`` and ``end`` (code point offsets, end exclusive),
            ``value`` and ``confidence``, which is 1 for rule matches.
        patterns: The trusted patterns, with their ``confidence`` and number of known ``values``.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    *,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.8,
    passes: int = 3,
) -> PersonalDataFindings:
    """Find rule matches in each full text, plus identifiers that appear in the same contexts.

    Each rule returns its leftmost, non-overlapping matches, minus those that fail validation.
    Bootstrapped spans are added with kind ``learned``. Null and empty texts produce no spans, and
    spans from duplicate rows are deduplicated. Texts are scanned once and never shuffled.
    Duplicates do not inflate confidence, since the graph links distinct values and patterns.

    Args:
        seeds: Additional known identifiers, in a ``value`` column.
        min_confidence: Threshold for trusting a pattern. A pattern's confidence is the sum of its
            values' confidences divided by (value count + 1). At 0.8, accepting one unknown value
            requires eight known values.
        passes: Maximum number of pattern scoring iterations. Each one expands a hop further from
            the seeds and increases the risk of semantic drift.
    """
    configure_session(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    mentions = materialize(_extract_mentions(texts))
    mention_patterns = mentions.withColumn("pattern", explode("patterns")).drop(
        "patterns"
    )
    rule_matches = mentions.filter(F.col("kind") != LEARNED_KIND).withColumn(
        "confidence", lit(1.0)
    )

    known_values = rule_matches.select("value")
    if seeds is not None:
        known_values = known_values.union(seeds.select(F.col("value").cast("string")))
    known_values = known_values.distinct().withColumn("confidence", lit(1.0))
    graph = join_lookup(
        mention_patterns.select("pattern", "value").distinct(), known_values, "value"
    )
    patterns = _bootstrap_patterns(graph, mentions.count(), min_confidence, passes)

    span_columns = ["id", "kind", "start", "end", "value"]
    learned_matches = join_lookup(
        mention_patterns.filter(F.col("kind") == LEARNED_KIND),
        patterns,
        "pattern",
        "inner",
    )
    spans = rule_matches.select(*span_columns, "confidence").union(
        learned_matches.select(*span_columns, "confidence")
    )
    spans = spans.groupBy(*span_columns).agg(F.max("confidence").alias("confidence"))
    return PersonalDataFindings(spans.withColumnRenamed("id", id_column), patterns)


def mark_personal_data(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    output: str = "personal_data",
    **options,
) -> DataFrame:
    """Add an array column of the spans from ``find_personal_data``, sorted by start, then kind.

    Each span is a struct with ``kind``, ``start`` and ``end``. Every row is preserved and gets the
    spans of its own text, even if its id is null or duplicated. Null and empty texts get an empty
    array.
    """
    join_key = unique_column_name(docs, "key")
    key_expr = struct(F.col(id_column).alias("id"), xxhash64(text).alias("hash"))
    keyed_docs = docs.withColumn(join_key, key_expr)
    spans = find_personal_data(keyed_docs, text, join_key, **options).spans

    precedence = array_position(lit([*RULES, LEARNED_KIND]), F.col("kind")).alias(
        "precedence"
    )
    sorted_spans = sort_array(collect_list(struct("start", precedence, "kind", "end")))
    span_array = transform(sorted_spans, lambda span: span.dropFields("precedence"))
    annotated = join_lookup(
        keyed_docs.drop(output),
        spans.groupBy(join_key).agg(span_array.alias(output)),
        join_key,
    )
    return annotated.withColumn(output, coalesce(output, array())).drop(join_key)


def redact_personal_data(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    mark: str = "[PERSONAL]",
    **options,
) -> DataFrame:
    """Replace each detected span with the placeholder ``mark``, merging overlapping spans.

    All rows and other columns are preserved. Null texts and texts with no findings are unchanged.
    """
    spans_column = unique_column_name(docs, "spans")
    annotated = mark_personal_data(docs, text, id_column, spans_column, **options)
    redacted = array_join(
        _get_uncovered_segments(F.col(spans_column), sanitize_text(text)), mark
    )
    output_text = when(size(spans_column) > 0, redacted).otherwise(F.col(text))
    return annotated.withColumn(text, output_text).drop(spans_column)


def _get_uncovered_segments(spans: Column, text: Column) -> Column:
    """Return the text segments outside all spans, from the n-th smallest end to the next start."""
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(spans["start"], length(text))

    # UTF-32 uses four bytes per character, so slicing does not need to scan the preceding text.
    def extract_segments(utf32_text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment_bytes = substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end,
                decode(concat(lit(_BYTE_ORDER_MARK), segment_bytes), "UTF-32"),
            )

        return F.filter(zip_with(starts, ends, extract_segment), isnotnull)

    return bind_once(encode(text, "UTF-32"), extract_segments)


def _bootstrap_patterns(
    graph: DataFrame, num_mentions: int, min_confidence: float, passes: int
) -> DataFrame:
    """Learn trusted patterns from a graph of ``pattern``, ``value`` and value ``confidence``."""
    for passes_left in reversed(range(passes)):
        graph = materialize(graph, num_mentions)
        confidence = (F.sum("confidence") / (count("*") + 1)).alias("confidence")
        scored = graph.groupBy("pattern").agg(
            confidence, count("confidence").alias("values")
        )
        patterns = materialize(
            scored.filter(F.col("confidence") >= min_confidence), num_mentions
        )
        if not passes_left or patterns.isEmpty():
            break
        unscored_edges = graph.filter(F.col("confidence").isNull()).drop("confidence")
        matched_edges = join_lookup(unscored_edges, patterns, "pattern", "inner")
        new_values = materialize(
            matched_edges.groupBy("value").agg(F.max("confidence").alias("earned")),
            num_mentions,
        )
        if new_values.isEmpty():
            break
        updated_confidence = coalesce("confidence", "earned").alias("confidence")
        graph = join_lookup(graph, new_values, "value").select(
            "pattern", "value", updated_confidence
        )
    return patterns


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row for each valid rule match and each other candidate identifier."""

    def is_candidate_identifier(value: Column) -> Column:
        rule_matches = concat(
            *(_apply_rule(rule, kind, value) for kind, rule in RULES.items())
        )
        return (length(value) >= _MIN_IDENTIFIER_LENGTH) & (size(rule_matches) == 0)

    token_pattern = rf"(?<![A-Za-z0-9])(?<![A-Za-z][.+-])(?:{_NUMBER}|{_CODE})"
    candidate_rule = DetectionRule(token_pattern, is_candidate_identifier, "[0-9@_]")
    matches = [
        _apply_rule(rule, kind, F.col("text"))
        for kind, rule in {**RULES, LEARNED_KIND: candidate_rule}.items()
    ]
    prefiltered = texts.filter(F.col("text").rlike(candidate_rule.sign))
    mentions = prefiltered.select("id", inline(concat(*matches)))
    return mentions.withColumn("patterns", _patterns()).drop("before", "after")


def _apply_rule(rule: DetectionRule, kind: str, text: Column) -> Column:
    prefiltered = when(text.rlike(rule.sign), text).otherwise("")
    matches = bind_once(
        prefiltered, lambda col: find_matches(col, rule.pattern, _CONTEXT_CHARACTERS)
    )
    valid_matches = F.filter(matches, lambda match: rule.is_valid(match["value"]))
    return transform(valid_matches, lambda match: match.withField("kind", lit(kind)))


def _patterns() -> Column:
    """Build a mention's context patterns: a placeholder plus same-line words before or after it."""
    placeholder = when(F.col("value").rlike("[A-Za-z@_]"), "<code>").otherwise(
        "<number>"
    )
    word, separator = r"\p{L}++", r"[^\p{L}\p{N}\n]"

    def extract_context(column: str, pattern: str) -> Column:
        context = regexp_replace(
            regexp_extract(lower(column), pattern, 1), rf"{separator}+", " "
        )
        return nullif(context, lit(""))

    patterns = []
    for num_words in _CONTEXT_WORDS:
        phrase = rf"({word}(?:{separator}++{word}){{{num_words - 1}}})"
        before = extract_context("before", rf"(?<!\p{{L}}){phrase}{separator}*+\z")
        after = extract_context("after", rf"\A{separator}*+{phrase}")
        patterns += [
            concat(before, lit(" "), placeholder),
            concat(placeholder, lit(" "), after),
        ]
    return array_compact(array(*patterns))
