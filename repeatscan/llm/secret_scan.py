"""Credential detection and redaction using regex rules and formats learned from examples.

The rules match credentials with a known pattern. Their matches, plus any labelled examples, are
used to infer one automaton per kind. Each token in the corpus is then scored by its log-likelihood
ratio against a background model of ordinary tokens. This detects keys with no ``token =`` prefix.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from repeatscan.llm import ragged
from repeatscan.llm.grammars import (
    NUM_SYMBOLS,
    Automaton,
    EncodedStrings,
    infer_automaton,
)
from repeatscan.llm.sampling import sample_stratified
from repeatscan.llm.texts import byte_lengths, map_texts, sanitize_text
from repeatscan.storage.scratch import materialize, scratch_scope

# Maps each kind to its regex and minimum credential length. The order of entries breaks ties.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "format"

# Which tokens are scored. Shorter ones cannot be distinguished from words by characters alone.
_MIN_TOKEN_LENGTH = 12
_TOKEN_CHARACTER = re.compile("[A-Za-z0-9+/_-]")
_PADDING = re.compile("={1,2}(?![A-Za-z0-9+/_=\"'-])|")

# How far an automaton may score below the random-character baseline. This covers the cost of
# choosing among its formats, and the error from estimating each position from few examples.
_ALLOWED_BITS = 10.0
_ALLOWED_BITS_PER_SYMBOL = 0.5

_SPANS_TYPE = (
    "array<struct<kind string, start int, end int, value_start int, bits double>>"
)
_ARROW_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("value_start", pa.int32()),
        ("bits", pa.float64()),
    ]
)


class Span(NamedTuple):
    """A detected credential, as a half-open range of code point offsets.

    The credential itself begins at ``value_start``, after any name that it is assigned to. ``bits``
    is the log-likelihood ratio for a learned format, and null for a rule match.
    """

    kind: str
    start: int
    end: int
    value_start: int
    bits: float | None


@dataclass(frozen=True)
class SecretScanner:
    """A credential scanner with learned formats and a background model of ordinary tokens.

    Attributes:
        background: Log2 probability of each symbol in a token, given the previous symbol.
        min_bits: Minimum log-likelihood ratio against the background, in bits, to report a token.
    """

    formats: Mapping[str, Automaton]
    background: np.ndarray
    min_bits: float = 24.0

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``secrets``, an array of ``Span`` ordered by start and then kind, without a shuffle.

        Each rule contributes its leftmost non-overlapping matches. Spans of kind ``format`` are
        added where no rule covers the token. Null and empty texts get an empty array.
        """

        def scan_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.find(batch), pa.list_(_ARROW_SPAN))

        return docs.withColumn(
            "secrets", map_texts(text_col, lambda: scan_batch, _SPANS_TYPE)
        )

    def redact(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output: str | None = None,
        placeholder: str = "[SECRET]",
    ) -> DataFrame:
        """Replace each credential with ``placeholder``, merging overlaps. Nulls are preserved.

        The result overwrites ``text_col``, unless ``output`` names another column.
        """

        def redact_batch(batch: pa.Array) -> pa.Array:
            pairs = zip(batch.to_pylist(), self.find(batch))
            return pa.array(
                [_redact_spans(*pair, placeholder) for pair in pairs], pa.string()
            )

        redacted = map_texts(text_col, lambda: redact_batch, "string")
        return docs.withColumn(
            output or text_col, when(col(text_col).isNotNull(), redacted)
        )

    def find(self, batch: pa.Array) -> list[list[Span]]:
        """Return the credential spans for each text in a batch."""
        texts = batch.to_pylist()
        spans = _apply_rules(batch, texts)
        positions, tokens = _tokens(texts)
        scores = self._evidence(tokens)
        learned_spans: dict[int, list[Span]] = {}
        for idx in np.flatnonzero(scores >= self.min_bits).tolist():
            row, start, end = positions[idx]
            learned_spans.setdefault(row, []).append(
                Span(LEARNED_KIND, start, end, start, scores[idx])
            )
        for row, candidates in learned_spans.items():
            spans[row] = sorted(
                spans[row] + _filter_uncovered_spans(candidates, spans[row]),
                key=lambda s: s.start,
            )
        return spans

    def _evidence(self, tokens: EncodedStrings) -> np.ndarray:
        best_scores = np.full(len(tokens.lengths), -np.inf)
        for automaton in self.formats.values():
            best_scores = np.maximum(best_scores, automaton.log_likelihoods(tokens))
        # A token can be rare without matching a format, e.g. a long number. Reject it if random
        # characters from its own character classes fit it better than any automaton does.
        tolerance = _ALLOWED_BITS + _ALLOWED_BITS_PER_SYMBOL * tokens.lengths
        best_scores[best_scores + tolerance < tokens.log_likelihoods_at_random()] = (
            -np.inf
        )
        return best_scores - np.add.reduceat(
            self.background[tokens.pairs()], tokens.offsets[:-1]
        )


def fit_secret_scanner(
    docs: DataFrame,
    text_col: str = "text",
    labelled: DataFrame | None = None,
    *,
    max_examples: int = 3000,
    max_example_length: int = 512,
) -> SecretScanner:
    """Fit the credential formats and the background model in a single scan of the corpus.

    If there are no examples, the scanner applies only its rules.

    Args:
        labelled: Known credentials as ``kind`` and ``value``, used in addition to rule matches.
        max_examples: Maximum number of distinct training examples, split evenly across kinds.
            The background model is fitted on the full corpus regardless.
        max_example_length: Maximum example length in bytes. Longer examples are skipped.
    """
    with scratch_scope(docs.sparkSession):
        texts = docs.select(sanitize_text(text_col).alias("text"))
        training_df = texts.mapInArrow(
            _collect_training_data, "kind string, value binary, pair int, n long"
        )
        training_df = materialize(training_df)
        examples = training_df.select("kind", "value")
        if labelled is not None:
            examples = examples.union(
                labelled.select("kind", col("value").cast("binary"))
            )
        examples = examples.filter(octet_length("value").between(1, max_example_length))
        sample = sample_stratified(examples.distinct(), "kind", "value", max_examples)
        sample = sample.orderBy(F.hash("value"), "kind").limit(max_examples).collect()
        bigram_counts = (
            training_df.dropna(subset="pair").groupBy("pair").sum("n").collect()
        )

    examples_by_kind: dict[str, list[bytes]] = {}
    for kind, value in sample:
        examples_by_kind.setdefault(kind, []).append(bytes(value))
    formats = {
        kind: infer_automaton(values) for kind, values in examples_by_kind.items()
    }
    return SecretScanner(formats, _fit_background_model(bigram_counts))


def _collect_training_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the credentials matched by the rules, then symbol bigram counts for all other tokens."""
    schema = pa.schema(
        {"kind": pa.string(), "value": pa.binary(), "pair": pa.int32(), "n": pa.int64()}
    )
    counts = np.zeros(NUM_SYMBOLS * NUM_SYMBOLS, np.int64)
    for batch in batches:
        for chunk in ragged.iter_batch_slices(byte_lengths(batch["text"]), 1 << 20):
            texts = batch["text"][chunk].to_pylist()
            matches = list(zip(texts, _apply_rules(batch["text"][chunk], texts)))
            values = {
                (s.kind, text[s.value_start : s.end])
                for text, spans in matches
                for s in spans
            }
            rows = [
                {"kind": kind, "value": value.encode()}
                for kind, value in sorted(values)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)
            _, tokens = _tokens(
                [_redact_spans(text, spans, " ") for text, spans in matches]
            )
            counts += np.bincount(tokens.pairs(), minlength=len(counts))
    rows = [{"pair": bigram, "n": counts[bigram]} for bigram in np.flatnonzero(counts)]
    yield pa.RecordBatch.from_pylist(rows, schema)


def _fit_background_model(bigram_counts: list[tuple[int, int]]) -> np.ndarray:
    counts = np.full(NUM_SYMBOLS * NUM_SYMBOLS, 0.01)
    for bigram, count in bigram_counts:
        counts[bigram] += count
    counts = counts.reshape(NUM_SYMBOLS, NUM_SYMBOLS)
    # Smooth towards the unigram frequencies, which are the better estimate after a rare symbol.
    counts += NUM_SYMBOLS * counts.sum(axis=0) / counts.sum()
    return np.log2(counts / counts.sum(axis=1, keepdims=True)).ravel()


def _apply_rules(batch: pa.Array, texts: list[str]) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in texts]
    for kind, (pattern, min_length) in RULES.items():
        # Prefilter with Arrow's linear-time regex engine to skip texts with no match.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch, pattern)
        ).to_pylist():
            spans[row] += [
                Span(kind, *match.span(), match.start(1), None)
                for match in re.finditer(pattern, texts[row], re.ASCII)
                if len(match[1]) >= min_length
            ]
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def _tokens(texts: list[str]) -> tuple[list[tuple[int, int, int]], EncodedStrings]:
    """Tokenize texts, returning each token's ``(row, start, end)`` and the encoded tokens."""
    joined = " ".join(["", *texts, ""])
    # Encode one byte per code point, so that byte offsets equal text offsets.
    data = joined.encode("ascii", "replace")
    token_char_table = bytes(
        bool(_TOKEN_CHARACTER.match(chr(byte))) for byte in range(256)
    )
    in_token = np.frombuffer(data.translate(token_char_table), bool)
    bounds = (np.flatnonzero(in_token[1:] != in_token[:-1]) + 1).reshape(-1, 2)
    starts, ends = bounds[bounds[:, 1] - bounds[:, 0] >= _MIN_TOKEN_LENGTH].T
    for padded_idx in np.flatnonzero(np.frombuffer(data, np.uint8)[ends] == ord("=")):
        ends[padded_idx] = _PADDING.match(joined, ends[padded_idx]).end()

    text_starts = ragged.lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    rows = np.searchsorted(text_starts, starts, "right") - 1
    positions = np.column_stack(
        [rows, starts - text_starts[rows], ends - text_starts[rows]]
    ).tolist()
    return positions, EncodedStrings(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )


def _filter_uncovered_spans(
    candidates: list[Span], rule_spans: list[Span]
) -> list[Span]:
    starts = [span.start for span in rule_spans]
    max_ends = list(accumulate((span.end for span in rule_spans), max, initial=0))
    return [
        span
        for span in candidates
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])
