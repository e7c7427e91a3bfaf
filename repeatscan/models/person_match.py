"""Learning, without labels, how likely two requests belong to one patient.

This is the model of Fellegi and Sunter ("A theory for record linkage", 1969). Requests with the
same lower-cased names and birth date form one *record*, named by their least id. Two records are
compared field by field, and each outcome, such as "last name has one typo", is evidence in
proportion to how much more common it is between records of one patient than between strangers.
The rates between strangers are measured on random pairs; those for one patient, and the number of
such pairs, are estimated by expectation maximisation.

Agreement on a common value says less than on a rare one, so the rates between strangers are scaled
by how often the names, the full name and the facility occur (Winkler, "Frequency-based matching in
the Fellegi-Sunter model of record linkage", 2000). Only ``plausible_pairs`` are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_diff,
    day,
    exp,
    get,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    log2,
    map_from_arrays,
    min_by,
    month,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
    year,
)

from repeatscan.models.block_keys import DATE_ERROR_DAYS
from repeatscan.models.blocking import plausible_pairs
from repeatscan.operators.graphs import with_cluster_columns
from repeatscan.operators.lookups import join_lookup, disable_broadcast
from repeatscan.operators.persons import filter_named_requests, real_birth_date
from repeatscan.session import run_concurrently
from repeatscan.settings import PERSON_KEY_COLUMNS
from repeatscan.storage.scratch import materialize

OutcomeRates = Mapping[str, Mapping[str, float]]
# The outcome of each comparison, followed by the commonness.
ComparisonPattern = tuple[str | int, ...]

# The outcomes of each comparison, with first guesses of their rates between records of a patient.
_INITIAL_NAME_RATES = {
    "same": 0.7,
    "one_typo": 0.18,
    "two_typos": 0.05,
    "extended": 0.03,
    "missing": 0.02,
    "different": 0.02,
}
_INITIAL_MATCH_RATES: OutcomeRates = {
    "first_name_match": _INITIAL_NAME_RATES,
    "last_name_match": _INITIAL_NAME_RATES,
    "dob_match": {"same": 0.7, "slip": 0.12, "missing": 0.15, "different": 0.03},
    "facility_match": {"same": 0.7, "missing": 0.05, "different": 0.25},
}
COMPARISONS = tuple(_INITIAL_MATCH_RATES)

# The values whose holders are counted, to weigh agreement on them.
_FREQUENCY_KEYS = {
    "first_count": ["first"],
    "last_count": ["last"],
    "full_name_count": ["first", "last"],
    "facility_count": ["facility_id"],
}

# The first guesses weigh as much as this many pairs, which steadies the fit on small inputs.
_PRIOR_WEIGHT = 20
_ITERATIONS = 30


def build_person_records(requests: DataFrame) -> DataFrame:
    """A stored table with one row per spelling: ``person_id`` and the struct ``fields``."""

    def letters(name: str) -> Column:
        return regexp_replace(name, r"[^\p{L}\p{N}]", "")

    records = materialize(
        filter_named_requests(requests)
        .groupBy(*PERSON_KEY_COLUMNS)
        .agg(
            F.min("request_id").alias("person_id"),
            min_by("facility_id", "request_id").alias("facility_id"),
        )
        .withColumns({"first": letters("first_key"), "last": letters("last_key")})
    )
    counted = records
    for name, values in _FREQUENCY_KEYS.items():
        holders = records.groupBy(*values).agg(F.count("*").alias(name))
        # Once stored, the counts of single values are seen to be few, which saves a shuffle each.
        holders = (
            materialize(holders) if len(values) == 1 else disable_broadcast(holders)
        )
        counted = join_lookup(counted, holders, values)
    fields = struct(
        "first", "last", real_birth_date().alias("dob"), "facility_id", *_FREQUENCY_KEYS
    )
    return materialize(
        counted.select("person_id", *PERSON_KEY_COLUMNS, fields.alias("fields"))
    )


def sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """About one pair of unrelated records per record: neighbours within small hash buckets."""
    scrambled = xxhash64("person_id")
    bucket = pmod(scrambled, lit(record_count // 100 + 1))
    before = lag("person_id").over(Window.partitionBy(bucket).orderBy(scrambled))
    return records.select(before, "person_id").toDF("person_a", "person_b").dropna()


def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the outcome of every comparison, and ``commonness``, to any pairs of records."""
    for side in "ab":
        fields = records.select("person_id", "fields").toDF(f"person_{side}", side)
        pairs = join_lookup(pairs, fields, f"person_{side}", "inner")

    def reading(b_first: str, b_last: str) -> Column:
        first = _name_comparison_level(col("a.first"), col(b_first))
        last = _name_comparison_level(col("a.last"), col(b_last))
        return struct(
            (first + last).alias("total"), first.alias("first"), last.alias("last")
        )

    def outcome(field: str, is_slip: Column) -> Column:
        equal = col(f"a.{field}") == col(f"b.{field}")
        return (
            when(equal.isNull(), "missing")
            .when(equal, "same")
            .when(is_slip, "slip")
            .otherwise("different")
        )

    name_outcomes = lit(list(_INITIAL_NAME_RATES))
    as_typed_or_swapped = least(
        reading("b.first", "b.last"), reading("b.last", "b.first")
    )
    compared = pairs.withColumn("names", as_typed_or_swapped).select(
        "*",
        get(name_outcomes, "names.first").alias("first_name_match"),
        get(name_outcomes, "names.last").alias("last_name_match"),
        outcome("dob", _is_date_typo(col("a.dob"), col("b.dob"))).alias("dob_match"),
        outcome("facility_id", lit(False)).alias("facility_match"),
    )
    return compared.select(
        "person_a", "person_b", *COMPARISONS, _term_frequency_adjustment(records)
    )


def _term_frequency_adjustment(records: DataFrame) -> Column:
    """In bits, how much more often strangers share what a pair agrees on than typical values."""
    means = [
        coalesce(avg(f"fields.{name}"), lit(1.0)).alias(name)
        for name in _FREQUENCY_KEYS
    ]
    typical = records.agg(F.count("*").alias("records"), *means).first()

    def holders(name: str) -> Column:
        return greatest(f"a.{name}", f"b.{name}")

    def agrees(comparison: str) -> Column:
        return ~col(comparison).isin("missing", "different")

    def ratio(comparison: str, name: str) -> Column:
        return when(agrees(comparison), holders(name) / typical[name]).otherwise(1.0)

    # Names do not combine at random, so the other holders of the full name count too.
    namesakes = (holders("full_name_count") - 2) * typical["records"]
    namesakes /= typical["first_count"] * typical["last_count"]
    names = greatest(
        ratio("first_name_match", "first_count")
        * ratio("last_name_match", "last_count"),
        when(agrees("first_name_match") & agrees("last_name_match"), namesakes),
    )
    bits = log2(names * ratio("facility_match", "facility_count"))
    return F.round(bits).cast("int").alias("commonness")


def _name_comparison_level(a: Column, b: Column) -> Column:
    """The position of the outcome among those for names, which run from closest to farthest."""
    position = list(_INITIAL_NAME_RATES).index
    shorter = least(length(a), length(b))
    edits = levenshtein(a, b, threshold=2)
    # Any two very short names are few edits apart, which is no sign of a typo.
    return (
        when(shorter == 0, position("missing"))
        .when(edits == 0, position("same"))
        .when((edits == 1) & (shorter >= 2), position("one_typo"))
        .when((edits == 2) & (shorter >= 4), position("two_typos"))
        .when(
            (a.startswith(b) | b.startswith(a)) & (shorter >= 3), position("extended")
        )
        .otherwise(position("different"))
    )


def _is_date_typo(a: Column, b: Column) -> Column:
    """A day, a month or a year off, one digit wrong, or day and month exchanged."""
    one_step = F.abs(date_diff(a, b)).isin(*DATE_ERROR_DAYS)
    one_digit = levenshtein(a.cast("string"), b.cast("string"), threshold=1) == 1
    exchanged = (year(a) == year(b)) & (month(a) == day(b)) & (day(a) == month(b))
    return one_step | one_digit | exchanged


@dataclass(frozen=True)
class MatchModel:
    """A fitted model.

    Attributes:
        prior_odds: The odds that two records picked at random are one patient's.
        match_rates: How often each outcome occurs between records of one patient.
        stranger_rates: How often it occurs between records of different patients.
    """

    prior_odds: float
    match_rates: OutcomeRates
    stranger_rates: OutcomeRates

    @classmethod
    def fit(
        cls,
        plausible: Mapping[ComparisonPattern, int],
        random: Mapping[ComparisonPattern, int],
        record_count: int,
    ) -> MatchModel:
        """Fit on the counts of outcome patterns. Pairs that were not compared are strangers."""
        all_pairs = max(record_count * (record_count - 1) // 2, 1)
        even = {
            name: dict.fromkeys(outcomes, 0.5)
            for name, outcomes in _INITIAL_MATCH_RATES.items()
        }
        guessed = {
            name: {outcome: rate * _PRIOR_WEIGHT for outcome, rate in outcomes.items()}
            for name, outcomes in _INITIAL_MATCH_RATES.items()
        }
        model = cls(
            (record_count / 20 + 1) / all_pairs,
            _INITIAL_MATCH_RATES,
            _estimate_rates(random, even),
        )
        for _ in range(_ITERATIONS):
            matches = {
                key: count * model._probability(key) for key, count in plausible.items()
            }
            prior_odds = (sum(matches.values()) + 1) / all_pairs
            model = cls(
                prior_odds, _estimate_rates(matches, guessed), model.stranger_rates
            )
        return model

    def score(self, compared: DataFrame) -> DataFrame:
        """Add ``match_probability`` to the output of ``compare``."""
        evidence = [
            map_from_arrays(
                lit(list(outcomes)),
                lit([self._evidence(name, each) for each in outcomes]),
            )[col(name)]
            for name, outcomes in self.match_rates.items()
        ]
        start = math.log(self.prior_odds) - col("commonness") * math.log(2)
        log_odds = reduce(add, evidence, start)
        return compared.withColumn("match_probability", 1 / (1 + exp(-log_odds)))

    def _evidence(self, comparison: str, outcome: str) -> float:
        rates = self.match_rates[comparison], self.stranger_rates[comparison]
        return math.log(rates[0][outcome] / rates[1][outcome])

    def _probability(self, pattern: ComparisonPattern) -> float:
        odds = self.prior_odds * math.exp(
            sum(map(self._evidence, COMPARISONS, pattern))
        )
        odds /= 2 ** pattern[-1]
        return odds / (1 + odds)


def _estimate_rates(
    patterns: Mapping[ComparisonPattern, float], head_start: OutcomeRates
) -> OutcomeRates:
    """The share of each outcome per comparison, with ``head_start`` added to the counts."""
    rates = {}
    for position, name in enumerate(COMPARISONS):
        counts = Counter(head_start[name])
        for pattern, count in patterns.items():
            counts[pattern[position]] += count
        rates[name] = {
            outcome: count / counts.total() for outcome, count in counts.items()
        }
    return rates


def _count_patterns(compared: DataFrame) -> dict[ComparisonPattern, int]:
    """The outcomes allow some thousand patterns, however many pairs were compared."""
    counted = compared.groupBy(*COMPARISONS, "commonness").count().collect()
    return {tuple(pattern): count for *pattern, count in sorted(counted)}


def score_record_pairs(records: DataFrame) -> DataFrame:
    """Fit the model to the records and score their plausible pairs."""
    record_count = records.count()
    compared, random = run_concurrently(
        records.sparkSession,
        lambda: materialize(compare_pairs(plausible_pairs(records), records)),
        lambda: _count_patterns(
            compare_pairs(sample_random_pairs(records, record_count), records)
        ),
    )
    return MatchModel.fit(_count_patterns(compared), random, record_count).score(
        compared
    )


def with_patient_id(requests: DataFrame, min_probability: float) -> DataFrame:
    """The named requests with ``patient_id``, the least request id among likely matches.

    Matches are followed through any number of steps. ``spelling_count`` is the number of records
    that were merged.
    """
    records = build_person_records(requests)
    matches = score_record_pairs(records).filter(
        col("match_probability") >= min_probability
    )
    patients = with_cluster_columns(
        records, "person_id", matches.select("person_a", "person_b")
    ).select(
        *PERSON_KEY_COLUMNS,
        col("cluster_id").alias("patient_id"),
        col("cluster_size").alias("spelling_count"),
    )
    return join_lookup(
        filter_named_requests(requests),
        patients,
        PERSON_KEY_COLUMNS,
        "inner",
        nulls_match=True,
    )
