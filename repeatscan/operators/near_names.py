"""Fuzzy matching of persons that exact matching misses because of one typo or swapped names.

Two persons with the same non-null birth date are a *near match* if their first and last names are
swapped, or if one name is equal and the other differs by inserting, deleting or substituting one
code point.

To avoid an all-pairs comparison, each spelling generates a few wildcard *patterns*, such as
``a?na`` for ``anna``, ``alna`` and ``ana``, and only near matches share a pattern. The cost scales
with the number of matching pairs, regardless of how common a name or birth date is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from repeatscan.operators.graphs import with_cluster_columns
from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.persons import filter_named_requests
from repeatscan.operators.windows import GroupWindows, group_count, group_sum
from repeatscan.settings import PERSON_KEY_COLUMNS
from repeatscan.storage.scratch import materialize

# Block on the other name and the birth date, which a typo in one name leaves unchanged.
_BLOCKING_COLUMNS = ("other", "dob", "kind")


def build_person_table(requests: DataFrame) -> DataFrame:
    """Materialize persons with their ``requests`` count; ``person_id`` is the minimum request id."""
    return materialize(
        filter_named_requests(requests)
        .groupBy(*PERSON_KEY_COLUMNS)
        .agg(F.min("request_id").alias("person_id"), count("*").alias("requests"))
    )


def find_near_name_pairs(persons: DataFrame) -> DataFrame:
    """Return each near-match pair once (``person_a < person_b``), with ``dob`` and ``kind``."""
    return _find_typo_pairs(persons).union(_find_swapped_name_pairs(persons))


def _find_swapped_name_pairs(persons: DataFrame) -> DataFrame:
    """Find pairs with swapped first and last names. Each group has at most two persons."""
    name_cols = ("first_key", "last_key")
    return (
        persons.dropna(subset="dob")
        .groupBy("dob", least(*name_cols), greatest(*name_cols))
        .agg(F.min("person_id").alias("person_a"), F.max("person_id").alias("person_b"))
        .filter(col("person_a") < col("person_b"))
        .select("person_a", "person_b", "dob", lit("swapped").alias("kind"))
    )


def _find_typo_pairs(persons: DataFrame) -> DataFrame:
    patterns = materialize(_build_wildcard_patterns(persons))
    left_df, right_df = (
        patterns.withColumnsRenamed(
            {"person_id": f"person_{side}", "name": f"name_{side}"}
        )
        for side in "ab"
    )
    return (
        left_df.join(right_df, ["pattern", *_BLOCKING_COLUMNS])
        .filter(
            (col("person_a") < col("person_b")) & _one_edit_apart("name_a", "name_b")
        )
        .select("person_a", "person_b", "dob", "kind")
        .distinct()
    )


def build_near_name_edges(persons: DataFrame) -> DataFrame:
    """Build a sparse edge list connecting all near matches: up to one per person and pattern."""
    # A pattern has at most one person per code point, so the window partition size is bounded.
    representative = F.min(struct("person_id", "name")).over(
        Window.partitionBy("pattern", *_BLOCKING_COLUMNS)
    )
    return (
        _build_wildcard_patterns(persons)
        .withColumn("hub", representative)
        .filter(_one_edit_apart("hub.name", "name"))
        .select(
            col("hub.person_id").alias("person_a"), col("person_id").alias("person_b")
        )
        .union(_find_swapped_name_pairs(persons).select("person_a", "person_b"))
    )


def _one_edit_apart(left_col: str, right_col: str) -> Column:
    return levenshtein(left_col, right_col, threshold=1) == 1


def _build_wildcard_patterns(persons: DataFrame) -> DataFrame:
    """Hash the variants of each name with a wildcard inserted or substituted for one code point.

    Names in the same block that share a pattern have edit distance 1, barring hash collisions.
    """
    name = col("name")
    start = col("start")
    end = col("end")
    pattern = xxhash64(
        *_BLOCKING_COLUMNS, start, left(name, start), substr(name, end + 1)
    )
    return (
        _find_candidate_names(persons)
        .withColumn("start", explode(sequence("edit_from", "edit_to")))
        .withColumn("end", explode(array(start, start + 1)))
        .filter(end <= F.length(name))
        .select("person_id", "name", *_BLOCKING_COLUMNS, pattern.alias("pattern"))
    )


def _find_candidate_names(persons: DataFrame) -> DataFrame:
    """Find names that may have a near match, with the range of possible edit positions.

    A single edit leaves one half of a name unchanged, so a half can contain the edit only if
    another name in the block shares the opposite half. Most names therefore need no patterns.
    """

    def make_name_struct(kind: str, name_col: str, other_col: str) -> Column:
        return struct(
            lit(kind).alias("kind"),
            col(name_col).alias("name"),
            col(other_col).alias("other"),
        )

    name_structs = array(
        make_name_struct("first_name", "first_key", "last_key"),
        make_name_struct("last_name", "last_key", "first_key"),
    )
    names = persons.dropna(subset="dob").select(
        "person_id", "dob", inline(name_structs)
    )
    halves = names.select("person_id", "kind", inline(_hash_name_halves(col("name"))))
    edit_ranges = (
        GroupWindows(halves, ["half"], ["person_id"])
        .add(halves, company=group_count())
        .filter(col("company") > 1)
        .groupBy("person_id", "kind")
        .agg(F.min("edit_from").alias("edit_from"), F.max("edit_to").alias("edit_to"))
    )
    return names.join(edit_ranges, ["person_id", "kind"])


def _hash_name_halves(name: Column) -> Column:
    """Hash each half of a name with its blocking key, and attach the opposite half's range.

    A pair of names is split at the midpoint of the shorter one, which may be this name or one that
    is a code point shorter.
    """

    def hash_half(
        text: Column, segment_id: Column, edit_from: Column, edit_to: Column
    ) -> Column:
        half_hash = xxhash64(*_BLOCKING_COLUMNS, segment_id, text).alias("half")
        return struct(half_hash, edit_from.alias("edit_from"), edit_to.alias("edit_to"))

    length, halves = F.length(name), []
    for min_length in (length, length - 1):
        midpoint = shiftright(min_length, 1)
        halves.append(hash_half(left(name, midpoint), min_length * 2, midpoint, length))
        halves.append(
            hash_half(
                right(name, min_length - midpoint), min_length * 2 + 1, lit(0), midpoint
            )
        )
    return array(*halves)


def with_name_clusters(requests: DataFrame) -> DataFrame:
    """Return the named requests, each assigned to its person's cluster of near-matching names.

    Adds ``cluster_id`` (the minimum request id), ``spelling_count`` and ``request_count``.
    """
    persons = build_person_table(requests)
    clusters = with_cluster_columns(
        persons,
        "person_id",
        build_near_name_edges(persons),
        request_count=group_sum(col("requests")),
    ).select(
        *PERSON_KEY_COLUMNS,
        "cluster_id",
        col("cluster_size").alias("spelling_count"),
        "request_count",
    )
    return join_lookup(
        filter_named_requests(requests),
        clusters,
        PERSON_KEY_COLUMNS,
        "inner",
        nulls_match=True,
    )
