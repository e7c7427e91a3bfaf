"""An exact Jaccard self-join on word shingles, using a forest of signature trees.

A single tree over the whole corpus would have saturated bitmaps in all but its lowest levels, and
its traversal would be quadratic. Instead, Spark builds many trees of bounded size, and each set
probes only the trees that could contain a match. No step introduces false negatives:

1. Identical sets are deduplicated, regardless of the number of copies.
2. Matching sets share much of their *prefixes*, the first tokens in hash order. A set with too many
   prefix tokens unique to it has no match. This prunes most sets and shuffles a third of all tokens.
3. Matching sets share one of their *rare* tokens, those that occur in the fewest sets. Remaining
   sets are partitioned into trees by shared rare tokens. Large groups are split across trees.
4. A set probes another tree only if one of its rare tokens passes the positional filter there. Each
   task traverses one tree with a bounded batch of probes and returns components rather than pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from repeatscan.llm import ragged
from repeatscan.llm.signature_forest import SignatureForest
from repeatscan.llm.texts import as_bytes, map_texts
from repeatscan.llm.words import WHITESPACE_TRANSLATION, WordBatch, hash_shingles
from repeatscan.operators.graphs import connected_components
from repeatscan.operators.lookups import exclude_by_ids, join_lookup, filter_by_ids
from repeatscan.session import configure_session
from repeatscan.storage.scratch import materialize


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words yields one shingle. A null text or one without words yields none.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(as_bytes(texts), WHITESPACE_TRANSLATION)
        hashes, offsets = hash_shingles(words.hashes(), words.counts, width)
        tokens = hashes.view(np.int64)
        distinct_mask = ragged.sort_rows(tokens, offsets)
        sizes = ragged.row_sums(distinct_mask, offsets)
        return ragged.to_lists(tokens[distinct_mask], ragged.lengths_to_offsets(sizes))

    return map_texts(text, lambda: shingle_batch, "array<long>")


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if the Jaccard similarity of their ``shingle_set`` meets a threshold.

    Attributes:
        percent: The similarity threshold, from 1 to 100. Comparisons use integer arithmetic.
        count_links: Also count each document's links. This requires comparing every pair of
            distinct near-duplicates, which finding the groups alone does not.
        tree_weight: The approximate maximum number of tokens per tree and per probe batch. It
            controls task memory and never affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    count_links: bool = False
    tree_weight: int = 1 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def groups(
        self, docs: DataFrame, text: str = "text", id_column: str = "doc_id"
    ) -> DataFrame:
        """Return a row per integer id: ``n_shingles``, ``component_id`` and optionally ``n_links``.

        ``component_id`` is the minimum id in the document's connected component. A text without
        words has no links. Rows with a null id are dropped. Duplicate rows count as one document,
        and if an id has several different texts, the one with the fewest shingles is used.
        """
        groups = self._groups(docs, text, id_column)
        return groups.drop("rows").withColumnRenamed("id", id_column)

    def deduplicate(
        self, docs: DataFrame, text: str = "text", id_column: str = "doc_id"
    ) -> DataFrame:
        """Keep one row with the minimum id from each group. All columns are preserved."""
        groups = self._groups(docs, text, id_column)
        is_first = (col("id") == col("component_id")).alias("is_first")
        duplicates = groups.filter(~is_first | (col("rows") > 1))
        duplicates = materialize(duplicates.select("id", is_first), docs.count())
        unique_docs = exclude_by_ids(
            docs.dropna(subset=id_column), duplicates.select("id").toDF(id_column)
        )
        repeated_docs = filter_by_ids(
            docs, duplicates.filter("is_first").select("id").toDF(id_column)
        )
        return unique_docs.unionByName(repeated_docs.dropDuplicates([id_column])).to(
            docs.schema
        )

    def _groups(self, docs: DataFrame, text: str, id_column: str) -> DataFrame:
        configure_session(docs.sparkSession)
        texts = docs.select(col(id_column).cast("long"), text).toDF("id", "text")
        texts = texts.dropna(subset="id")
        fingerprints = self._sets(texts).select("id", _set_fingerprint().alias("set"))
        documents = fingerprints.groupBy("id").agg(
            F.min("set").alias("set"), _count("rows")
        )
        documents = materialize(documents, row_count := texts.count())
        distinct_sets = materialize(
            documents.filter(col("set.size") > 0)
            .groupBy("set")
            .agg(
                F.min("id").alias("id"), _count("copies"), F.max("rows").alias("rows")
            ),
            row_count,
        )

        edges = self._link(self._hopeful_sets(texts, distinct_sets, row_count))
        components = connected_components(edges.select("id", "root")).toDF(
            "id", "component"
        )
        min_ids = components.groupBy("component").agg(F.min("id").alias("least"))
        set_results = distinct_sets.join(
            join_lookup(components, min_ids, "component"), "id", "left"
        )
        result_columns = [coalesce("least", "id").alias("component_id")]
        if self.count_links:
            link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
            set_results = set_results.join(link_counts, "id", "left")
            result_columns.append(
                (zeroifnull("links") + col("copies") - 1).alias("n_links")
            )
        return join_lookup(
            documents, set_results.select("set", *result_columns), "set"
        ).select(
            "id",
            "rows",
            col("set.size").alias("n_shingles"),
            coalesce("component_id", "id").alias("component_id"),
            *([zeroifnull("n_links").alias("n_links")] if self.count_links else []),
        )

    def _sets(self, texts: DataFrame) -> DataFrame:
        sets = texts.select(
            "id", shingle_set("text", self.shingle_words).alias("tokens")
        )
        return sets.withColumn("size", F.size("tokens").cast("long"))

    def _needed(self, size: Column) -> Column:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return floor((size * self.percent + 99) / 100)

    def _head_lengths(self, size: Column) -> tuple[Column, Column]:
        """Return a set's prefix length and how many of those tokens a match's prefix may lack.

        A match lacks at most ``size - min_overlap`` tokens, so a prefix that is longer by a margin
        contains that many of the first shared tokens. A match's prefix has at least the margin for
        its minimum size (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
        """

        def get_margin(n_tokens: Column) -> Column:
            return floor(n_tokens / 5) + 16

        min_overlap = self._needed(size)
        prefix_length = least(size, size - min_overlap + get_margin(size))
        return prefix_length, prefix_length - least(
            min_overlap, get_margin(min_overlap)
        )

    def _hopeful_sets(
        self, texts: DataFrame, distinct_sets: DataFrame, row_count: int
    ) -> DataFrame:
        """Materialize the distinct sets that pass the prefix filter, with their tokens."""
        prefix = F.slice("tokens", 1, self._head_lengths(col("size"))[0].cast("int"))
        prefix_tokens = self._sets(texts).select("id", explode(prefix).alias("token"))
        token_counts = prefix_tokens.groupBy("token").agg(
            F.min("id").alias("id"), _count("copies")
        )
        # A token is unique to a set if its frequency equals the set's number of copies.
        unique_counts = token_counts.groupBy("id", "copies").agg(_count("own"))
        _, max_missing = self._head_lengths(col("set.size"))
        is_prunable = (col("rows") == 1) & (zeroifnull("own") > max_missing)
        candidates = distinct_sets.join(unique_counts, ["id", "copies"], "left").filter(
            ~is_prunable
        )
        candidates = materialize(candidates.select("id", "copies"), row_count)
        sets = self._sets(filter_by_ids(texts, candidates.select("id"))).join(
            candidates, "id"
        )
        # An id with several texts is represented by the set with the minimum fingerprint.
        canonical_set = min_by(
            struct("tokens", "size", "copies"), _set_fingerprint()
        ).alias("chosen")
        return materialize(
            sets.groupBy("id").agg(canonical_set).select("id", "chosen.*"), row_count
        )

    def _link(self, sets: DataFrame) -> DataFrame:
        """Return edges from ``id`` to a connected ``root``, each with a partial ``links`` count."""
        forest = SignatureForest(sets, self.percent, self.count_links, self.tree_weight)
        return forest.link(materialize(self._rare_tokens(sets), forest.set_count))

    def _rare_tokens(self, sets: DataFrame) -> DataFrame:
        """Return each set's tokens that could be the rarest one it shares with a match.

        The overlap is then limited to this token and the more frequent ones, so no match is larger
        than ``reach`` (Xiao et al., "Efficient similarity joins for near duplicate detection").
        """
        size = col("size")
        tokens = sets.select("id", "size", explode("tokens").alias("token"))
        token_counts = (
            tokens.groupBy("token").agg(_count("holders")).filter(col("holders") > 1)
        )
        frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "token")
        max_overlap = row_number().over(frequency_window).cast("long")
        max_match_size = (
            floor(col("overlap") * (100 + self.percent) / self.percent) - size
        )
        return (
            join_lookup(tokens, token_counts, "token", "inner")
            .withColumn("overlap", max_overlap)
            .filter(col("overlap") >= self._needed(size))
            .select("id", "token", "size", max_match_size.alias("reach"))
        )


def _count(name: str) -> Column:
    return count("*").alias(name)


def _set_fingerprint() -> Column:
    """Return a struct that identifies a set by its size and two 64-bit hashes."""
    hashes = [xxhash64(lit(seed), "tokens").alias(f"hash{seed}") for seed in (1, 2)]
    return struct("size", *hashes)
