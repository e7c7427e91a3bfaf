"""Distributed similarity join, partitioned into signature trees that each fit in one task."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from repeatscan.llm import ragged
from repeatscan.llm.signature_tree import SignatureTree, link_leaves
from repeatscan.operators.graphs import connected_components
from repeatscan.operators.lookups import join_lookup
from repeatscan.session import get_shuffle_partitions
from repeatscan.storage.scratch import materialize

# Per-set overhead added to its token count. This caps the number of leaves when sets are tiny.
_LEAF_WEIGHT = 256
_MIN_TREE_WEIGHT = 64 * _LEAF_WEIGHT
_PROBE_COLUMNS = ("id", "hub", "weight", "tree")


class SignatureForest:
    """Signature trees over a materialized table of ``id``, ``tokens``, ``size`` and ``copies``.

    Args:
        tree_weight: Approximate maximum number of tokens per tree and per probe batch. Trees are
            made smaller if needed to spread the work across all shuffle partitions.
    """

    def __init__(
        self, sets: DataFrame, percent: int, count_links: bool, tree_weight: int
    ) -> None:
        self._sets = sets
        self._percent = percent
        self._count_links = count_links
        self.set_count, total_weight = sets.agg(
            count("*"), zeroifnull(F.sum(_set_weight())) + 1
        ).first()
        weight_per_partition = total_weight // get_shuffle_partitions(sets.sparkSession)
        self._tree_weight = min(
            tree_weight, max(weight_per_partition, _MIN_TREE_WEIGHT)
        )
        self._groves = ceil(2 * total_weight / self._tree_weight)

    def link(self, rare_tokens: DataFrame) -> DataFrame:
        """Return rows of ``id``, a ``root`` that it is connected to, and a partial ``links`` count.

        Args:
            rare_tokens: A materialized table of ``id``, ``size``, ``token`` and ``reach``. Any two
                matching sets must share a token where each one's reach is at least the other's size.
        """
        assignments = self._plant(rare_tokens)
        postings = rare_tokens.join(assignments, "id").withColumn("settled", lit(False))
        skewed = assignments.filter(col("parts") > 2)
        if self._count_links or skewed.isEmpty():
            return self._traverse(assignments, _route_probes(postings))

        # Avoid all-pairs probing among a large cluster's trees: first join each with only the adjacent
        # tree and the hubs. Sets that end up in a token's largest component then skip probing on it.
        chained = skewed.filter(col("part") > 0).withColumn(
            "tree", col("tree") - self._groves
        )
        hub_trees = skewed.select(col("hub").alias("id"), "tree").distinct()
        hubs = join_lookup(hub_trees, assignments.drop("tree"), "id", "inner")
        initial_probes = (
            chained.select(*_PROBE_COLUMNS)
            .union(hubs.select(*_PROBE_COLUMNS))
            .distinct()
        )
        initial_links = self._traverse(skewed, initial_probes)
        postings = self._store(
            _mark_largest_component(
                postings, connected_components(initial_links.select("id", "root"))
            )
        )
        return initial_links.union(self._traverse(assignments, _route_probes(postings)))

    def _plant(self, rare_tokens: DataFrame) -> DataFrame:
        """Assign a ``tree`` to each set that may match on a rare token, and materialize the result.

        A token's hub is the most representative set containing it. Each set takes the hub of its
        most frequent rare token, so near-duplicates usually share a hub. Hubs are hashed into
        buckets (``grove``), which are split into trees.
        """
        token_hub = max_by("id", struct(col("reach") / col("size"), "id")).alias("hub")
        token_stats = rare_tokens.groupBy("token").agg(
            count("*").alias("holders"), token_hub, *_size_range()
        )
        shared_tokens = join_lookup(
            rare_tokens, token_stats.filter(col("holders") > 1), "token", "inner"
        )
        hub = max_by("hub", struct("holders", "hub")).alias("hub")
        set_hubs = (
            shared_tokens.filter(_passes_size_filter())
            .groupBy("id", _set_weight())
            .agg(hub)
        )
        set_hubs = set_hubs.withColumn(
            "grove", pmod(xxhash64("hub"), lit(self._groves))
        )
        tree_id = col("part") * self._groves + col("grove")
        return self._store(self._deal(set_hubs, "grove").withColumn("tree", tree_id))

    def _deal(self, df: DataFrame, key: str) -> DataFrame:
        """Salt each key: hash its rows to a ``part``, with ``parts`` set by their total weight."""
        df = self._store(df)
        part_counts = df.groupBy(key).agg(
            F.ceil(F.sum("weight") / self._tree_weight).alias("parts")
        )
        salt = pmod(xxhash64("id", lit(key)), col("parts"))
        return join_lookup(df, part_counts, key).withColumn("part", salt)

    def _traverse(self, assignments: DataFrame, probes: DataFrame) -> DataFrame:
        percent = self._percent
        count_links = self._count_links

        def join_batch(batch: pa.Table) -> pa.Table:
            return _join_probe_batch(batch, percent, count_links)

        probe_df = self._deal(probes, "tree")
        build_df = assignments.select("id", "hub", "tree")
        build_df = join_lookup(
            build_df, probe_df.select("tree", "parts").distinct(), "tree"
        )
        all_salts = explode(sequence(lit(0), zeroifnull(col("parts") - 1)))
        build_df = (
            build_df.withColumn("part", all_salts)
            .drop("parts")
            .withColumn("host", lit(True))
        )
        combined_df = build_df.union(
            probe_df.select("id", "hub", "tree", "part", lit(False))
        )
        grouped = combined_df.join(self._sets, "id").groupBy("tree", "part")
        return self._store(
            grouped.applyInArrow(join_batch, "id long, root long, links long")
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.set_count)


def _set_weight() -> Column:
    return (col("size") + _LEAF_WEIGHT).alias("weight")


def _size_range() -> list[Column]:
    """Return the aggregates that ``_passes_size_filter`` needs over sets sharing a rare token."""
    return [F.min("size").alias("smallest"), F.max("reach").alias("farthest")]


def _passes_size_filter() -> Column:
    return (col("smallest") <= col("reach")) & (col("size") <= col("farthest"))


def _route_probes(postings: DataFrame) -> DataFrame:
    """Return the other trees each set must probe. Of two non-``settled`` sets, only one probes."""
    targets = postings.groupBy("token", "tree").agg(
        F.max("settled").alias("stays"), *_size_range()
    )
    probes = postings.filter(~col("settled")).withColumnRenamed("tree", "home")
    target, source = col("tree"), col("home")
    return (
        join_lookup(probes, targets, "token", "inner")
        .filter(
            _passes_size_filter()
            & ((target < source) | ((target > source) & col("stays")))
        )
        .select(*_PROBE_COLUMNS)
        .distinct()
    )


def _mark_largest_component(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``settled`` on the postings in each token's largest known connected component."""
    labelled = postings.join(components.toDF("id", "component"), "id", "left")
    sizes = labelled.dropna(subset="component").groupBy("token", "component").count()
    largest = sizes.groupBy("token").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    in_largest = coalesce(col("component") == col("largest.component"), lit(False))
    return join_lookup(labelled, largest, "token").withColumn("settled", in_largest)


def _join_probe_batch(batch: pa.Table, percent: int, count_links: bool) -> pa.Table:
    """Join one tree's sets with one probe batch. The first batch also self-joins the tree."""
    is_build = batch["host"].to_numpy()
    sizes = batch["size"].to_numpy()
    # Cluster sets by hub and order the clusters by mean size to keep the node bounds tight.
    cluster_ids = np.unique(batch["hub"].to_numpy(), return_inverse=True)[1]
    mean_sizes = np.bincount(cluster_ids, sizes) / np.bincount(cluster_ids)
    batch = batch.take(
        np.lexsort((sizes, cluster_ids, mean_sizes[cluster_ids], ~is_build))
    )

    tree = SignatureTree(*ragged.from_lists(batch["tokens"]), percent)
    is_first_batch = batch["part"][0].as_py() == 0
    copies = batch["copies"].to_numpy()
    ids = batch["id"].to_numpy()
    labels, links = link_leaves(
        tree, copies, int(is_build.sum()), is_first_batch, count_links
    )
    roots = ids.copy()
    np.minimum.at(roots, labels, ids)
    return pa.table({"id": ids, "root": roots[labels], "links": links}).filter(
        links > 0
    )
