"""Graph algorithms that converge in a logarithmic number of iterations.

Each iteration is materialized to a scratch table, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from repeatscan.operators.lookups import join_lookup
from repeatscan.operators.windows import (
    WindowAggregate,
    GroupWindows,
    group_count,
    group_min,
)
from repeatscan.storage.scratch import materialize


def with_cluster_columns(
    nodes: DataFrame, id_col: str, edges: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    """Add ``cluster_id`` (the minimum id in the node's connected component) and ``cluster_size``.

    An isolated node forms a singleton cluster. ``aggregates`` adds more per-cluster aggregates.
    """
    labels = connected_components(edges).withColumnRenamed("node", id_col)
    labelled_nodes = nodes.join(labels, id_col, "left")
    clustered_nodes = GroupWindows(labels, ["component"], [id_col]).add(
        labelled_nodes.withColumn("component", coalesce("component", id_col)),
        cluster_id=group_min(col(id_col)),
        cluster_size=group_count(),
        **aggregates,
    )
    return clustered_nodes.drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph from a two-column edge list.

    The graph is contracted until no edges remain: each node picks the lowest-ranked of itself and
    its neighbours as its leader, and edges are remapped to connect leaders. The first iteration
    ranks by id, which resolves the common case of a star centred on its minimum id in one step.
    Later iterations rank by a reseeded hash, which shrinks any graph, including long chains, by a
    constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Returns:
        A materialized table of ``node`` and ``component``, excluding isolated nodes. The label is
        one of the component's node ids, not necessarily the minimum.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    contractions = []
    initial_edge_count = edge_count = edges.count()
    while edge_count or not contractions:
        leaders = materialize(_choose_leaders(edges, len(contractions)), edge_count)
        contractions.append(leaders)
        contracted_edges = _relabel(_relabel(edges, "a", leaders), "b", leaders)
        edges = materialize(_normalize_edges(contracted_edges).distinct(), edge_count)
        edge_count = edges.count()

    # Compose the contractions in reverse (smallest first) so the largest is joined only once.
    labels = reduce(
        lambda acc, mapping: _relabel(mapping, "leader", acc), reversed(contractions)
    )
    labels = labels.withColumnRenamed("leader", "component")
    return labels if len(contractions) == 1 else materialize(labels, initial_edge_count)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints)


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration)) if iteration else col(node_col)

    candidate = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(explode(array("a", "b")).alias("node"), candidate.alias("option"))
        .groupBy("node")
        .agg(min_by("option", sort_key("option")).alias("leader"))
    )


def _relabel(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    joined_df = join_lookup(df, leaders.toDF(node_col, "_leader"), node_col)
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each child's root in a forest given as a (child, parent) edge list.

    Uses pointer jumping: each unresolved node moves to its ancestor's ancestor, doubling the
    distance covered in each iteration. The edges must be acyclic.

    Returns:
        ``node``, ``parent``, ``root`` and ``hops``, the number of edges between node and root.
    """
    edges = parents.toDF("node", "parent")
    initial_state = {"root": col("parent"), "hops": lit(1), "arrived": lit(False)}
    paths = materialize(edges.withColumns(initial_state))
    while not (unresolved_paths := paths.filter(~col("arrived"))).isEmpty():
        ancestor_paths = paths.select(
            col("node").alias("root"), struct("root", "hops", "arrived").alias("onward")
        )
        extended_paths = join_lookup(unresolved_paths, ancestor_paths, "root").select(
            "node",
            "parent",
            coalesce("onward.root", "root").alias("root"),
            (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            coalesce("onward.arrived", lit(True)).alias("arrived"),
        )
        paths = materialize(paths.filter("arrived").union(extended_paths))
    return paths.drop("arrived")
