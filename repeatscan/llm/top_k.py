"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

Queries and vectors are partitioned into cells by their nearest pivot. Per-cell statistics bound the
search radius of each cell's queries, and a vector is replicated only to query cells for which it is
a candidate (Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce", 2012).

The inner product is not a metric, so distances are computed in a lifted space: vectors are scaled
into the unit ball and lifted onto the unit sphere by an extra coordinate, and queries are
normalized to unit length. A smaller distance then means a higher score (Bachrach et al., "Speeding
up the Xbox recommender system", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from repeatscan.llm import ragged
from repeatscan.llm.sampling import sample_by_hash
from repeatscan.llm.texts import to_struct_array, with_struct_fields
from repeatscan.session import run_concurrently
from repeatscan.storage.files import create_empty_df
from repeatscan.storage.scratch import materialize

_SAMPLE_ROWS_PER_PIVOT = 16
# Bounds are widened by more than the rounding error of a distance, so that ties are never pruned.
_TOLERANCE = 1e-6
_QUERIES_PER_PRODUCT = 128


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or not all finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    *,
    max_pivots: int = 512,
    query_rows: int = 4096,
    vector_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs have an integer id and an integer array. A vector with the same id as the query is
    excluded, and ties are broken by the smaller id. Rows with a null id, vector or component are
    dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range.

    Neither side is broadcast. If the vectors are not clustered, the bounds prune nothing and the
    join degrades to a block nested loop join.

    Args:
        max_pivots: Limits the size of the cell statistics and, quadratically, of the broadcast
            routing table. Pivots are fitted on 16 vectors each and affect only performance, never
            the result.
        query_rows, vector_rows: Approximate maximum number of rows per task for each side.

    Returns:
        ``query_id``, ``rank`` (1-based), the id column and ``score``.
    """
    spark = vectors.sparkSession
    queries, vectors = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    space = _fit_pivot_space(vectors, max_pivots)
    if space is None:
        schema_ddl = f"query_id long, rank int, `{id_column}` long, score long"
        return create_empty_df(spark, StructType.fromDDL(schema_ddl))

    queries, vectors = _deduplicate_by_id(queries), _limit_duplicate_vectors(
        _deduplicate_by_id(vectors), k + 1
    )
    queries, vectors = run_concurrently(
        spark,
        lambda: _assign_cells(queries, space, True),
        lambda: _assign_cells(vectors, space, False),
    )
    query_stats, vector_stats = run_concurrently(
        spark,
        lambda: _compute_cell_stats(queries, space, 1),
        lambda: _compute_cell_stats(vectors, space, k + 1),
    )
    bounds = _compute_pruning_bounds(space, query_stats, vector_stats, k + 1)
    query_routes, vector_routes = _build_routing_tables(
        bounds, query_stats, vector_stats, query_rows, vector_rows
    )
    tiled_queries = _send(
        queries, spark.createDataFrame(query_routes), "query", "vector"
    )
    tiled_vectors = _send(
        vectors, spark.createDataFrame(vector_routes), "vector", "query"
    )

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _compute_tile_top_k(
            query_table, vector_table, bounds, space.dimensions, k
        )

    tile_keys = ("bundle", "query_part", "vector_part")
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(tiled_vectors.groupBy(*tile_keys))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        tiles.applyInArrow(search_tile, "query_id long, id long, score long")
        .select("query_id", rank.alias("rank"), col("id").alias(id_column), "score")
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    )
    rows = rows.toDF("id", "vector")
    return rows.filter(col("id").isNotNull() & forall("vector", isnotnull))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` rows per distinct vector.

    Duplicates tie for every query, so only those with the smallest ids can reach the top k.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= max_copies)
        .drop("place")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``dimensions``.

    No stored vector is longer than that, so truncated components contribute 0 to the score.
    """
    values, offsets = ragged.from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        ragged.ranges(offsets[:-1], lengths)
    ]
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared, 0))


@dataclass
class _PivotSpace:
    """The lifted space of a vector table and the pivots that partition it."""

    dimensions: int
    greatest_norm: float
    pivots: np.ndarray | None = None

    def lift(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool
    ) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions) / self.greatest_norm
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if are_queries:
            return np.hstack(
                [points / np.where(norms > 0, norms, 1), np.zeros_like(norms)]
            )
        return np.hstack([points, np.sqrt(np.maximum(1 - norms**2, 0))])


def _assign_cells(rows: DataFrame, space: _PivotSpace, are_queries: bool) -> DataFrame:
    """Add each row's ``cell`` and ``distance`` to that cell's pivot, and materialize the result."""

    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                points = space.lift(batch[start : start + 2048], are_queries)
                distances = _pairwise_distances(points, space.pivots)
                yield to_struct_array(
                    cell=distances.argmin(axis=1), distance=distances.min(axis=1)
                )

    assignment = arrow_udf(find_nearest_pivots, "cell long, distance double")("vector")
    return materialize(with_struct_fields(rows, assignment))


def _fit_pivot_space(vectors: DataFrame, max_pivots: int) -> _PivotSpace | None:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats = vectors.agg(F.count("*"), F.max(size("vector")), F.max(squared_norm))
    count, dimensions, max_squared_norm = stats.first()
    if not count:
        return None
    space = _PivotSpace(dimensions, sqrt(max_squared_norm) or 1.0)
    n_pivots = min(max_pivots, isqrt(count))
    sample = sample_by_hash(
        vectors, "id", n_pivots * _SAMPLE_ROWS_PER_PIVOT, count
    ).toArrow()
    points = space.lift((sample or vectors.limit(1).toArrow())["vector"], False)

    # A few k-means iterations make the cells compact, which tightens the pruning bounds.
    space.pivots = np.unique(points[:n_pivots], axis=0)
    for _ in range(4):
        cells = _pairwise_distances(points, space.pivots).argmin(axis=1)
        space.pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return space


@dataclass(frozen=True)
class _CellStats:
    """Per-cell row count, maximum distance to the pivot and smallest few distances to the pivot."""

    rows: np.ndarray
    radius: np.ndarray
    innermost: np.ndarray


def _compute_cell_stats(
    placed: DataFrame, space: _PivotSpace, n_nearest: int
) -> _CellStats:
    n_cells = len(space.pivots)
    stats = _CellStats(
        np.zeros(n_cells, int), np.zeros(n_cells), np.full((n_cells, n_nearest), np.inf)
    )
    for cell, count, radius in (
        placed.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.rows[cell], stats.radius[cell] = count, radius
    rank = (
        F.row_number()
        .over(Window.partitionBy("cell").orderBy("distance"))
        .alias("place")
    )
    nearest = placed.select("cell", rank, "distance").filter(col("place") <= n_nearest)
    for cell, rank, distance in nearest.collect():
        stats.innermost[cell, rank - 1] = distance
    return stats


def _compute_pruning_bounds(
    space: _PivotSpace,
    query_stats: _CellStats,
    vector_stats: _CellStats,
    n_neighbours: int,
) -> np.ndarray:
    """Return the minimum distance from its pivot at which a vector can be a candidate.

    The result is indexed by query cell and vector cell, and is infinite for pruned cell pairs.
    """
    pivot_distances = _pairwise_distances(space.pivots, space.pivots)
    # By the triangle inequality, every query in a cell has n_neighbours vectors within knn_radius.
    kth_distances = [
        np.sort(row[:, None] + vector_stats.innermost, axis=None)[n_neighbours - 1]
        for row in pivot_distances
    ]
    knn_radius = query_stats.radius + kth_distances + _TOLERANCE
    search_radius = (query_stats.radius + knn_radius)[:, None]
    # Vectors are assigned to their nearest pivot, so they lie beyond the bisecting hyperplane.
    is_pruned = (
        (pivot_distances / 2 > search_radius)
        | (pivot_distances - search_radius > vector_stats.radius)
        | (vector_stats.rows == 0)
    )
    return np.where(is_pruned, np.inf, np.maximum(pivot_distances - search_radius, 0))


def _build_routing_tables(
    bounds: np.ndarray,
    query_stats: _CellStats,
    vector_stats: _CellStats,
    query_rows: int,
    vector_rows: int,
) -> tuple[pa.Table, pa.Table]:
    """Build the query and vector routing tables, which map cells to bundles and partition counts.

    Small query cells with similar candidates are packed into one bundle, so that those vectors are
    shuffled only once. A bundle's queries and vectors are each split into partitions of bounded
    size, which also handles skewed cells.
    """
    is_candidate = np.isfinite(bounds)
    pending = np.flatnonzero(query_stats.rows)
    query_routes = []
    vector_routes = []
    while len(pending):
        pending = pending[
            np.argsort(
                (is_candidate[pending] != is_candidate[pending[0]]).sum(1),
                kind="stable",
            )
        ]
        n_cells = max(
            1,
            np.searchsorted(np.cumsum(query_stats.rows[pending]), query_rows, "right"),
        )
        query_cells, pending = pending[:n_cells], pending[n_cells:]
        min_distances = bounds[query_cells].min(axis=0)
        vector_cells = np.flatnonzero(np.isfinite(min_distances))
        bundle = {
            "bundle": query_cells[0],
            "query_parts": ceil(query_stats.rows[query_cells].sum() / query_rows),
            "vector_parts": ceil(vector_stats.rows[vector_cells].sum() / vector_rows),
        }
        query_routes += [{"cell": cell, "least": 0.0, **bundle} for cell in query_cells]
        vector_routes += [
            {"cell": cell, "least": min_distances[cell], **bundle}
            for cell in vector_cells
        ]
    int_fields = dict.fromkeys(
        ["cell", "bundle", "query_parts", "vector_parts"], pa.int64()
    )
    schema = pa.schema({**int_fields, "least": pa.float64()})
    return pa.Table.from_pylist(query_routes, schema), pa.Table.from_pylist(
        vector_routes, schema
    )


def _send(placed: DataFrame, routes: DataFrame, own: str, other: str) -> DataFrame:
    """Hash each row to one ``own`` partition and replicate it to every ``other`` partition."""
    routed = placed.join(broadcast(routes), "cell").filter(
        col("distance") >= col("least")
    )
    return routed.select(
        *placed.columns,
        "bundle",
        pmod(xxhash64("id"), col(f"{own}_parts")).alias(f"{own}_part"),
        explode(sequence(lit(0), col(f"{other}_parts") - 1)).alias(f"{other}_part"),
    )


def _compute_tile_top_k(
    queries: pa.Table, vectors: pa.Table, bounds: np.ndarray, dimensions: int, k: int
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    query_cells = queries["cell"].to_numpy()
    ids, cells, distances = (
        vectors[name].to_numpy() for name in ("id", "cell", "distance")
    )
    query_matrix, vector_matrix = _cast_to_exact_dtype(
        *(_to_matrix(side["vector"], dimensions) for side in (queries, vectors))
    )

    results = [np.zeros((3, 0), np.int64)]
    for cell in np.unique(query_cells):
        candidate_idx = np.flatnonzero(distances >= bounds[cell, cells])
        candidates = (
            vector_matrix.T
            if len(candidate_idx) == len(ids)
            else vector_matrix[candidate_idx].T
        )
        query_idx = np.flatnonzero(query_cells == cell)
        for start in range(
            0, len(query_idx) if len(candidate_idx) else 0, _QUERIES_PER_PRODUCT
        ):
            batch_idx = query_idx[start : start + _QUERIES_PER_PRODUCT]
            scores = np.clip(
                query_matrix[batch_idx] @ candidates, -(2**63), 2**63 - 1
            ).astype(np.int64)
            results.append(
                _select_top_k(query_ids[batch_idx], ids[candidate_idx], scores, k)
            )
    return pa.table(dict(zip(["query_id", "id", "score"], np.hstack(results))))


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64, which is fast and exact while sums stay below 2**53, else to Python ints."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**53:
        return left, right
    return queries.astype(object), vectors.astype(object)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's top ``k`` matches as three rows: query ids, vector ids and scores."""
    # Take k + 1 candidates, since one of them may be a self-match.
    kth = max(len(ids) - k - 1, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero((scores >= threshold) & (query_ids[:, None] != ids))
    order = np.lexsort((ids[columns], ~scores[rows, columns], rows))
    top_k = order[ragged.ranges(0, np.bincount(rows)) < k]
    return np.stack(
        [
            query_ids[rows[top_k]],
            ids[columns[top_k]],
            scores[rows[top_k], columns[top_k]],
        ]
    )
