"""Tests for top-k inner product search against brute-force scoring of all pairs."""

from math import floor, inf, nan

import numpy as np
import pytest

from repeatscan.llm import top_k
from repeatscan.llm.queries import nearest_vectors
from tests.llm.corpus import read_rows, write_corpus
from tests.support import plan_of, collect_tuples


def brute_force_top_k(vectors, query_stride, k):
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, neighbour_id, -neg_score)
            for rank, (neg_score, neighbour_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def search(spark, vectors, query_stride, k, **tile_sizes):
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )
    return top_k.top_k_by_inner_product(
        vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df, k, **tile_sizes
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = 1000 * np.vstack([np.eye(6), -np.eye(6)]).astype(int)
    return centroids[rng.integers(0, 12, count)] + rng.integers(-3, 4, (count, 6))


def test_sample_neighbours_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    vectors = {
        row["vec_id"]: [floor(256 * x) for x in row["embedding"]] for row in rows
    }
    assert sorted(
        collect_tuples(nearest_vectors(spark, sample_dir))
    ) == brute_force_top_k(vectors, 50, 5)


@pytest.mark.parametrize("shape", ["clusters", "ties", "norms", "hot", "huge"])
def test_search_with_small_tiles_matches_brute_force_across_distributions(spark, shape):
    rng = np.random.default_rng(1)
    points = {
        "clusters": generate_clustered_vectors(900),
        "ties": rng.integers(-1, 2, (900, 3)),
        "norms": rng.integers(-9, 10, (900, 2)) * 10 ** rng.integers(0, 5, (900, 1)),
        "hot": np.where(rng.random((900, 1)) < 0.4, 7, generate_clustered_vectors(900)),
        "huge": rng.integers(-3, 3, (200, 4)) + 10**9,
    }[shape]
    vectors = dict(enumerate(points.tolist(), -100))
    result_df = search(spark, vectors, 7, 4, query_rows=20, vector_rows=150)
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(vectors, 7, 4)
    assert "NestedLoop" not in plan_of(result_df) and "Cartesian" not in plan_of(
        result_df
    )


def test_routes_vectors_only_to_queries_in_same_cluster(spark, monkeypatch):
    routed_dfs, original_send = {}, top_k._send

    def send_spy(assigned_df, routes, side, other_side):
        routed_dfs[side] = original_send(assigned_df, routes, side, other_side)
        return routed_dfs[side]

    monkeypatch.setattr(top_k, "_send", send_spy)
    search(
        spark,
        dict(enumerate(generate_clustered_vectors(6000).tolist())),
        10,
        5,
        query_rows=50,
    )
    assert routed_dfs["vector"].count() < 3 * 6000
    assert routed_dfs["query"].select("bundle", "query_part").distinct().count() >= 12


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid = {50: None, 100: [1.0, None], 1: [nan, 1.0], 2: [1.0, -inf]}
    valid = {0: [0.5, -0.001], 150: [0.0, 0.0], 3: [], 4: [1.0], 5: [0.25, 0.5, 1.0]}
    rows = [
        {"vec_id": n, "embedding": v}
        for n, v in [*(invalid | valid).items(), (4, [1.0])]
    ]
    vectors = {
        vec_id: [floor(256 * x) for x in vector] for vec_id, vector in valid.items()
    }
    result_df = nearest_vectors(spark, write_corpus(tmp_path, embeddings=rows))
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(vectors, 50, 5)


@pytest.mark.parametrize("vectors", [{0: [1]}, {1: [1], 2: [2]}, {0: [], 1: []}])
def test_handles_no_candidates_no_queries_and_zero_dimensions(spark, vectors):
    assert collect_tuples(search(spark, vectors, 50, 5)) == brute_force_top_k(
        vectors, 50, 5
    )
