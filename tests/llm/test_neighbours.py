from collections import defaultdict

import numpy as np
import pytest

from icelane.llm import neighbours
from icelane.llm.neighbours import find_nearest_neighbours
from icelane.llm.queries import embedding_neighbours
from icelane.llm.routing import partition_graph, fit_router, build_knn_graph
from tests.llm.support import (
    CROSS_JOIN_NODE_PATTERN,
    EDGE_CASE_VECTORS,
    VECTOR_SCHEMA,
    make_df,
    read_stored_rows,
    with_conflicting_columns,
)


def make_clustered_vectors(num_vectors, num_clusters, seed=0):
    rng = np.random.default_rng(seed)
    centroids = 3 * rng.standard_normal((num_clusters, 16))
    return (
        centroids[np.arange(num_vectors) % num_clusters]
        + rng.standard_normal((num_vectors, 16))
    ).astype("f4")


def validate_and_compute_recall(results, rows, query_ids, k):
    """Validate the ranks and distances in the results, and return recall@k against exact search."""
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}
    matches_by_query, hits = defaultdict(list), 0
    for row in sorted(results, key=lambda row: row["rank"]):
        matches_by_query[row.query_id].append(row)
    assert matches_by_query.keys() == set(query_ids)
    for query_id, matches in matches_by_query.items():
        distances = {
            n: np.linalg.norm(v - vectors[query_id])
            for n, v in vectors.items()
            if n != query_id
        }
        assert [row["rank"] for row in matches] == list(range(1, k + 1))
        assert [row.score for row in matches] == pytest.approx(
            [distances[r.vec_id] for r in matches], rel=1e-12
        )
        assert matches == sorted(matches, key=lambda row: (row.score, row.vec_id))
        true_neighbours = sorted(distances, key=lambda n: (distances[n], n))[:k]
        hits += len({row.vec_id for row in matches} & set(true_neighbours))
    return hits / (k * len(matches_by_query))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1000, 14)
    graph = build_knn_graph(points)
    partition_ids = partition_graph(points, graph, 7)
    assert np.ptp(np.bincount(partition_ids)) <= 1
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_router_colocates_unseen_points_with_their_neighbours():
    points = make_clustered_vectors(2000, 14)
    partition_ids = fit_router(points[:1000].astype(float), 7, seed=0).home(
        points[1000:]
    )
    assert (
        partition_ids[build_knn_graph(points[1000:])] == partition_ids[:, None]
    ).mean() > 0.85
    assert np.bincount(partition_ids).max() < 250


def test_few_probes_reach_high_recall_on_rows_outside_router_sample(spark, all_plans):
    rows = list(enumerate(make_clustered_vectors(3000, 41).tolist()))
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "partition", "vector", "score", "rank"
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, sample_size=1000, measured_queries=50
    )
    results = result_df.collect()
    assert validate_and_compute_recall(results, rows, range(0, 3000, 20), 10) >= 0.9
    assert results[0].probes <= results[0].partitions / 4
    assert not CROSS_JOIN_NODE_PATTERN.search(all_plans(result_df))


def test_tiled_search_handles_skew_from_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VALUES", 16 * 25)
    points = make_clustered_vectors(600, 10)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), k=4, recall=1.0
    ).collect()
    assert validate_and_compute_recall(results, rows, range(0, 600, 5), 4) == 1


def test_query_probes_extra_partitions_until_it_has_k_candidates(spark):
    rows = list(enumerate(make_clustered_vectors(200, 5).tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 3"), k=120, recall=0.01
    ).collect()
    assert (
        results[0].probes == 1
        and validate_and_compute_recall(results, rows, range(3), 120) > 0.5
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [*enumerate(EDGE_CASE_VECTORS, 10), (None, [1.0, 1.0])]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, None),
    ]
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    assert sorted(
        row[:4] for row in find_nearest_neighbours(vectors_df, vectors_df).collect()
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 4.0),
    ]


def test_returns_no_neighbours_without_candidates_of_same_dimension(spark):
    queries_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    for candidates in ([], [(1, [1.0]), (2, [1.0, 1.0])]):
        assert (
            find_nearest_neighbours(
                make_df(spark, VECTOR_SCHEMA, candidates), queries_df
            ).count()
            == 0
        )


def test_recall_on_sample(spark, sample):
    rows = read_stored_rows(sample, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, sample).collect(), rows, query_ids, 10
        )
        >= 0.9
    )
