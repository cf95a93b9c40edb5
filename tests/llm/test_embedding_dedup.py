import math

import numpy as np
import pytest

from icelane.duckdb_sql import load_duckdb_sql
from icelane.llm.embedding_dedup import HyperplaneLSH, cluster_duplicate_embeddings
from icelane.llm.queries import embedding_duplicates
from tests.llm.support import (
    CROSS_JOIN_NODE_PATTERN,
    EDGE_CASE_VECTORS,
    VECTOR_SCHEMA,
    make_df,
    smallest_reachable,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_clusters(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = smallest_reachable(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )
    return [
        (vec_id, int(mask.sum()) - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, mask in zip(ids, adjacency)
    ]


def assign_shuffled_ids(rng, vectors):
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))


@pytest.mark.parametrize("count", [100, 10**9])
def test_lsh_meets_target_miss_rate_at_threshold_for_any_corpus_size(count):
    planes = np.linalg.qr(np.random.default_rng(0).standard_normal((4000, 64, 2)))[0]
    first = planes[..., 0]
    second = planes @ [0.95, math.sqrt(1 - 0.95**2)]
    lsh = HyperplaneLSH.sized_for(count, 0.95, miss_rate=0.02, seed=0)
    assert (lsh.buckets(first) == lsh.buckets(second)).any(axis=1).mean() > 0.97
    assert (lsh.buckets(first) == lsh.buckets(planes[..., 1])).mean() < 0.01


def test_chains_and_pairs_near_threshold_match_brute_force(spark, all_plans):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((150, 16))
    noisy = np.repeat(base_vectors[:40], 4, axis=0) + 0.25 * rng.standard_normal(
        (160, 16)
    )
    angles = np.cumsum(np.arccos([0.950001] * 9 + [0.949999] + [0.950001] * 5))
    chain = np.pad(np.c_[np.cos(angles), np.sin(angles)], ((0, 0), (0, 14)))
    duplicates = np.vstack(
        [noisy[:9], noisy[:3], 1e30 * base_vectors[50:53], 1e-30 * base_vectors[52:55]]
    )
    rows = assign_shuffled_ids(
        rng, np.vstack([base_vectors, noisy, chain, duplicates, -base_vectors[:5]])
    )
    df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "vector", "crowd", "copies", "kept"
    )
    result = cluster_duplicate_embeddings(df)
    assert_same_rows(result.collect(), brute_force_clusters(rows))
    assert not CROSS_JOIN_NODE_PATTERN.search(all_plans(result))


def test_large_clusters_of_exact_and_noisy_duplicates_match_brute_force(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    centroid_a, centroid_b = rng.standard_normal((2, 16))
    groups = [
        (centroid_a, 0.0, 150),
        (centroid_a, 0.02, 150),
        (centroid_a, 0.25, 60),
        (centroid_b, 0.02, 40),
    ]
    vectors = [
        mean + stddev * rng.standard_normal((n, 16)) for mean, stddev, n in groups
    ]
    rows = assign_shuffled_ids(
        rng, np.vstack([*vectors, rng.standard_normal((50, 16))])
    )
    df = make_df(spark, VECTOR_SCHEMA, rows)
    result = cluster_duplicate_embeddings(df, strip_vectors=32, tables_per_pass=20)
    assert_same_rows(result.collect(), brute_force_clusters(rows))


def test_invalid_vectors_form_singleton_clusters(spark):
    edge_case_rows = [*enumerate(EDGE_CASE_VECTORS * 2, 10), (5, [1.0, 1.0, 0.0])]
    rows = [
        *edge_case_rows,
        (None, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [2.0, 2.0]),
        (1, None),
    ]
    result = cluster_duplicate_embeddings(
        make_df(spark, VECTOR_SCHEMA, rows), tables_per_pass=20
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in edge_case_rows]
    assert_same_rows(result.collect(), [(1, 1, 1, True), (2, 1, 1, False), *singletons])


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_duplicate_embeddings(
            make_df(spark, VECTOR_SCHEMA), tables_per_pass=20
        ).count()
        == 0
    )


def test_sample_data_matches_duckdb_sql(spark, sample):
    assert_matches_sql(
        embedding_duplicates(spark, sample),
        sample,
        load_duckdb_sql("embedding_classes"),
    )
