"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A router (see `routing`) is fitted on a bounded sample and assigns every row to its most probable
partition. A query probes its top-ranked partitions, whose rows are reranked by exact distance.
The number of probes is calibrated: a sample of queries is answered by brute force, and the search
uses the fewest probes that reach the target recall on that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.functions.literals import create_seed_table
from icelane.llm.routing import Router, fit_router
from icelane.llm.shared.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
)
from icelane.llm.shared.frames import bounded_sample, materialize
from icelane.llm.shared.vectors import vectors_to_matrix, prepare_vectors
from icelane.operators.keyed import top_k_per_group
from icelane.session import get_parallelism

MIN_SAMPLE_PER_PARTITION = 32

# Approximate limit on vector components per task, applied separately to rows and queries.
TILE_VALUES = 1 << 21

# Distances are computed in matrices of at most this many cells.
MAX_MATRIX_CELLS = 1 << 21

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, partition int"


def _exact_knn(queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Return each query's `k` nearest rows, excluding self-matches. Ties go to the smaller id.

    A matrix product shortlists candidates, with a margin for floating-point error. Their exact
    distances are then computed from the vector differences.
    """
    rows = rows.sort_by("vec_id")
    # Only the first k + 1 copies of a vector can appear in any query's top k.
    row_vectors = vectors_to_matrix(rows["vector"])
    _, group_ids = np.unique(
        row_vectors.view(f"V{row_vectors.strides[0]}").ravel(), return_inverse=True
    )
    group_order = np.argsort(group_ids, kind="stable")
    eligible_idx = np.sort(
        group_order[_positions_within_runs(group_ids[group_order]) <= k]
    )
    rows = rows.take(eligible_idx)
    row_vectors = row_vectors[eligible_idx]

    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = vectors_to_matrix(queries["vector"])
    row_sq_norms = (row_vectors**2).sum(axis=1)
    rel_error = 4 * np.finfo(np.float64).eps * (row_vectors.shape[1] + 2)
    batch_size = max(1, MAX_MATRIX_CELLS // len(row_ids))
    kth = min(k, len(row_ids)) - 1
    results = []
    for start in range(0, len(query_vectors), batch_size):
        batch = query_vectors[start : start + batch_size]
        sq_norm_sums = (batch**2).sum(axis=1)[:, None] + row_sq_norms
        approx_sq_dists = sq_norm_sums - 2 * batch @ row_vectors.T
        is_self_match = query_ids[start : start + batch_size, None] == row_ids
        approx_sq_dists[is_self_match] = np.inf
        thresholds = np.partition(
            approx_sq_dists + rel_error * sq_norm_sums, kth, axis=1
        )[:, [kth]]
        query_idx, row_idx = np.nonzero(
            ~(approx_sq_dists - rel_error * sq_norm_sums > thresholds) & ~is_self_match
        )
        scores = _paired_distances(batch, row_vectors, query_idx, row_idx)
        order = np.lexsort((row_idx, scores, query_idx))
        top_k = order[_positions_within_runs(query_idx[order]) < k]
        results.append(
            (query_ids[start + query_idx[top_k]], row_idx[top_k], scores[top_k])
        )
    query_id, row_idx, score = map(np.concatenate, zip(*results))
    partition_ids = rows["partition"].take(row_idx)
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": row_ids[row_idx],
            "score": score,
            "partition": partition_ids,
        }
    )


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    _, lengths = run_length_encode(sorted_values)
    return concat_ranges(np.zeros_like(lengths), lengths)


def _paired_distances(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the Euclidean distance between `left[a[i]]` and `right[b[i]]` for each i."""
    distances = np.empty(len(a))
    batch_size = max(1, MAX_MATRIX_CELLS // left.shape[1])
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.linalg.norm(left[a[batch]] - right[b[batch]], axis=1)
    return distances


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")


@dataclass(frozen=True)
class PartitionIndex:
    """A router and its indexed `rows` (vec_id, vector, partition). Queries are (vec_id, vector)."""

    router: Router
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_vectors: int,
        partitions: int | None,
        sample_size: int,
        seed: int,
    ) -> PartitionIndex:
        """Index `num_vectors` valid vectors of equal dimension, fitting the router on a sample."""
        sample = bounded_sample(
            vectors, "vec_id", sample_size, num_vectors, seed
        ).toArrow()
        max_partitions = max(1, sample.num_rows // MIN_SAMPLE_PER_PARTITION)
        num_partitions = min(
            partitions or math.ceil(math.sqrt(num_vectors) / 2), max_partitions
        )
        router = fit_router(vectors_to_matrix(sample["vector"]), num_partitions, seed)

        @F.arrow_udf("int")
        def assign_partition(vector: pa.Array) -> pa.Array:
            return pa.array(router.home(vectors_to_matrix(vector)))

        return cls(
            router,
            materialize(
                vectors.withColumn("partition", assign_partition("vector")), "ann-index"
            ).rows,
        )

    def recall_by_probes(self, queries: pa.Table, k: int) -> np.ndarray:
        """Return recall@k on a small sample of queries for each probe count, starting at 1."""

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_knn(queries, batch, k).to_batches()

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(brute_force_search, _NEIGHBOURS_SCHEMA), k
        ).toArrow()
        if not ground_truth.num_rows:
            return np.ones(self.router.partitions)
        sorted_queries = queries.sort_by("vec_id")
        partition_ranks = np.argsort(
            self.router.ranking(vectors_to_matrix(sorted_queries["vector"])), axis=1
        )
        query_idx = np.searchsorted(
            sorted_queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        hit_ranks = partition_ranks[query_idx, ground_truth["partition"].to_numpy()]
        return np.cumsum(
            np.bincount(hit_ranks, minlength=self.router.partitions)
        ) / len(hit_ranks)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return (query_id, rank, vec_id, score) from each query's top `probes` partitions.

        A query probes additional partitions until it has at least `k` candidates besides itself.
        To handle skew, a partition's rows and queries are each hashed into strips of bounded size,
        and each task processes one tile (a row strip paired with a query strip).
        """
        router = self.router
        sizes = self._sizes(self.rows)

        @F.arrow_udf("array<int>")
        def select_partitions(vector: pa.Array) -> pa.Array:
            ranking = router.ranking(vectors_to_matrix(vector))
            preceding_counts = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            is_probed = (np.arange(router.partitions) < probes) | (
                preceding_counts <= k
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(is_probed.sum(axis=1)), ranking[is_probed]
            )

        def rerank(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            if tile_queries.num_rows and tile_rows.num_rows:
                return _exact_knn(tile_queries, tile_rows, k)
            non_empty = tile_queries if tile_queries.num_rows else tile_rows
            return _exact_knn(non_empty.slice(0, 1), non_empty.slice(0, 1), k)

        routed = materialize(
            queries.withColumn("partition", select_partitions("vector")), "ann-queries"
        ).rows
        query_probes = routed.withColumn("partition", F.explode("partition"))
        query_strips = self._strips(self._sizes(query_probes))
        row_strips = self._strips(sizes)
        query_tiles = _replicate_to_tiles(
            query_probes, "query_strip", query_strips, "row_strip", row_strips
        )
        row_tiles = _replicate_to_tiles(
            self.rows, "row_strip", row_strips, "query_strip", query_strips
        )
        candidates = query_tiles.cogroup(row_tiles).applyInArrow(
            rerank, _NEIGHBOURS_SCHEMA
        )
        return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")

    def _sizes(self, rows: DataFrame) -> np.ndarray:
        """Return the row count of each partition."""
        counts = dict(rows.groupBy("partition").count().collect())
        return np.array(
            [counts.get(partition, 0) for partition in range(self.router.partitions)]
        )

    def _strips(self, sizes: np.ndarray) -> Column:
        """Return a column with the number of strips needed for each row's partition."""
        rows_per_strip = max(1, TILE_VALUES // len(self.router.weights))
        return F.lit(np.maximum(-(-sizes // rows_per_strip), 1).astype(np.int32))[
            F.col("partition")
        ]


def _replicate_to_tiles(
    rows: DataFrame,
    strip_column: str,
    num_strips: Column,
    other_strip_column: str,
    num_other_strips: Column,
):
    keys = ["partition", "query_strip", "row_strip"]
    return (
        rows.withColumn(strip_column, F.pmod(F.hash("vec_id"), num_strips))
        .withColumn(
            other_strip_column, F.explode(F.sequence(F.lit(0), num_other_strips - 1))
        )
        .repartition(get_parallelism(rows.sparkSession), *keys)
        .groupBy(*keys)
    )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    partitions: int | None = None,
    sample_size: int = 16_384,
    measured_queries: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns query_id, rank (from 1), vec_id and score (distance). A query never matches the row with
    its own id, and ties go to the smaller id. Also returns the number of `probes` used, the total
    number of `partitions`, and the `measured_recall` (at least `recall`) on a sample of at most
    `measured_queries` queries. The router is trained on at most `sample_size` rows, with at most
    one partition per 32 sampled rows. Every row is indexed.

    Rows are skipped if the id is null, or if the vector is null, empty, zero or contains a null or
    non-finite component. Rows are deduplicated by id, keeping the minimum valid vector. A query is
    compared only with vectors of the same dimension. Other columns are ignored. The result is empty
    if there are no queries or no candidates.
    """
    spark = embeddings.sparkSession
    valid_rows, valid_queries = (
        materialize(
            prepare_vectors(df, id_column, vector_column).filter("vector IS NOT NULL"),
            "vectors",
        )
        for df in (embeddings, queries)
    )
    row_counts, query_counts = (
        dict(table.rows.groupBy(F.size("vector")).count().collect())
        for table in (valid_rows, valid_queries)
    )
    result = create_seed_table(
        spark,
        [],
        "query_id long, rank int, vec_id long, score double, "
        "probes int, partitions int, measured_recall double",
    ).limit(0)
    for dim in sorted(row_counts.keys() & query_counts.keys()):
        dim_rows, dim_queries = (
            table.rows.filter(F.size("vector") == dim)
            for table in (valid_rows, valid_queries)
        )
        index = PartitionIndex.build(
            dim_rows, row_counts[dim], partitions, sample_size, seed
        )
        sample = bounded_sample(
            dim_queries, "vec_id", measured_queries, query_counts[dim], seed + 1
        )
        recalls = index.recall_by_probes(sample.toArrow(), k)
        probes = min(int(np.searchsorted(recalls, recall)) + 1, len(recalls))
        metrics = {
            "probes": F.lit(probes),
            "partitions": F.lit(len(recalls)),
            "measured_recall": F.lit(float(recalls[probes - 1])),
        }
        result = result.union(index.search(dim_queries, k, probes).withColumns(metrics))
    valid_rows.release()
    valid_queries.release()
    return result
