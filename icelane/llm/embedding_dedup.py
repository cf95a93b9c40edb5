"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar 2002) and exact cosines.

Identical vectors are deduplicated to one representative with a `copies` count. Each hash table maps
a vector to the signs of its projections. Vectors that share a bucket are compared exactly, and each
pair is counted only in the first table where it collides. Tasks emit edge counts and a spanning
forest, never the full list of pairs.

A dense cluster of near duplicates (the `crowd` column) would make its buckets quadratic to verify.
By the triangle inequality, however, all vectors within half the threshold angle of a centroid match
each other. Dense clusters are therefore detected first, their edge counts are derived from their
size, and their members are compared only with vectors outside the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.llm.shared.arrays import splitmix64
from icelane.llm.shared.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from icelane.llm.shared.frames import materialize
from icelane.llm.shared.tiles import assign_tiles, map_tiles
from icelane.llm.shared.vectors import vectors_to_matrix, prepare_vectors
from icelane.operators.keyed import union_all
from icelane.operators.skew import skew_aware_lookup_join

MIN_BITS = 8
VECTORS_PER_BUCKET = 256

# Dense clusters are frequent values of one fine hash. Those past the limit are compared in tiles.
FINE_HASH_BITS = 32
MAX_DENSE_CLUSTERS = 1024
NO_DENSE_CLUSTER = -1

# Added to the minimum cosine for dense cluster membership to allow for rounding error.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class HyperplaneLSH:
    """A family of `tables` hash functions with `bits` random hyperplanes each."""

    tables: int
    bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> HyperplaneLSH:
        """Choose enough bits to keep buckets small and enough tables to meet `miss_rate`."""
        bits = max(MIN_BITS, (num_vectors // VECTORS_PER_BUCKET).bit_length())
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_rate) / math.log(table_miss_rate)), bits, seed
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. Buckets differ across tables and dimensions."""
        rng = np.random.default_rng([self.seed, self.bits, vectors.shape[1]])
        signs = (
            vectors @ rng.standard_normal((vectors.shape[1], self.tables * self.bits))
            > 0
        )
        bit_weights = np.uint64(1) << np.arange(self.bits, dtype=np.uint64)
        codes = signs.reshape(len(vectors), self.tables, self.bits) @ bit_weights
        table_salts = rng.integers(2**64, size=self.tables, dtype=np.uint64)
        return splitmix64(codes ^ table_salts).view(np.int64)


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of the vector. Null vectors are salted by id to keep them distinct."""
    null_salt = F.when(F.isnull("vector"), F.col("vec_id"))
    halves = (F.xxhash64(F.lit(half), null_salt, "vector") for half in range(2))
    return F.concat_ws(" ", *map(F.hex, halves))


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            yield rows, _rescale_vectors(rows["vector"])


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosines while keeping squares in range."""
    matrix = vectors_to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def _find_dense_cluster_centroids(
    vectors: DataFrame, min_size: int, seed: int
) -> list[np.ndarray]:
    """Return the mean directions of the largest buckets of a fine-grained hash, largest first."""
    fine_lsh = HyperplaneLSH(1, FINE_HASH_BITS, seed)

    def normalize_and_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, matrix in _group_by_dimension(batches):
            normalized = (
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            ).astype(np.float32)
            offsets = np.arange(len(normalized) + 1) * normalized.shape[1]
            unit_vectors = pa.ListArray.from_arrays(offsets, normalized.ravel())
            yield pa.record_batch(
                {"bucket": fine_lsh.buckets(matrix)[:, 0], "unit": unit_vectors}
            )

    hashed = vectors.select("vector").mapInArrow(
        normalize_and_hash, "bucket long, unit array<float>"
    )
    dense_buckets = hashed.groupBy("bucket").count().filter(F.col("count") >= min_size)
    top_buckets = [
        row.bucket
        for row in dense_buckets.orderBy(F.desc("count"), "bucket").take(
            MAX_DENSE_CLUSTERS
        )
    ]
    if not top_buckets:
        return []
    vector_sums = (
        hashed.filter(F.col("bucket").isin(top_buckets))
        .select("bucket", F.posexplode("unit"))
        .groupBy("bucket", "pos")
        .agg(F.expr("double(sum(CAST(col AS DECIMAL(8, 7)))) AS total"))
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).total)
    )
    centroids = dict(vector_sums.collect())
    return [np.array(centroids[bucket]) for bucket in top_buckets]


def _assign_lsh_buckets(
    vectors: DataFrame,
    lsh: HyperplaneLSH,
    centroids: list[np.ndarray],
    threshold: float,
) -> DataFrame:
    """Add each vector's LSH `buckets` and `crowd`, the index of the first centroid in range."""
    min_cosine = math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _group_by_dimension(batches):
            cluster_ids = np.full(len(matrix), NO_DENSE_CLUSTER, np.int32)
            centroid_ids = np.flatnonzero(
                [len(centroid) == matrix.shape[1] for centroid in centroids]
            )
            if len(centroid_ids):
                is_near = (
                    _cosine_similarities(
                        matrix, np.array([centroids[i] for i in centroid_ids])
                    )
                    >= min_cosine
                )
                cluster_ids[:] = np.where(
                    is_near.any(axis=1),
                    centroid_ids[is_near.argmax(axis=1)],
                    NO_DENSE_CLUSTER,
                )
            offsets = np.arange(len(matrix) + 1) * lsh.tables
            buckets = pa.ListArray.from_arrays(offsets, lsh.buckets(matrix).ravel())
            yield rows.append_column("buckets", buckets).append_column(
                "crowd", pa.array(cluster_ids)
            )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
    return vectors.mapInArrow(
        assign_buckets, f"{input_schema}, buckets array<long>, crowd int"
    )


def _find_large_buckets(hashed: DataFrame, strip_vectors: int) -> DataFrame:
    """Return multi-strip buckets with their largest dense cluster (`main`) and strip counts."""
    grouped = hashed.select(F.explode("buckets").alias("bucket"), "crowd").groupBy(
        "bucket", "crowd"
    )
    cluster_size = F.when(F.col("crowd") != NO_DENSE_CLUSTER, F.col("count")).otherwise(
        0
    )
    return (
        grouped.count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct(cluster_size.alias("size"), "crowd")).alias("largest"),
        )
        .filter(F.col("size") > strip_vectors)
        .selectExpr(
            "bucket",
            f"nullif(largest.crowd, {NO_DENSE_CLUSTER}) AS main",
            f"ceil(largest.size / {strip_vectors}) AS main_strips",
            f"ceil((size - largest.size) / {strip_vectors}) AS open_strips",
        )
    )


def _verify_tile_pairs(threshold: float, tile: pa.Table, split: int) -> pa.Table:
    """Return the edge count and smallest connected id for each vector with new edges in a tile."""
    ids = tile["vec_id"].to_numpy()
    cluster_ids = tile["crowd"].to_numpy()
    vectors = _rescale_vectors(tile["vector"])
    left, right = np.nonzero(
        _cosine_similarities(vectors[: split or len(ids)], vectors[split:]) >= threshold
    )
    right += split
    is_new = (left < right) & (
        (cluster_ids[left] != cluster_ids[right])
        | (cluster_ids[left] == NO_DENSE_CLUSTER)
    )
    left, right = left[is_new], right[is_new]
    for buckets in pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(ids), -1).T:
        is_new = buckets[left] != buckets[right]
        left, right = left[is_new], right[is_new]

    neighbour_copies = tile["copies"].to_numpy()[np.concatenate([right, left])]
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    left, right = ranks[left], ranks[right]
    degrees = np.bincount(
        np.concatenate([left, right]), neighbour_copies, len(ids)
    ).astype(np.int64)
    roots = sorted_ids[local_connected_components(len(ids), left, right)]
    return pa.table({"vec_id": sorted_ids, "root": roots, "n_links": degrees}).filter(
        degrees > 0
    )


def _find_lsh_edges(
    hashed: DataFrame,
    num_vectors: int,
    tables: range,
    large_buckets: DataFrame,
    threshold: float,
) -> DataFrame:
    exploded_buckets = F.posexplode(
        F.slice("buckets", tables.start + 1, len(tables))
    ).alias("place", "bucket")
    members = hashed.select("*", exploded_buckets).withColumn(
        "earlier", F.slice("buckets", 1, F.col("place") + tables.start)
    )
    with_strips = skew_aware_lookup_join(
        members.drop("buckets"),
        large_buckets,
        "bucket",
        ["vec_id"],
        at_most=num_vectors,
    )
    tiles = assign_tiles(
        with_strips.fillna({"open_strips": 1, "main_strips": 0}).filter(
            "open_strips > 0"
        ),
        "vec_id",
        settled=F.col("crowd") == F.col("main"),
        open_strips=F.col("open_strips"),
        settled_strips=F.col("main_strips"),
    ).select(
        "bucket",
        "low",
        "high",
        "strip",
        "vec_id",
        "copies",
        "crowd",
        "vector",
        "earlier",
    )
    schema = "vec_id long, root long, n_links long"
    return map_tiles(tiles, "bucket", partial(_verify_tile_pairs, threshold), schema)


def _find_dense_cluster_edges(hashed: DataFrame) -> DataFrame:
    members = hashed.filter(F.col("crowd") != NO_DENSE_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("size")
    )
    joined = members.join(F.broadcast(clusters), "crowd")
    return joined.selectExpr("vec_id", "root", "size - copies AS n_links")


def _assign_components(hashed: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (fingerprint, n_links, component_id), counting exact duplicates as edges."""
    degrees = edges.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    components = connected_components(edges.select("vec_id", "root"))
    clustered = with_component_id(
        hashed.join(degrees, "vec_id", "left"), "vec_id", components
    )
    n_links_expr = "coalesce(others, 0) + copies - 1 AS n_links"
    return clustered.selectExpr("fingerprint", n_links_expr, "component_id")


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    strip_vectors: int = 1024,
    tables_per_pass: int = 6,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) per id; `kept` marks a component's smallest id.

    Two vectors match if their double-precision cosine similarity is at least `threshold`. There are
    no false positives. A pair exactly at the threshold is missed with probability `miss_rate` at
    any input size, and more similar pairs far less often. Each task compares at most two strips of
    about `strip_vectors` vectors, and `tables_per_pass` copies of the data are shuffled at a time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, nor
    do vectors of different dimensions. Rows with a null id are dropped. Rows that share an id are
    deduplicated, keeping the smallest valid vector. Other columns are ignored, and an empty input
    produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    vectors = prepare_vectors(embeddings, id_column, vector_column)
    all_vectors = materialize(
        vectors.withColumn("fingerprint", _vector_fingerprint()), "vectors"
    )
    grouped = all_vectors.rows.filter("vector IS NOT NULL").groupBy(
        "fingerprint", "vector"
    )
    deduplicated = grouped.agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    distinct_vectors = materialize(deduplicated, "distinct-vectors")
    num_distinct, num_valid = distinct_vectors.rows.agg(
        F.count("*"), F.sum("copies")
    ).first()

    lsh = HyperplaneLSH.sized_for(num_distinct, threshold, miss_rate, seed)
    centroids = _find_dense_cluster_centroids(
        distinct_vectors.rows, max(2, strip_vectors // 8), seed
    )
    hashed = materialize(
        _assign_lsh_buckets(distinct_vectors.rows, lsh, centroids, threshold),
        "sign-hashes",
    )
    distinct_vectors.release()
    large_buckets = materialize(
        _find_large_buckets(hashed.rows, strip_vectors), "large-buckets"
    )

    pass_results = []
    for start in range(0, lsh.tables, tables_per_pass):
        tables = range(start, min(start + tables_per_pass, lsh.tables))
        pass_edges = _find_lsh_edges(
            hashed.rows, num_distinct, tables, large_buckets.rows, threshold
        )
        pass_results.append(materialize(pass_edges, "vector-links"))
    edges = union_all(
        [
            _find_dense_cluster_edges(hashed.rows),
            *(result.rows for result in pass_results),
        ]
    )

    components = _assign_components(hashed.rows, edges)
    members = skew_aware_lookup_join(
        all_vectors.rows, components, "fingerprint", ["vec_id"], at_most=num_valid
    )
    assignments = members.selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    clusters = materialize(assignments, "vector-classes")
    for table in (all_vectors, hashed, large_buckets, *pass_results):
        table.release()
    return clusters.rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))
