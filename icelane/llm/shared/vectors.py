"""Helpers for validating and converting embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one (vec_id, vector) row per non-null id.

    Vectors that are empty, all zero, or contain a null or non-finite component are set to null.
    Duplicate ids keep the lexicographically smallest valid vector.
    """
    vector = F.col(vector_column)
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("vec_id"), valid_vector.alias("vector")
    )
    return (
        vectors_df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
