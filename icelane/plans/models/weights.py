"""Component weights derived from the data by principal component analysis (PCA)."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.literals import create_seed_table
from icelane.functions.regression import LinearFit
from icelane.method import COMPONENT_COLUMNS
from icelane.plans.datasets import read_latest_scores
from icelane.sources.tables import Source

# Eigenvalues closer than this are treated as a repeated eigenvalue, with no unique eigenvector.
MIN_EIGENVALUE_GAP = 1e-9


def learned_index_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Derive weights from the first principal component of the latest scores' four components.

    Spark aggregates the scores into six pairwise correlations. Each weight is the component's
    squared loading, and `explained` is the explained variance ratio. Both are null if the first
    principal component is undefined or not unique.
    """
    n_components = len(COMPONENT_COLUMNS)
    n_samples, *correlations = (
        read_latest_scores(spark, source, *COMPONENT_COLUMNS)
        .dropna()
        .agg(
            F.count("*"),
            *(LinearFit(a, b).r for a, b in combinations(COMPONENT_COLUMNS, 2)),
        )
        .first()
    )
    rows = [{"component": name, "n_samples": n_samples} for name in COMPONENT_COLUMNS]
    if None not in correlations:
        corr_matrix = np.eye(n_components)
        corr_matrix[np.triu_indices(n_components, 1)] = correlations
        eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix, UPLO="U")
        if eigenvalues[-1] - eigenvalues[-2] > MIN_EIGENVALUE_GAP:
            for row, loading in zip(rows, eigenvectors[:, -1]):
                row.update(weight=loading**2, explained=eigenvalues[-1] / n_components)
    return create_seed_table(
        spark,
        rows,
        "component string, weight double, explained double, n_samples bigint",
    )
