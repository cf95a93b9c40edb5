"""Distributed connected components, computed without collecting the edges to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icelane.llm.shared.frames import materialize
from icelane.operators.skew import skew_aware_lookup_join


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to `num_nodes` - 1 of a small in-memory graph.

    This lets a task emit one edge per node instead of every edge that it found.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate (`a`, `b`) edges as (larger `node`, smaller `target`)."""
    return (
        edges.filter("a != b")
        .groupBy(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("target"))
        .agg(F.max("moved").alias("moved"))
    )


def _contract_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    """Run one contraction iteration, using each node's smallest neighbour as its parent.

    Parent edges are redirected to the grandparent, and all other edges to their endpoints' parents.
    """
    parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
    with_parent = skew_aware_lookup_join(
        edges, parents, "node", ["target"], "inner", at_most=num_edges
    )
    target_parents = parents.toDF("target", "above")
    with_both_parents = skew_aware_lookup_join(
        with_parent, target_parents, "target", ["node"], at_most=num_edges
    )
    return _canonicalize_edges(
        with_both_parents.selectExpr(
            "IF(target = parent, node, parent) AS a",
            "coalesce(above, target) AS b",
            "target != parent OR above IS NOT NULL AS moved",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every non-root node. A component's root and id is its smallest node.

    `edges` has two long columns. This is the connect, shortcut and alter algorithm of Liu and Tarjan
    (2019): the edge count never grows, and a path of n nodes takes about log n iterations. Each
    iteration is materialized to the shared folder, and the previous one is released.
    """
    table = materialize(
        _canonicalize_edges(edges.toDF("a", "b").withColumn("moved", F.lit(True))),
        "edges",
    )
    while True:
        num_edges, changed = table.rows.agg(F.count("*"), F.max("moved")).first()
        if not changed:
            return table.rows.select("node", F.col("target").alias("component"))
        previous = table
        table = materialize(_contract_edges(table.rows, num_edges), "edges")
        previous.release()


def with_component_id(
    df: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add `component_id` from `connected_components`; unmatched rows default to their own id."""
    lookup_df = components.toDF(id_column, "component_id")
    joined_df = df.join(lookup_df, id_column, "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))
